"""Machine learning models trained on redemption behaviour."""
