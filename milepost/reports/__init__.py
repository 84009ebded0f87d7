"""Reports on members and redemptions for analysts and data stewards."""
