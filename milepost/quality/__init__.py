"""Data tests, reconciliations and feed monitoring."""
