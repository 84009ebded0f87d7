"""Shared test helpers. All names, accounts and invalid values are synthetic."""
