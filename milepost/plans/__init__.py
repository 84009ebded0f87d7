"""DataFrame transformations that define each warehouse table."""
