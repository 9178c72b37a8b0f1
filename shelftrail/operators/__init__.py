"""DataFrame transformations that do not write tables or read the system clock."""
