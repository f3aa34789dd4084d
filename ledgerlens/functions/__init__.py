"""Column-level helpers: metric catalogue, JSON item fields, dates and display text."""
