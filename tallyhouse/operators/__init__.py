"""General-purpose DataFrame transformations designed to handle data skew."""
