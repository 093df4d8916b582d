"""General-purpose DataFrame transformations that tolerate heavily skewed keys."""
