"""DataFrame transformations. Each processes all feeds at once."""
