"""DataFrame operators: deduplication, surrogate keys, tick range joins and contracts."""
