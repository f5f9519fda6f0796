"""DataFrame operators: parsing, enrichment, aggregation, windows, lateness and state."""
