"""DataFrame transformations that build the star schema, marts and reports from raw data."""
