"""Jobs that combine operators into persisted, tested warehouse layers."""
