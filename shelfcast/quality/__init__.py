"""Data quality: declarative checks, cross-layer reconciliation and profiling."""
