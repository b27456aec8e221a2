"""Data quality: assertions, freshness checks, audits and profiling."""
