"""The star schema: staging views, facts, dimensions, and tables persisted across runs."""
