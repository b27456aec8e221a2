"""I/O for input tables, the landing area, build result files and persisted tables."""
