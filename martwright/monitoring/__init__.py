"""Warehouse cost and health monitoring based on metering, statement, load and build logs."""
