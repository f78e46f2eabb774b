"""DataFrame -> DataFrame transforms and aggregates."""
