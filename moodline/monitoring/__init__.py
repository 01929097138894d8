"""Pipeline health monitoring: completeness, latency, data quality and model behaviour."""
