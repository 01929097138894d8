"""Archive table maintenance: ingestion, repair, recomputation and compaction."""
