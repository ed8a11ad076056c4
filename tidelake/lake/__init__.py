"""Lake maintenance: keyed views, repair, compaction and schema tracking."""
