"""Data quality checks: pre-load source validation and post-load source-to-lake reconciliation."""
