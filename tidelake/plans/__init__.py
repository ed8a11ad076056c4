"""Ingestion jobs (plan, export, convert and publish) and their shared state."""
