"""Monitoring reports on pipeline runs, built from the state tables."""
