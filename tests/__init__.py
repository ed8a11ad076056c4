"""Test suite for tidelake."""
