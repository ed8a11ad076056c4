"""Tests for the text operators. All generated texts, labels and URLs are synthetic."""
