"""Predictive models for run planning: page failure risk, export duration and daily volume."""
