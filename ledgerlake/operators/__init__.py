"""Reusable DataFrame operators: latest rows, temporal joins, windows, sinks, checks."""
