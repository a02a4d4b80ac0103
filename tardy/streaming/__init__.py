"""Structured Streaming versions of the order facts, delay summary, seller scorecard and null profile."""
