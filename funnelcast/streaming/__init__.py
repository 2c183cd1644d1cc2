"""Structured Streaming versions of the loads and of the daily funnel."""
