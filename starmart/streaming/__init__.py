"""Structured Streaming loads and running aggregates over the order-line and CRM feeds."""
