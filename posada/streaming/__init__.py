"""Charge-event stream: Structured Streaming jobs and their batch reconciliation."""
