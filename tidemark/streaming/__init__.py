"""Structured Streaming loaders: staged files into Bronze, Bronze into Silver
and Gold, status reports into the audit table, and arrival-rate monitoring."""
