"""Readers of tables, landed objects and push notifications."""
