"""Structured Streaming jobs that keep silver, gold, alerts and bronze landing current."""
