"""Structured Streaming jobs that read CSV deliveries and change events from file sources.

Every job provides exactly-once semantics: it can be restarted at any point without data loss or duplicates.
"""
