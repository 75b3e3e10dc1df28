"""Data sources and sinks: tables, topics, folders, stores and report endpoints."""
