"""Structured Streaming jobs.

No job uses a watermark: payments can arrive months late, and results must not depend on
micro-batch boundaries. State that grows over time is persisted in tables rather than on the
executors, and each micro-batch reads only the time ranges it affects.
"""
