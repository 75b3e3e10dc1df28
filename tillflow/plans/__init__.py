"""Batch jobs that move data through the pipeline and keep its tables up to date."""
