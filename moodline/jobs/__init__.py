"""Batch jobs that write tables, models and reports."""
