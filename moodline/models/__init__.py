"""Sentiment models that are trained, saved, loaded and applied with Spark."""
