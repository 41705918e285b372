"""Flat, bisecting, per-group and label-based clustering of numeric points."""
