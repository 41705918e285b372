"""Data sources and sinks: tables, topics, delimited files and atomically committed directories."""
