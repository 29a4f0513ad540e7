"""Data sources and sinks: exports, topics, archives and tables."""
