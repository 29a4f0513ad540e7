"""Jobs that read and write tables at caller-supplied paths."""
