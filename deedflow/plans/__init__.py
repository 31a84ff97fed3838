"""Jobs that read and write tables, and the named queries over the sales tables."""
