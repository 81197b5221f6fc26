"""Jobs that write step outputs, and named queries that read a study folder."""
