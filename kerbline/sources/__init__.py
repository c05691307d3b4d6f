"""Data sources and sinks: input tables, lake tables, scratch space and the database."""
