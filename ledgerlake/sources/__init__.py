"""Data sources and sinks: input tables, CSV files, feeds, topics and the warehouse."""
