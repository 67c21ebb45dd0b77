"""Data sources and sinks: input files, the warehouse, batch tables and databases."""
