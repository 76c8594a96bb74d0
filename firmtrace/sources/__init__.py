"""Data sources and sinks: input tables, the state store, the web API and databases."""
