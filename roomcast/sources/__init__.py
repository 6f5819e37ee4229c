"""Data sources and sinks: input tables, landing folders and warehouse tables."""
