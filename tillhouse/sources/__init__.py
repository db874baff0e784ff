"""Data sources and sinks: input tables, the landing directory and warehouse tables."""
