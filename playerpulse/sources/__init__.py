"""Table sources and sinks: players, scoring requests, batches, the segment
catalog, and JSON reports."""
