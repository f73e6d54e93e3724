"""Output sinks: catalog tables, CSV files and incrementally updated tables."""
