"""Sources and sinks: input tables, CSV exports, the warehouse and its keyed tables."""
