"""Sources and sinks: input tables, CSV deliveries, stored outputs and scratch space."""
