"""Sources and sinks: landed tables, raw CSV lines, ZIP deliveries and CSV outputs."""
