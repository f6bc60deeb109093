"""Sources and sinks: landed files, the given tables and the layered table store."""
