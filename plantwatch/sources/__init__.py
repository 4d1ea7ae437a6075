"""Sources and sinks: landed tables, CSV landing folders and the table store."""
