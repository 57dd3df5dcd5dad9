"""Sources and sinks: landed snapshots, the raw topic, the stored table, JDBC and text lines."""
