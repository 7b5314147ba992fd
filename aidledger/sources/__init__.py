"""Sources and sinks: tables, delimited files, catalog, topic and keyed store."""
