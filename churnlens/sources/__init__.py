"""Sources and sinks: declared schemas, table readers, writers and workspace folders."""
