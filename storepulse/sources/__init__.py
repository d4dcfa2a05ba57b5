"""Sources and sinks: raw files, message streams, JDBC tables and catalog tables."""
