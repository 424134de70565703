"""Sources and sinks: tables, landing files, the lake, JDBC and topics."""
