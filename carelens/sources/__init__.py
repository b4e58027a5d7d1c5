"""Sources and sinks: the fixed extract schemas, the table bundle, and writers."""
