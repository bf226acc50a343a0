"""Sources and sinks: tables, parameter rows to requests, and the REST fan-out."""
