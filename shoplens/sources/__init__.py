"""Reading and storing tables: the event log, versioned tables and the JDBC connector."""
