"""Reading and writing: table schemas, message logs, result tables, SQL tables, JSON lines."""
