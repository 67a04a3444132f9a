"""Reading and writing the service's tables: logs, wire lines and the fact store."""
