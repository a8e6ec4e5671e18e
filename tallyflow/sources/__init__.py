"""Input and output: files, catalog tables, JDBC, wide-column cells, message logs."""
