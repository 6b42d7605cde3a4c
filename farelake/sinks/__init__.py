"""Writers: the lake, the report warehouse, JDBC and CSV exports."""
