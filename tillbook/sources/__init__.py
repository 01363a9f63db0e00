"""Sources and sinks: Parquet tables, workbooks, CSV files, SQL databases and email."""
