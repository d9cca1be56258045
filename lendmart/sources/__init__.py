"""Sources and sinks: Parquet tables, CSV files, spreadsheet workbooks, the layered
warehouse and CSV exports."""
