"""Sources and sinks: Parquet tables, the XML dump and text/CSV reports."""
