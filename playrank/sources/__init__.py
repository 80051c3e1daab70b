"""Reading inputs and publishing outputs: Parquet tables, delimited files and a relational catalog."""
