"""Table schemas, Parquet and CSV readers and writers, and the model store."""
