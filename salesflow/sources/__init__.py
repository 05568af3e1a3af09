"""Readers and writers: source tables, the Parquet lake, the serving store,
change streams (Kafka or an archived record log) and uploaded CSV files."""
