"""Tweet and message sources: Parquet datasets, topics and a load generator."""
