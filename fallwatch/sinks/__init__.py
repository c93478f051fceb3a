"""Output sinks: Kafka topics, the console, and Parquet tables with idempotent batch writes."""
