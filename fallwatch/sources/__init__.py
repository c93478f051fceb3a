"""Input sources: Kafka topics, captured topics and the tables in a data directory."""
