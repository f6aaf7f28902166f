"""Feed sources (Parquet envelopes, file streams, Kafka) and the position ledger."""
