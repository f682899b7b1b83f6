"""Readers of the stored tables and the topic: registry, Avro decoding, lookup file, log lines."""
