"""Training-data preparation on Spark: language, duplicates, privacy, quality, mixing and sharding of documents."""
