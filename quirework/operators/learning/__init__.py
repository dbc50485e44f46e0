"""Models trained on corpus terms. Models that grow with the corpus are stored as Spark tables."""
