"""Spark runtime utilities: scratch storage, size thresholds and concurrent job submission."""
