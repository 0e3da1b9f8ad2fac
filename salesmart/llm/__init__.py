"""Preparing text corpora and embeddings for training language models, as Spark jobs."""
