"""Preparing text corpora, web captures and vectors for model training."""
