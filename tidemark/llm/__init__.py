"""Preparing text corpora for training: scoring, filtering, deduplication, mixing, packing and sharding."""
