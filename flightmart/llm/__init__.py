"""Preparation of text corpora for training language models: scoring, deduplication, mixing, packing and storing."""
