"""Prepare training data from a document corpus: filter, deduplicate, mix, pack and write."""
