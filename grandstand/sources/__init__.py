"""Readers and writers for text files, JSON Lines shards, input tables and stored results."""
