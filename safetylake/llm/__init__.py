"""Preparing text corpora for language-model training: filtering, deduplication, mixing, sharding.

Each module holds one operator that takes DataFrames; ``jobs`` applies them to stored tables.
"""
