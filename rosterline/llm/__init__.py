"""Operators for preparing language-model training data: tokens, duplicates, shards,
language, licences, quality, search, contamination and chat rendering.

Every operator takes and returns DataFrames; ``queries`` applies each one to the tables
of a folder. Nothing outside this package imports it.
"""
