"""Preparing text corpora for language-model training: filtering, deduplication, scoring, packing.

Every operator takes DataFrames and returns a DataFrame; ``corpus_queries`` applies each of them to
the tables of a source folder.
"""
