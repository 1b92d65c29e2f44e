"""Preparation of text corpora for language-model training: quality, duplicates, packing.

Every operator takes DataFrames and column names, reads whole texts and returns a
DataFrame; `jobs` applies each to the stored tables. Nothing else in the library
imports this subpackage.
"""
