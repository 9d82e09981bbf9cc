"""Preparation of text corpora for language models: cleaning, deduplication, tokens.

Every operator takes DataFrames with the columns it names and returns a DataFrame;
``jobs`` applies the operators to the tables of a folder. Nothing else in the library
imports this package.
"""
