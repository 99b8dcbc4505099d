"""Preparation of language-model training data: filters, deduplication, mixing, packing and vector search.

Every operator takes and returns DataFrames, runs over whole tables and whole
texts, and states in its docstring what it does with nulls, empty texts,
repeated rows and empty tables.  :mod:`txscore.llm.queries` applies each
operator to the tables of a dataset folder.
"""
