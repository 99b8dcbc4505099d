"""Whole jobs: each reads the input tables of a dataset folder, runs operators and writes state.

Every public job takes ``(spark, data_dir)`` and returns a DataFrame.
"""
