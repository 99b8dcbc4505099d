"""txscore: fraud scoring of mobile-money transactions on Spark.

The package prepares and profiles transaction tables, cuts exact stratified
splits, trains and tunes a class-weighted boosted-tree classifier with MLlib,
moves labelled batches through a message topic, retrains and promotes models
on held-out F1, and scores tables and request streams.

Layout:

* ``sources``   readers and writers of the tables the jobs exchange
* ``functions`` column expressions shared by many operators
* ``operators`` DataFrame-to-DataFrame steps, including the MLlib stages
* ``plans``     whole jobs: they read tables, run operators and write state
* ``streaming`` Structured Streaming versions of ingest, scoring and totals
"""

__version__ = "0.1.0"
