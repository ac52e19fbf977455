"""panelsmith: a Spark-native pipeline for a numbered JSON comic feed.

Landed fetch responses become an append-only raw table; a staging view keeps the
latest cleaned version of every comic; a dimension and a fact table with
hash-seeded measures are rebuilt from it; twelve data-quality checks gate each
refresh; and summary, yearly and top-k reports read the model.

Every step is a function over Spark DataFrames, so Catalyst plans, prunes and
distributes the work.
"""

__version__ = "0.1.0"
