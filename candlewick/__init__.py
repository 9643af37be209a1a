"""candlewick: price-bar features, labelled training sets and direction models on Spark.

Packages: ``functions`` (column and window helpers), ``sources`` (bar files, vendor
downloads, trades), ``operators`` (bars, indicators, features, datasets, metrics,
preprocessing, models, signals), ``plans`` (jobs over a folder of input tables) and
``streaming`` (Structured Streaming jobs). ``python -m candlewick`` runs the main jobs.
"""
