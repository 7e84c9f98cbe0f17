"""Payment-fraud analytics on Spark.

The package cleans and geolocates labelled purchase tables, derives calendar,
sign-up, velocity and per-user behaviour features, reports fraud rates by time,
place and amount, prepares rebalanced training sets, trains and compares MLlib
classifiers and explains their scores with Shapley values.  Every step is a
DataFrame transformation that runs distributed on a Spark cluster.
"""

__version__ = "0.1.0"
