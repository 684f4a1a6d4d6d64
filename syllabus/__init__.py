"""Course-catalogue analytics on Spark.

The package cleans raw course-listing and instructor tables, tags course titles
with topic keywords and builds the catalogue reports (ratings, reviews,
engagement, revenue, growth, freshness, word frequency) as lazy Spark
DataFrames. Every job is a DataFrame plan; Catalyst chooses the physical
strategy and adaptive execution handles skewed instructor keys at run time.
"""

__all__ = ["schemas", "vocab", "jobs"]
