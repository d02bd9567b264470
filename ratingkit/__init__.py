"""ratingkit: star-rating prediction on Spark.

The library predicts how a person would rate a business from a feed of
known ratings, profile snapshots of people and businesses, and a list of
(person, business) pairs to score. It offers:

* readers for export files (numbered lines), parsers for raw CSV /
  JSON-lines exports, and readers for the review-site tables
  (``ratingkit.sources``),
* distributed operators for training-set construction, means,
  Jaccard similarity, neighbourhood collaborative filtering, MinHash
  LSH, ALS, profile regression, a least-squares blend and evaluation
  (``ratingkit.operators``),
* end-to-end jobs over a folder of tables (``ratingkit.plans``),
* Structured Streaming versions of the incremental jobs
  (``ratingkit.streaming``).

Every operator is a function from DataFrames to DataFrames, so the work
stays in Spark SQL and scales with the cluster.
"""

__version__ = "0.1.0"
