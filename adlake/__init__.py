"""adlake: advertising event cleaning, metrics and marts on Spark.

The package turns raw ad impression, click and conversion messages into a
clean event table with audit tables for invalid, late and duplicate records,
computes one-minute campaign metrics, and rolls them up into hourly, daily and
advertiser marts with data-quality checks.  Every operator is a function from
DataFrames to DataFrames, so batch jobs, streaming micro-batches and tests
share the same code.
"""

__all__ = ["session", "schemas"]
