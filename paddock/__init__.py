"""paddock: motor-racing results analytics on Spark.

Raw feed tables go through declared-schema loads into processed tables,
a scored presentation table, and ranked reports.  Every job is a Spark
DataFrame plan; the package adds only what Spark lacks for this work:
keyed upserts on plain Parquet, staged table publishing, and a few
iterative graph and sketch operators.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
