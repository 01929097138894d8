"""Sentiment over time for streams and archives of short posts, on PySpark.

A language model scores each post from -10 to 10, the scores are averaged in time windows, and the raw,
scored and averaged data are stored as tables for SQL and dashboards. See the README for a package overview.
"""

__version__ = "0.1.0"
