"""moodflow: sentiment scoring of social posts and review messages on Spark.

The package is a set of ``DataFrame -> DataFrame`` transforms built from native
Spark expressions, plus the jobs that read feeds and message logs, score them and
store the results, in batch and as Structured Streaming queries.
"""

__version__ = "0.1.0"
