"""Connected components of a link table, for components of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.sources.storage import fresh_location


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """``links`` written to the shared checkpoint folder, and a digest of its rows."""
    spark, where = links.sparkSession, fresh_location(links.sparkSession, "links")
    links.write.parquet(where)
    kept = spark.read.schema("a long, b long").parquet(where)
    return kept, tuple(kept.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.expr("a % 1000003"))).head())


def components(links: DataFrame) -> DataFrame:
    """``(a, b)`` for every linked value ``a`` but the smallest ``b`` of its component.

    ``links`` has two long columns ``a`` and ``b``.  Alternates large-star and small-star steps,
    each a grouped minimum and a join, until the links are stars.  NULLs and self-links are ignored.
    """
    edges, before = _stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges, after = _stored(small.where("a != b").distinct())
        if after == before:
            return edges
        before = after
