"""Raw page API responses: flattening, scoring and publishing their posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import encode_body


def flatten_page_responses(responses: DataFrame) -> DataFrame:
    """One row per post element of ``data`` in API order (``pos`` is 1-based).

    ``posexplode`` is a narrow generator: each response expands inside its own
    task, so nothing is shuffled.  A missing or NULL message becomes ''.
    """
    exploded = responses.select(
        "response_id", "page", F.posexplode("data").alias("__i", "__post")
    )
    return exploded.select(
        "response_id",
        "page",
        (F.col("__i") + 1).cast("int").alias("pos"),
        F.col("__post.id").alias("post_key"),
        F.col("__post.created_time").alias("created_time"),
        F.coalesce(F.col("__post.message"), F.lit("")).alias("text"),
    )


def publish_page_responses(responses: DataFrame, subject: str, n: int = 10) -> DataFrame:
    """The first ``n`` posts of each response as messages (subject, UTF-8 body);
    empty bodies are published.  ``slice`` trims each array before the explode, so
    elements beyond ``n`` are never materialised."""
    exploded = responses.select(
        "response_id", F.posexplode(F.slice("data", 1, n)).alias("__i", "__post")
    )
    return exploded.select(
        "response_id",
        (F.col("__i") + 1).cast("int").alias("pos"),
        F.lit(subject).alias("subject"),
        encode_body(F.col("__post.message")).alias("value"),
    )
