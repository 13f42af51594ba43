"""Sample review records for trying the jobs out: ``id``, ``timestamp``, ``text``.

Rows are generated on the executors from ``spark.range``; every random draw is
taken from an MD5 hash of the seed, the field and the row number, so the result
does not depend on the number of partitions, and the same seed and ``now`` give
the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The nine sample sentences (three meant positive, three negative, three neutral),
# with {topic} standing for the product name.  The groups are not expected labels:
# the word list reads two of the "negative" ones as POSITIVE and NEUTRAL.
SAMPLE_SENTENCES = (
    "My daughter takes her {topic} everywhere, we love it.",
    "The stitching is great and the fur feels soft.",
    "What a cute present, thank you!",
    "A seam of the {topic} broke after two days.",
    "Terrible smell out of the box, we sent it back.",
    "The colour is nothing like the photo, what a disappointing buy.",
    "Is the {topic} machine washable?",
    "Ordered one in blue on Monday.",
    "Comparing three sizes before the birthday.",
)

MAX_MINUTES_BACK = 10_000


def draw(seed: int, field: str, row: Column, modulus: int) -> Column:
    """A uniform-enough integer in ``[0, modulus)`` from the first eight hex digits of
    ``md5('<seed>:<field>:<row>')``."""
    key = F.concat(F.lit(f"{seed}:{field}:"), row.cast("string"))
    return (F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") % F.lit(modulus)).cast("int")


def generate_reviews(
    spark: SparkSession,
    count: int = 200,
    seed: int = 0,
    now: dt.datetime | None = None,
    topic: str = "soft toy",
    num_partitions: int | None = None,
) -> DataFrame:
    """``count`` records: id ``sample-<i>`` for i from 0, timestamp ``now`` (default:
    the current time, taken once on the driver) minus 0 to 10,000 whole minutes
    (inclusive), text one of the nine sentences."""
    if count < 0:
        raise ValueError("count must not be negative")
    now = now or dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is None:  # a naive time is read as UTC, whatever the session zone
        now = now.replace(tzinfo=dt.timezone.utc)
    texts = F.array(*[F.lit(s.format(topic=topic)) for s in SAMPLE_SENTENCES])
    rows = spark.range(0, count, numPartitions=num_partitions)
    i = F.col("id")
    minutes = draw(seed, "minutes", i, MAX_MINUTES_BACK + 1)
    return rows.select(
        F.concat(F.lit("sample-"), i.cast("string")).alias("id"),
        (F.lit(now).cast("timestamp") - F.make_dt_interval(F.lit(0), F.lit(0), minutes)).alias("timestamp"),
        F.element_at(texts, draw(seed, "text", i, len(SAMPLE_SENTENCES)) + 1).alias("text"),
    )
