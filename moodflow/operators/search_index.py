"""A lasting index for keyword searches over landed posts.

Posts are stored in blocks.  For each block the index lists the runs of three characters that
its lower-cased texts hold, and their beginnings of one and two characters.  A text with a
keyword in it holds all runs of the keyword, so a search reads only blocks that list them all,
and then tests the texts themselves.  New posts are added as further blocks; nothing is rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from moodflow.sources.schemas import FEED_POSTS

#: Posts of a block, about 50 MB of text.
BLOCK_POSTS = 100_000

#: Pads the last runs of a text; this code point stands for no character.
_END = "\uffff"
_STORED = StructType([*FEED_POSTS.fields, StructField("batch", StringType()), StructField("block", IntegerType())])


def runs_of_three(text: Column) -> Column:
    """The distinct runs that start at each character of a text; the last ones are padded."""
    letters = F.concat(F.filter(F.split(text, ""), lambda c: c != ""), F.array(F.lit(_END), F.lit(_END)))
    starts = F.slice(letters, F.lit(1), F.size(letters) - 2)
    return F.transform(F.array(letters), lambda a: F.array_distinct(F.transform(starts, lambda c, i: F.concat(c, a[i + 1], a[i + 2]))))[0]


class KeywordIndex:
    """The index stored in the folder ``path``: ``add`` posts to it, and search it with ``matches``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.posts_path, self.runs_path = f"{path.rstrip('/')}/posts", f"{path.rstrip('/')}/runs"

    def add(self, posts: DataFrame, batch: str, block_posts: int = BLOCK_POSTS) -> None:
        """Adds landed posts under a batch name.  Adding a batch again replaces it by the same rows."""
        posts = posts.select(*FEED_POSTS.fieldNames())
        blocks = posts.count() // block_posts + 1
        block = F.pmod(F.xxhash64("post_id", "ingested_at"), F.lit(blocks)).cast("int")
        stored = f"{self.posts_path}/batch={batch}"
        posts.withColumn("block", block).hint("rebalance", "block").write.mode("overwrite").partitionBy("block").parquet(stored)
        texts = self.spark.read.schema(_STORED).parquet(stored).where(F.col("text") != "")
        runs = texts.select("block", F.explode(runs_of_three(F.lower("text"))).alias("run")).distinct()
        parts = F.array_distinct(F.transform(F.array(F.lit(1), F.lit(2), F.lit(3)), lambda n: F.rtrim(F.left("run", n), F.lit(_END))))
        runs = runs.select("block", F.explode(parts).alias("run")).distinct()
        runs.repartitionByRange("run").sortWithinPartitions("run").write.mode("overwrite").parquet(f"{self.runs_path}/batch={batch}")

    def _posts(self) -> DataFrame:
        return self.spark.read.schema(_STORED).option("basePath", self.posts_path).parquet(self.posts_path)

    def blocks(self, keywords: DataFrame) -> DataFrame:
        """``(keyword, batch, block)`` of the blocks that can hold each of the lower-case ``keywords``."""
        listed = self.spark.read.schema("block int, run string, batch string").option("basePath", self.runs_path).parquet(self.runs_path)
        whole = F.filter(runs_of_three(F.col("keyword")), lambda run: ~F.contains(run, F.lit(_END)))
        needed = F.when(F.char_length("keyword") < 3, F.array("keyword")).otherwise(whole)
        wanted = keywords.select("keyword", needed.alias("needed")).select("keyword", F.size("needed").alias("n"), F.explode("needed").alias("run"))
        found = listed.join(wanted, "run").groupBy("keyword", "batch", "block", "n").agg(F.count("*").alias("held"))
        return found.where("held = n").select("keyword", "batch", "block")

    def matches(self, keywords: DataFrame) -> DataFrame:
        """Every stored copy of a post whose text holds one of the keywords (column ``keyword``),
        with that keyword.  Case does not matter; NULL and empty keywords match nothing."""
        asked = keywords.select(F.lower("keyword").alias("keyword")).where("keyword != ''").distinct()
        blocks = self.blocks(asked).groupBy("batch", "block").agg(F.collect_set("keyword").alias("keywords"))
        chosen = blocks.select("batch", "block").collect()  # two small values for each block of posts
        names, numbers = ({row[k] for row in chosen} for k in (0, 1))
        stored = self._posts().where(F.col("batch").isin(names) & F.col("block").isin(numbers))
        held = F.filter("keywords", lambda keyword: F.contains(F.lower("text"), keyword))
        found = stored.join(blocks, ["batch", "block"]).withColumn("keyword", F.explode(held))
        return found.select("keyword", *FEED_POSTS.fieldNames())

    def current_matches(self, keywords: DataFrame) -> DataFrame:
        """``(keyword, post_id)`` of the posts whose current version holds the keyword."""
        found = self.matches(keywords).select("keyword", "post_id", "ingested_at").distinct()
        newest = self._posts().join(found.select("post_id").distinct(), "post_id", "left_semi")
        newest = newest.groupBy("post_id").agg(F.max("ingested_at").alias("ingested_at"))
        return found.join(newest, ["post_id", "ingested_at"]).select("keyword", "post_id")
