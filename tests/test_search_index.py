"""The keyword index against plain substring search."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from moodflow.operators.feeds import latest_versions, search_posts
from moodflow.operators.search_index import KeywordIndex
from moodflow.sources.tables import read_table

KEYWORDS = ["plush", "PLÜSCH", "a", "🧸", "s", "e b", "<", "zz no such", "ab", "12", "", None, "plush"]


def _keywords(spark):
    return spark.createDataFrame([(k,) for k in KEYWORDS], "keyword string")


def test_an_extended_index_answers_like_a_new_one_and_like_a_scan(spark, sf0001, scratch):
    posts = read_table(spark, sf0001, "feed_posts")
    early = F.col("ingested_at") < posts.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    grown, whole = KeywordIndex(spark, f"{scratch}/grown"), KeywordIndex(spark, f"{scratch}/whole")
    grown.add(posts.where(early), "one", block_posts=40)
    for _ in range(2):  # adding a batch again changes nothing
        grown.add(posts.where(~early), "two", block_posts=40)
    whole.add(posts, "all", block_posts=10**9)
    current = latest_versions(posts.select("post_id", "ingested_at", "text")).collect()
    expected = sorted((k, p.post_id) for k in {k.lower() for k in KEYWORDS if k} for p in current if k in (p.text or "").lower())
    for index in (grown, whole):
        assert sorted(map(tuple, index.current_matches(_keywords(spark)).collect())) == expected
    for keyword in ("plush", "a", "no such words"):
        found = grown.matches(spark.createDataFrame([(keyword,)], "keyword string"))
        assert search_posts(found, keyword, n=50).collect() == search_posts(posts, keyword, n=50).collect()


def test_a_rare_keyword_reads_few_blocks(spark, sf0001, scratch):
    posts = read_table(spark, sf0001, "feed_posts")
    marked = posts.where("text != ''").orderBy("post_id", "ingested_at").limit(1).withColumn("text", F.lit("an extraordinary zyzzyva"))
    index = KeywordIndex(spark, scratch)
    index.add(posts.unionByName(marked), "all", block_posts=20)
    asked = spark.createDataFrame([("zyzzyva",)], "keyword string")
    assert index.blocks(asked).count() == 1
    plan = index.matches(asked)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*\(block#\d+ = \d+\)", plan)  # one folder of posts is read
    assert index.matches(asked).count() == 1
