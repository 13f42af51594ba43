"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes every stage's
result to the shared checkpoint folder and reads it again, so a stage starts from stored
rows whatever happens to the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.decontamination import decontaminate
from moodflow.llm.packing import pack_documents
from moodflow.llm.personal import learn_contexts, redacted, with_personal_data
from moodflow.llm.queries import TOXIC
from moodflow.llm.similarity import similar_documents
from moodflow.llm.toxicity import fit_toxicity, toxicity
from moodflow.sources.storage import fresh_location
from moodflow.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of all given labels does not call toxic."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(toxicity(F.col("text"), model) < TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id.

    Near copies share 80 % of their five-word shingles.  Rows without an id all stay; of
    rows that share an id and a text, one stays.
    """
    groups = similar_documents(docs, size=5, percent=80)
    copies = groups.groupBy("doc_id").agg(F.min(F.col("component_id") < F.col("doc_id")).alias("copy")).where("copy").select("doc_id")
    tag = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64("text"))
    return docs.withColumn("__tag", tag).join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "__tag"]).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    return decontaminate(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the personal data in them replaced by its kind."""
    found = with_personal_data(docs, learn_contexts(docs), name="__personal")
    text = redacted(F.col("text"), F.col("__personal"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        where = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(where)
        docs = spark.read.parquet(where)
    return docs
