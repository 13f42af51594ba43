"""The corpus jobs over a folder of Parquet tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.decontamination import contamination
from moodflow.llm.language_model import score_documents
from moodflow.llm.neighbours import nearest
from moodflow.llm.packing import pack_documents
from moodflow.llm.personal import KINDS as PERSONAL_KINDS
from moodflow.llm.personal import learn_contexts, with_personal_data
from moodflow.llm.phrases import collocations
from moodflow.llm.repeats import remove_repeats
from moodflow.llm.secrets import KINDS, secret_spans
from moodflow.llm.similarity import similar_documents
from moodflow.llm.spelling import spelling_forms, vocabulary
from moodflow.llm.token_counts import count_tokens
from moodflow.llm.toxicity import fit_toxicity, toxicity
from moodflow.sources.tables import table_path

#: The score from which on a document counts as toxic.
TOXIC = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it holds."""
    found = contamination(F.col("text"), _table(spark, data_dir, "benchmark"))
    docs = _table(spark, data_dir, "documents").select("doc_id", found.alias("found"))
    items = F.array_sort(F.array_distinct("found.matches.item_id"))
    words_hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return docs.select(
        "doc_id",
        F.col("found.n_words").cast("long").alias("n_words"),
        words_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
        F.col("found.matches").alias("matches"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages from earlier in the corpus are removed."""
    kept = remove_repeats(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"), "removed")


def _held_out(parts: int, left: int) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id decides."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == left, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document; a quarter of the labels is held out to measure the model."""
    docs, held_out = _table(spark, data_dir, "documents"), _held_out(4, 2)
    model = fit_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return pack_documents(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_digest(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    """The number of spans of each known kind, a hash of these spans, and all spans as text."""
    known = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    counts = [F.size(F.array_remove(F.col(f"{spans}.kind"), kind)) for kind in kinds]
    counts = [(F.size(spans) - others).cast("long").alias(f"n_{kind}") for kind, others in zip(kinds, counts)]
    return [*counts, F.sha2(_joined(known).cast("binary"), 256).alias("base_sha256"), _joined(F.col(spans)).alias("spans")]


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other random-looking strings."""
    docs = _table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    return docs.select("doc_id", *_span_digest("found", KINDS[:3]))


def personal_data_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds addresses, card and phone numbers and other identifiers of people."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_personal_data(docs, learn_contexts(docs), name="found")
    return found.select("doc_id", *_span_digest("found", PERSONAL_KINDS[:4]))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is; a seventh of the documents is held out to measure the model."""
    return score_documents(_table(spark, data_dir, "documents"), _held_out(7, 2))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most closely."""
    return collocations(_table(spark, data_dir, "documents"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word and the form it is a variant of; some words lose a letter first, to have known misspellings."""
    return spelling_forms(vocabulary(_table(spark, data_dir, "documents"), drop_letter_every=97))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes and tokens each document has, and whether it exceeds a context of 512 tokens."""
    return count_tokens(_table(spark, data_dir, "documents")).select("doc_id", "n_bytes", "n_tokens", "over_limit")
