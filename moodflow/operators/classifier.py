"""A sentiment classifier trained on posts that people have judged.

Training, saving, loading and scoring are Spark ML: a multinomial logistic regression over
hashed words and word pairs.  The size of the model is fixed by the number of hash slots, so
it does not grow with the posts, and whole texts are scored inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions.lexicon import LABELS
from moodflow.functions.text import clean
from moodflow.operators.feeds import latest_versions
from moodflow.operators.judgements import human_labels

_TEXT, _TERMS, _FEATURES, _CLASS = "__clean", "__terms", "__features", "__class"

#: Words, and every other character that is no space on its own (emoji and punctuation).
_WORDS = rf"regexp_extract_all(lower({_TEXT}), '([\\p{{L}}\\p{{M}}\\p{{N}}]+|[^\\s\\p{{L}}\\p{{M}}\\p{{N}}])', 1)"
_WITH_PAIRS = "concat(w, transform(slice(w, 2, greatest(size(w) - 1, 0)), (x, i) -> concat(w[i], ' ', x)))"


@dataclass(frozen=True)
class SentimentClassifier:
    """A trained pipeline; ``train``, ``save``, ``load`` and ``score``."""

    model: PipelineModel

    @staticmethod
    def train(labelled: DataFrame, text: str = "text", label: str = "label", slots: int = 1 << 16, regularisation: float = 0.03) -> "SentimentClassifier":
        """Learns from texts labelled POSITIVE, NEGATIVE or NEUTRAL.  Other labels, and texts that
        clean to nothing, are left out; if no row remains, that is an error."""
        number = F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col(label)) - 1
        rows = labelled.select(clean(text).alias(_TEXT), number.cast("double").alias(_CLASS))
        rows = rows.where((F.col(_TEXT) != "") & (F.col(_CLASS) >= 0))
        if rows.isEmpty():
            raise ValueError("there is no labelled text to learn from")
        stages = [
            SQLTransformer(statement=f"SELECT *, transform(array({_WORDS}), w -> {_WITH_PAIRS})[0] AS {_TERMS} FROM __THIS__"),
            HashingTF(inputCol=_TERMS, outputCol=_FEATURES, numFeatures=slots, binary=True),
            LogisticRegression(featuresCol=_FEATURES, labelCol=_CLASS, family="multinomial", regParam=regularisation, maxIter=25, aggregationDepth=3, predictionCol="__prediction", probabilityCol="__probability", rawPredictionCol="__raw"),
        ]
        return SentimentClassifier(Pipeline(stages=stages).fit(rows))

    def save(self, path: str) -> None:
        """Stores the model in a new folder."""
        self.model.write().save(path)

    @staticmethod
    def load(path: str) -> "SentimentClassifier":
        return SentimentClassifier(PipelineModel.load(path))

    def score(self, df: DataFrame, text: str = "text", label: str = "sentiment", score: str = "sentiment_score") -> DataFrame:
        """``df`` with the most likely label of each text and the model's confidence in it.

        Text that cleans to nothing is NEUTRAL with 0.0.  Equal texts get equal results.  Works on
        batch tables and streams alike.
        """
        scored = self.model.transform(df.withColumn(_TEXT, clean(text)))
        empty = F.col(_TEXT) == ""
        name = F.element_at(F.array(*[F.lit(x) for x in LABELS]), F.col("__prediction").cast("int") + 1)
        return scored.withColumns(
            {
                label: F.when(empty, F.lit("NEUTRAL")).otherwise(name),
                score: F.when(empty, F.lit(0.0)).otherwise(F.array_max(vector_to_array("__probability"))),
            }
        ).drop(_TEXT, _TERMS, _FEATURES, "__prediction", "__probability", "__raw")


def judged_posts(posts: DataFrame, judgements: DataFrame, hold_out: int = 5) -> DataFrame:
    """The current posts with their ``human_label`` (NULL if there is none) and whether they are
    ``held_out`` from training: those whose id is divisible by ``hold_out``."""
    current = latest_versions(posts.select("post_id", "ingested_at", "text")).drop("ingested_at")
    return current.join(human_labels(judgements), "post_id", "left").withColumn("held_out", F.col("post_id") % hold_out == 0)


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """One row: judged posts held out, and the share of them labelled like the readers by the model
    (``sentiment``), by the word list (``lexicon_label``) and by always giving the most common label."""
    tested = scored.where(F.col("held_out") & F.col("human_label").isNotNull())
    right = [F.avg((F.col(c) == F.col("human_label")).cast("double")) for c in ("sentiment", "lexicon_label")]
    commonest = F.greatest(*[F.avg((F.col("human_label") == x).cast("double")) for x in LABELS])
    return tested.agg(F.count("*").alias("n_posts"), right[0].alias("model"), right[1].alias("word_list"), commonest.alias("most_common_label"))
