"""Pretrained text classifiers applied in Arrow batches on the executors.

A *loader* is a picklable, zero-argument callable returning a predict function
``list[str] -> list[dict]``; each dict may carry ``label`` and ``score``.  It runs at
most once per Python worker process: the predict function is cached under the
loader's ``key``.  Load or inference errors propagate; there is no fallback to the
word list.
"""

from __future__ import annotations

import importlib.util
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

DEFAULT_MODEL = "distilbert-base-uncased-finetuned-sst-2-english"
PREDICTION_TYPE = "struct<label:string,score:double>"

PredictFn = Callable[[list[str]], list[dict]]

_PREDICTORS: dict[str, PredictFn] = {}


def assigned_gpu() -> int | None:
    """The first GPU that Spark's resource scheduling assigned to the running task
    (``spark.task.resource.gpu.amount``), or None outside a task or without one."""
    from pyspark import TaskContext

    ctx = TaskContext.get()
    gpus = ctx.resources().get("gpu") if ctx is not None else None
    if gpus is None or not gpus.addresses:
        return None
    return int(gpus.addresses[0])


CPU_SETTINGS = ("0", "false", "no", "cpu")


def resolve_device(setting: str | int | None = "auto", assigned: int | None = None) -> int:
    """Device index for a pipeline: -1 is the CPU, any other number a GPU.

    ``CPU_SETTINGS`` (trimmed, any case) ask for the CPU.  Otherwise the task's own GPU is
    taken if Spark assigned one, so that tasks on one machine use different devices, else
    GPU 0; without CUDA it is the CPU.
    """
    wants_gpu = str(setting).strip().lower() not in CPU_SETTINGS
    return (assigned or 0) if wants_gpu and _has_cuda() else -1


def _has_cuda() -> bool:
    try:
        import torch
    except ImportError:
        return False
    return torch.cuda.is_available()


def model_library_available() -> bool:
    return importlib.util.find_spec("transformers") is not None


@dataclass(frozen=True)
class TransformersLoader:
    """Loads a Hugging Face text-classification pipeline.  Over-long inputs are
    truncated to the model's maximum length."""

    model: str = DEFAULT_MODEL
    device: str = "auto"
    truncation: bool = True

    @property
    def key(self) -> str:
        return f"transformers:{self.model}:{self.device}:{self.truncation}:{assigned_gpu()}"

    def __call__(self) -> PredictFn:
        from transformers import pipeline

        pipe = pipeline(
            "sentiment-analysis", model=self.model, device=resolve_device(self.device, assigned_gpu())
        )
        truncation = self.truncation

        def predict(texts: list[str]) -> list[dict]:
            return list(pipe(texts, truncation=truncation))

        return predict


def _predictor(loader) -> PredictFn:
    key = loader.key  # names the model, whatever object loads it
    fn = _PREDICTORS.get(key)
    if fn is None:
        fn = loader()
        _PREDICTORS[key] = fn
    return fn


def _normalise(pred) -> tuple[str, float]:
    pred = pred if isinstance(pred, dict) else {}
    label = pred.get("label")
    score = pred.get("score")
    return (
        "NEUTRAL" if label is None else str(label).upper(),
        0.0 if score is None else float(score),
    )


def predict_batches(loader, batch_size: int, texts: pd.Series) -> pd.DataFrame:
    """Labels and scores for one Arrow batch of cleaned texts; empty text is
    NEUTRAL 0.0 and never reaches the model."""
    labels = ["NEUTRAL"] * len(texts)
    scores = [0.0] * len(texts)
    todo = [i for i, t in enumerate(texts) if t]  # '' and None are skipped
    if todo:
        predict = _predictor(loader)
        for start in range(0, len(todo), batch_size):
            chunk = todo[start : start + batch_size]
            preds = predict([texts.iat[i] for i in chunk])
            if len(preds) != len(chunk):
                raise ValueError(f"model returned {len(preds)} predictions for {len(chunk)} texts")
            for i, pred in zip(chunk, preds):
                labels[i], scores[i] = _normalise(pred)
    return pd.DataFrame({"label": labels, "score": scores})


def prediction_udf(loader, batch_size: int = 64):
    """Iterator pandas UDF mapping cleaned text to ``struct<label, score>``.

    Marked non-deterministic so a filter on its output does not plan the model twice.
    """

    @pandas_udf(PREDICTION_TYPE)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield predict_batches(loader, batch_size, texts)

    return predict.asNondeterministic()


def array_prediction_udf(loader, batch_size: int = 64):
    """Iterator pandas UDF mapping an array of cleaned texts to an array of
    predictions of the same length and order.  Each Arrow batch is flattened,
    classified in model batches, and split back per row, with no shuffle."""

    @pandas_udf("array<" + PREDICTION_TYPE + ">")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for arrays in batches:
            lengths = [0 if a is None else len(a) for a in arrays]
            flat = pd.Series(
                [t for a in arrays if a is not None for t in a], dtype=object
            )
            preds = predict_batches(loader, batch_size, flat)
            out, pos = [], 0
            for n in lengths:
                part = preds.iloc[pos : pos + n]
                out.append([{"label": l, "score": s} for l, s in zip(part["label"], part["score"])])
                pos += n
            yield pd.Series(out)

    return predict.asNondeterministic()


@dataclass(frozen=True)
class ModelScorer:
    """Scores with a pretrained classifier.  ``loader`` defaults to the Hugging Face
    pipeline named by ``model``."""

    loader: object = field(default_factory=TransformersLoader)
    batch_size: int = 64

    def prediction(self, cleaned: Column) -> Column:
        return prediction_udf(self.loader, self.batch_size)(cleaned)

    def array_prediction(self, cleaned_arrays: Column) -> Column:
        return array_prediction_udf(self.loader, self.batch_size)(cleaned_arrays)


def default_model_scorer(model: str = DEFAULT_MODEL, device: str = "auto") -> ModelScorer:
    return ModelScorer(TransformersLoader(model=model, device=device))
