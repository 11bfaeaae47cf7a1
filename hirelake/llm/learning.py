"""What the text classifiers share: which rows may teach, bounded samples, and gradient steps."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.session import broadcast_if_small, materialize

#: Rows that a sample holds at most on average, however many classes there are.
SAMPLE_ROWS = 20_000


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is kept from learning: crc32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample_by_class(labelled: DataFrame, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class in ``labelled`` (doc_id, label), the same ones on each run.

    Rows with a null id or label never teach, and of rows with equal id and label one does. A
    class with fewer rows is taken whole. With many classes each gets an equal share of
    ``SAMPLE_ROWS``, so the sample stays that small however large the input.
    """
    rows = labelled.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
    sizes = materialize(rows.groupBy("label").agg(F.count(F.lit(1)).alias("_size")))
    share = min(per_class, SAMPLE_ROWS / max(sizes.count(), 1))
    place = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    met = rows.join(broadcast_if_small(sizes), "label").where(place < share / F.col("_size"))
    return materialize(met.select("doc_id", "label").distinct())


def collect_features(
    documents: DataFrame, sample: DataFrame, features: Callable[[list[str]], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """(X, y) of the sampled documents. Texts become rows of fixed width on the executors.

    ``sample`` is stored and small, so it goes to the texts and the texts stay where they are.
    """

    @F.pandas_udf("binary")
    def row(texts: pd.Series) -> pd.Series:
        return pd.Series([x.astype(np.float16).tobytes() for x in features(texts.fillna("").tolist())], index=texts.index, dtype=object)

    texts = documents.select("doc_id", "text").join(broadcast_if_small(sample), "doc_id").select("doc_id", "label", row("text").alias("x"))
    got = sorted(texts.collect(), key=lambda r: (r["doc_id"], str(r["label"])))
    width = len(features([""])[0])
    x = np.frombuffer(b"".join(r["x"] for r in got), np.float16).reshape(len(got), width).astype(np.float32)
    return x, np.array([r["label"] for r in got])


class Adam:
    """Adam steps on a list of numpy arrays, in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.t = weights, rate, 0
        self.m = [np.zeros_like(w) for w in weights]
        self.v = [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.t += 1
        for w, g, m, v in zip(self.weights, gradients, self.m, self.v, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= self.rate * (m / (1 - 0.9**self.t)) / (np.sqrt(v / (1 - 0.99**self.t)) + 1e-8)


def batches(rows: int, size: int, epochs: int, seed: int):
    """Shuffled index batches for ``epochs`` passes."""
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(rows)
        yield from (order[i : i + size] for i in range(0, rows, size))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
