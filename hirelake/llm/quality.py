"""Quality scores learned from preferences.

A Bradley-Terry model gives each document a strength; of a good and a poor document the good
one wins with the logistic of the difference of strengths. Strengths are linear in text
features, so the loss needs only feature differences. The cut between good and poor is the
quantile of strengths that matches the share of poor documents among the labelled ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm import learning
from hirelake.llm.ngrams import ngram_counts, shares
from hirelake.session import broadcast_if_small, materialize

BUCKETS = 1 << 12
SIZES = (1, 2, 3)
#: The score at the cut; documents below it count as poor.
CUT = 0.3
#: Texts whose features are held at once, texts of each class in a step, and steps for a small part at least.
CHUNK, BATCH, STEPS = 1024, 64, 400
#: Bytes of text in a part, and documents of each class that a part should have at least.
PART_BYTES, LEAST = 64 << 20, 500


@dataclass
class RankingModel:
    weights: np.ndarray
    cut: float  # strength at the quantile that parts poor from good documents
    scale: float


def _layout(text: str) -> tuple[float, ...]:
    """Repetition and shape, which n-gram shares don't show."""
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n, m = max(len(words), 1), max(len(lines), 1)
    return (
        len(set(words)) / n**0.8,
        len(set(lines)) / m,
        min(n / m, 100) / 100,
        min(len(text) / n, 30) / 30,
        min(np.log1p(n) / 10, 1.5),
        sum(w[:1].isupper() for w in words) / n,
    )


def features(texts: list[str]) -> np.ndarray:
    """Rows of hashed n-gram shares followed by layout figures."""
    grams = np.concatenate([shares(c) for _, _, c in ngram_counts(texts, BUCKETS, SIZES, words=False)])
    return np.hstack([grams, np.array([_layout(t) for t in texts], np.float32)])


def _strengths(texts: list[str], weights: np.ndarray) -> np.ndarray:
    return np.concatenate([features(texts[i : i + 256]) @ weights for i in range(0, len(texts), 256)] or [np.zeros(0)])


def _spread(rows: np.ndarray, chunks: int) -> list[np.ndarray]:
    """``rows`` in ``chunks`` parts of ``BATCH`` at least; few rows come in several parts."""
    return np.array_split(np.resize(rows, max(len(rows), chunks * BATCH)), chunks)


def fit(texts: list[str], label: np.ndarray, seed: int = 7) -> np.ndarray:
    """Weights of the strengths, learned from all ``texts``; each class (1 good, 0 poor) has some.

    Features are held for about ``CHUNK`` texts at a time. Every step compares each good text of
    a batch with each poor one, and the batches of a chunk go round all its texts.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros(len(features([""])[0]), np.float32)
    adam, chunks = learning.Adam([weights], 0.02), len(texts) // CHUNK + 1
    sides = [_spread(rng.permutation(np.flatnonzero(label == k)), chunks) for k in (1, 0)]
    for good, poor in zip(*sides, strict=True):
        x = features([texts[i] for i in (*good, *poor)])
        steps = max(STEPS // chunks, -(-max(len(good), len(poor)) // BATCH) * 4)
        wins = np.resize(rng.permutation(len(good)), (steps, BATCH))
        losses = np.resize(len(good) + rng.permutation(len(poor)), (steps, BATCH))
        for i, j in zip(wins, losses, strict=True):
            won, lost = x[i], x[j]
            wrong = 1 - learning.sigmoid((won @ weights)[:, None] - (lost @ weights)[None, :])
            adam.step([(wrong.sum(0) @ lost - wrong.sum(1) @ won) / wrong.size + 1e-4 * weights])
    return weights


def train(documents: DataFrame, labels: DataFrame, part_rows: int = 10_000) -> RankingModel:
    """Fit on every labelled document; ``labels`` has doc_id and label (1 good, 0 poor).

    Documents are dealt into parts of about ``part_rows``. Each part learns weights from all its
    texts, and the model has their mean. A rare class goes to several parts, so that all have
    both. The cut is then taken from the strengths of all labelled documents. Without documents
    of both classes there is no preference: every text gets the same score.
    """
    known = materialize(labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", "label").distinct())
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(broadcast_if_small(known), "doc_id")
    sizes = {r[0]: r[1:] for r in texts.groupBy("label").agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).collect()}
    if len(sizes) < 2:
        return RankingModel(np.zeros(len(features([""])[0]), np.float32), -1.0 if 1 in sizes else 1.0, 1.0)
    (poor, poor_bytes), (good, good_bytes) = sizes[0], sizes[1]
    parts = max((poor + good) // part_rows, (poor_bytes + good_bytes) // PART_BYTES) + 1
    copies = {k: min(parts, -(-parts * LEAST // n)) for k, n in ((0, poor), (1, good))}
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0]) - 1))
    dealt = texts.withColumn("_copy", copy).withColumn("part", F.pmod(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) + F.col("_copy"), F.lit(parts)))

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "label", "text"])
        return pd.DataFrame({"weights": [fit(part["text"].tolist(), part["label"].to_numpy()).astype(float)]})

    learned = dealt.select("part", "doc_id", "label", "text").groupBy("part").applyInPandas(learn, "weights array<double>")
    weights = learned.select(Summarizer.mean(array_to_vector("weights"))).first()[0].toArray().astype(np.float32)

    @F.pandas_udf("double")
    def strength(text: pd.Series) -> pd.Series:
        return pd.Series(_strengths(text.tolist(), weights))

    # Rounded, so that there are few different values however many documents there are.
    found = texts.select("label", F.round(strength("text"), 4).alias("s"))
    middle = [F.percentile(F.when(F.col("label") == k, F.col("s")), F.lit(0.5)) for k in (1, 0)]
    beside = F.percentile("s", F.array(*(F.lit(i / (poor + good - 1)) for i in (poor - 1, poor))))
    cut, high, low = found.agg(beside, *middle).first()
    return RankingModel(weights, float(np.mean(cut)), float(4 / max(high - low, 1e-6)))


def quality(model: RankingModel, text: Column) -> Column:
    """Score from 0 to 1 of the whole text, ``CUT`` at the cut; null is scored as the empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = _strengths(texts.fillna("").tolist(), model.weights)
        return pd.Series(learning.sigmoid(model.scale * (out - model.cut) * 2 + np.log(CUT / (1 - CUT))))

    return score(text)
