"""Toxicity scores from subword-bag embeddings.

A text is the average of its character n-gram vectors, fed to a linear softmax; vectors and
softmax are trained together. A misspelled insult shares most n-grams, so it lands near the
spelling seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm import learning
from hirelake.llm.ngrams import ngram_counts

BUCKETS = 1 << 14
SIZES = (3, 4, 5)
#: Each average takes in this many zero vectors, so that a few words alone make no extreme score.
PADDING = 100


@dataclass
class SubwordModel:
    vectors: np.ndarray  # a vector for each hashed n-gram
    softmax: np.ndarray  # vector size x 2
    bias: np.ndarray


def _shares(texts: list[str]) -> np.ndarray:
    return np.concatenate([c / (c.sum(axis=1, keepdims=True) + PADDING) for _, _, c in ngram_counts(texts, BUCKETS, SIZES)])


def fit(x: np.ndarray, y: np.ndarray, toxic_share: float, size: int = 16, epochs: int = 20, seed: int = 7) -> SubwordModel:
    """Train vectors and softmax together on n-gram shares ``x`` and classes ``y`` (0 or 1).

    Frequent n-grams vary most, so shares are scaled by the root of their mean while learning
    and the vectors by the same afterwards. Both classes weigh the same in the loss; the bias
    then moves half-way to ``toxic_share``, the share of class 1 among all labelled rows.
    Without rows of both classes every text gets a score near the class seen, or near 0.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (BUCKETS, size)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (size, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    if len(np.unique(y)) < 2:
        return SubwordModel(vectors, softmax * 0, np.array((0, 20) if len(y) and y[0] == 1 else (20, 0), np.float32))
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-5)
    scale /= np.sqrt(np.mean([((row * scale) ** 2).sum() for row in x]))
    hot = np.eye(2, dtype=np.float32)[y.astype(int)]
    weight = (len(y) / (2 * hot.sum(axis=0)))[y.astype(int)].astype(np.float32)
    steps = list(learning.batches(len(y), 32, epochs, seed))
    for i, rows in enumerate(steps):
        grams = x[rows] * scale
        bag = grams @ vectors
        z = bag @ softmax + bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        error = (p - hot[rows]) * weight[rows, None] / len(rows)
        rate = np.float32(10 * (1 - i / len(steps)))
        slope = bag.T @ error
        vectors -= rate * (grams.T @ (error @ softmax.T) + 1e-4 * vectors)
        softmax -= rate / 10 * slope
        bias -= rate / 10 * error.sum(axis=0)
    bias[1] += np.log(toxic_share / (1 - toxic_share)) / 2
    return SubwordModel(vectors * scale[:, None], softmax, bias)


def train(documents: DataFrame, labels: DataFrame, per_class: int = 1000) -> SubwordModel:
    """Fit on about ``per_class`` labelled documents of each class; ``labels`` has doc_id and label (0 or 1)."""
    share = labels.where(F.col("label").isin(0, 1)).agg(F.avg("label")).first()[0]
    return fit(*learning.collect_features(documents, learning.sample_by_class(labels, per_class), _shares), share or 0.0)


def toxicity(model: SubwordModel, text: Column) -> Column:
    """Score from 0 to 1 of the whole text; null and empty texts get the score of a text without words."""
    per_ngram = (model.vectors @ (model.softmax[:, 1] - model.softmax[:, 0])).astype(np.float32)
    bias = float(model.bias[1] - model.bias[0])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts))
        for first, end, counts in ngram_counts(texts.fillna("").tolist(), BUCKETS, SIZES):
            out[first:end] = learning.sigmoid((counts @ per_ngram) / (counts.sum(axis=1) + PADDING) + bias)
        return pd.Series(out)

    return score(text)
