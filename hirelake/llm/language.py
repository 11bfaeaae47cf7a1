"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One linear n-gram classifier per bit predicts it, and
the language whose codeword costs least, each bit weighing by its accuracy in training, wins.
One wrong classifier is outvoted. A runner-up at nearly the same cost makes a text ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm import learning
from hirelake.llm.ngrams import ngram_counts, shares

BUCKETS = 1 << 12
SIZES = (1, 2, 3)
UNKNOWN = "und"
#: A lead of less than this share of the winning and second cost together is ambiguous.
MARGIN = 0.02


@dataclass
class CodeModel:
    languages: list[str]
    codewords: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # n-grams x bits
    bias: np.ndarray
    trust: np.ndarray  # weight of each bit, from its accuracy in training


def codewords(languages: int, bits: int, seed: int = 7) -> np.ndarray:
    """Codewords far apart from each other: the best of many random draws by least, then total, distance."""
    rng = np.random.default_rng(seed)
    best, far = None, (-1, -1)
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], np.int8), (languages, bits)).astype(np.float32)
        code[:, np.abs(code.sum(axis=0)) == languages] *= np.where(np.arange(languages) % 2, 1, -1)[:, None]
        apart = ((bits - code @ code.T) / 2)[np.triu_indices(languages, 1)]
        if (score := (apart.min(initial=bits), apart.sum())) > far:
            best, far = code, score
    return best


def _features(texts: list[str]) -> np.ndarray:
    return np.concatenate([shares(c) for _, _, c in ngram_counts(texts, BUCKETS, SIZES)])


def fit(x: np.ndarray, y: np.ndarray, epochs: int = 15, seed: int = 7) -> CodeModel:
    """Train the classifiers of all bits on n-gram rows ``x`` and language names ``y``."""
    names, index = np.unique(y.astype(str), return_inverse=True) if len(y) else (np.array([], str), np.array([], int))
    bits = max(15, 4 * int(np.ceil(np.log2(max(len(names), 2)))))
    code = codewords(len(names), bits, seed)
    weights, bias = np.zeros((BUCKETS, bits), np.float32), np.zeros(bits, np.float32)
    adam = learning.Adam([weights, bias], 0.05)
    for rows in learning.batches(len(y), 64, epochs, seed):
        want = code[index[rows]]
        error = -want * learning.sigmoid(-want * (x[rows] @ weights + bias)) / len(rows)
        adam.step([x[rows].T @ error + 1e-5 * weights, error.sum(axis=0)])
    right = ((x @ weights + bias) * code[index] > 0).mean(axis=0) if len(y) else np.ones(bits)
    trust = np.clip(2 * right - 1, 0.05, 1)
    return CodeModel(names.tolist(), code, weights, bias, (trust / trust.sum()).astype(np.float32))


def train(documents: DataFrame, labels: DataFrame, per_language: int = 600) -> CodeModel:
    """Fit on about ``per_language`` documents of each language; ``labels`` has doc_id and label."""
    return fit(*learning.collect_features(documents, learning.sample_by_class(labels, per_language), _features))


def decode(model: CodeModel, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index of the cheapest codeword, its softmax share, whether the runner-up is nearly as cheap) by row."""
    margin = np.clip(x @ model.weights + model.bias, -30, 30)
    cost = np.stack([np.log1p(np.exp(-margin * word)) @ model.trust for word in model.codewords], axis=1)
    best = cost.argmin(axis=1)
    share = np.exp(4 * (cost.min(axis=1, keepdims=True) - cost))
    near = np.sort(cost, axis=1)[:, :2]
    close = (near[:, 1] - near[:, 0] < MARGIN * near.sum(axis=1)) if cost.shape[1] > 1 else np.zeros(len(x), bool)
    return best, 1 / share.sum(axis=1), close


def language(model: CodeModel, text: Column) -> Column:
    """Struct (lang, score, ambiguous) of the whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is every text if
    the model has learned no language.
    """

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        lang, score, close = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts), bool)
        known = np.array([bool(model.languages) and any(map(str.isalpha, t)) for t in texts], bool)
        if model.languages:
            names = np.array(model.languages, object)
            for first, end, counts in ngram_counts(texts, BUCKETS, SIZES):
                best, share, near = decode(model, shares(counts))
                lang[first:end], score[first:end], close[first:end] = names[best], share, near
        lang[~known], score[~known], close[~known] = UNKNOWN, 0.0, False
        return pd.DataFrame({"lang": lang, "score": score, "ambiguous": close})

    return predict(text)
