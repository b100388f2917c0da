"""Text quality from positive and unlabelled examples.

Trusted good texts are the positives; unlabelled web texts are a mixture of good and bad. With
the share of good texts in that mixture (the class prior), the risk on bad texts is the risk on the
mixture less the part that good texts have in it. A logistic model minimises the sum, and
whenever that estimate for the bad texts falls below zero, which is overfitting, a step
goes back instead of on.

Features describe how a text is written, not what it says: how often one kind of character
follows another, and how much words repeat. The model is fitted on the driver from at most
``sample_rows`` texts of each kind, picked by a hash of their id.

Defined cases: null and empty texts have all features zero and get the score that follows; without
positives or unlabelled rows every score is the prior; repeated rows count again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.words import hash_words

SAMPLE_ROWS = 6000

# Kinds of characters: other, a-z, A-Z, digits, spaces, line ends, sentence signs, other ASCII signs, not ASCII.
KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:?!'\"-()",
                                [b for b in b"#$%&*+/<=>@[]\\^_`{|}~"], range(128, 256)), start=1):
    KINDS[list(_bytes)] = _kind
N_KINDS = 9
N_FEATURES = N_KINDS * N_KINDS + 5


def describe(texts: pa.Array) -> np.ndarray:
    """A row of features for each text."""
    out = np.zeros((len(texts), N_FEATURES), np.float32)
    for words in hash_words(texts, fold_case=True):
        n = len(words.counts)
        length = np.diff(words.bounds)
        kind = KINDS[words.data]
        text = np.repeat(np.arange(n), length)
        following = np.append(kind, 0)[1:]
        following[words.bounds[1:][length > 0] - 1] = 0  # nothing follows the last character of a text
        pair = kind * N_KINDS + following
        table = np.bincount(text * N_KINDS ** 2 + pair, minlength=n * N_KINDS ** 2).reshape(n, -1)
        here = out[words.rows]
        here[:, : N_KINDS ** 2] = np.sqrt(table / np.maximum(length, 1)[:, None])
        owner, count = words.text_of_word(), np.maximum(words.counts, 1)
        again = np.zeros(len(owner), bool)
        again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
        here[:, -5] = np.bincount(owner, again, n) / count
        for column, run in ((-4, 1), (-3, 4)):  # share of words, and of runs of four, seen before in the text
            hashes, at = words.grams(run)
            order = np.lexsort((hashes, owner[at]))
            same = (hashes[order][1:] == hashes[order][:-1]) & (owner[at][order][1:] == owner[at][order][:-1])
            here[:, column] = np.bincount(owner[at][order][1:], same, n) / count
        here[:, -2] = np.log1p(words.counts) / 10
        here[:, -1] = np.minimum(length / count, 50) / 50
    return out


def _features():
    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for x in describe(texts)], pa.binary())
    return features


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = (features - self.mean) / self.scale @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _sample(docs: DataFrame, id_col: str, text_col: str, ids: DataFrame, rows: int) -> np.ndarray:
    few = ids.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(rows)
    found = (docs.select(id_col, text_col).join(F.broadcast(few), id_col)  # at most sample_rows ids
             .select(_features()(F.col(text_col)).alias("f")).toArrow())
    return np.frombuffer(b"".join(found["f"].to_pylist()), np.float32).reshape(-1, N_FEATURES).astype(np.float64)


def fit(docs: DataFrame, positives: DataFrame, prior: float, id_col: str = "doc_id", text_col: str = "text",
        sample_rows: int = SAMPLE_ROWS, steps: int = 1500, rate: float = 0.05) -> QualityModel:
    """``positives`` holds ids of good texts; all ``docs`` are the unlabelled mixture, of which the
    share ``prior`` is good."""
    good = _sample(docs, id_col, text_col, positives, sample_rows)
    mixed = _sample(docs, id_col, text_col, docs, sample_rows)
    prior = float(np.clip(prior, 0.02, 0.98))
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), np.log(prior / (1 - prior)))
    mean, scale = mixed.mean(0), mixed.std(0) + 1e-2
    good, mixed = (good - mean) / scale, (mixed - mean) / scale
    weights, bias = np.zeros(N_FEATURES), 0.0
    first, second = np.zeros(N_FEATURES + 1), np.zeros(N_FEATURES + 1)

    def risk(x: np.ndarray, sign: int) -> tuple[float, np.ndarray]:
        """Mean logistic loss of calling x good (sign 1) or bad (-1), and its slope."""
        margin = np.clip(sign * (x @ weights + bias), -30, 30)
        pull = -sign / (1 + np.exp(margin)) / len(x)
        return float(np.log1p(np.exp(-margin)).mean()), np.append(pull @ x, pull.sum())

    for step in range(1, steps + 1):
        (_, good_slope), (good_as_bad, back), (mixed_as_bad, mixed_slope) = risk(good, 1), risk(good, -1), risk(mixed, -1)
        bad_slope = mixed_slope - prior * back
        slope = -bad_slope if mixed_as_bad < prior * good_as_bad else prior * good_slope + bad_slope
        slope += 1e-3 * np.append(weights, 0)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return QualityModel(mean, scale, weights, float(bias))


def class_prior(labels: DataFrame, label_col: str = "quality", default: float = 0.8) -> float:
    """The share of good texts among those that were judged."""
    share = labels.agg(F.avg(F.col(label_col).cast("double"))).first()[0]
    return default if share is None else share


def score(text: str | Column, model: QualityModel) -> Column:
    """Quality from 0 to 1."""
    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(describe(texts)), pa.float64())
    return rate(F.col(text) if isinstance(text, str) else text)
