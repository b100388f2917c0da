"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1. One binary classifier per bit, over counts of byte
trigrams, predicts on which side of the split a text falls. The codeword with the least total
loss wins; a bit weighs as much as its classifier was right about on its own sample, so
wrong bits are outvoted. A text whose best two codewords are close is flagged as ambiguous.

The classifiers are fitted on the driver from at most ``sample_rows`` labelled texts, picked by
a hash of their id; everything else runs in the tasks.

Defined cases: a text without a letter, or null, is ``und`` with score 0, as is every text
if no row is labelled; with one known language every text is that; rows of the sample are taken whole,
and repeated ones count again.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.words import chunks

BINS = 4096
SAMPLE_ROWS = 4000
UNKNOWN = "und"


def trigram_counts(texts: pa.Array):
    """Chunk by chunk: rows, the bin of each byte trigram (letters folded) and the bounds of each text. Every text
    ends in separators of its own."""
    fold = np.arange(256, dtype=np.uint32)
    fold[65:91] += 32
    fold[: 0x40] = 0x20  # digits, white space and most signs are one separator
    for rows, data, bounds in chunks(texts):
        b = np.concatenate((fold[data], np.full(2, 0x20, np.uint32)))
        second, third, ends = b[1:-1].copy(), b[2:].copy(), bounds[1:]
        second[ends[ends > 0] - 1] = third[ends[ends > 0] - 1] = third[ends[ends > 1] - 2] = 0x20
        bins = ((b[:-2] * np.uint32(0x9E3779B1) ^ second * np.uint32(0x85EBCA6B) ^ third * np.uint32(0xC2B2AE35))
                * np.uint32(0x27D4EB2F)) >> np.uint32(20)
        yield rows, bins, bounds


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A +1/-1 codeword for each of n languages. Up to seven get every possible split; more get the
    farthest-apart of some random codes, with bits in proportion to the logarithm of n."""
    if n < 3:
        return np.array([[1], [-1]])[:n]
    if n <= 7:
        splits = [[-1 if i in side else 1 for i in range(n)]
                  for k in range(1, n) for side in combinations(range(1, n), k)]
        return np.array(splits).T
    rng, bits = np.random.default_rng(seed), 10 * int(np.ceil(np.log2(n)))
    draws = [rng.choice([-1, 1], (n, bits)) for _ in range(200)]
    return min(draws, key=lambda c: np.max(c @ c.T - 2 * bits * np.eye(n)))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray   # bins x bits
    bias: np.ndarray
    trust: np.ndarray     # per bit

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language, its share of the exponential of minus the losses, and the gap to the next."""
        loss = np.log1p(np.exp(-np.clip(margins[:, None, :] * self.codes, -30, 30)))
        loss = (loss * self.trust).sum(2)
        share = np.exp(loss.min(1, keepdims=True) - loss)
        share /= share.sum(1, keepdims=True)
        ranked = np.sort(share, 1)
        gap = ranked[:, -1] - (ranked[:, -2] if share.shape[1] > 1 else 0)
        return share.argmax(1), share.max(1), gap


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        sample_rows: int = SAMPLE_ROWS, steps: int = 300) -> LanguageModel | None:
    """Fit on the rows that have a language. None if there are none."""
    ids = (labelled.filter(F.col(lang_col).isNotNull()).select(id_col).distinct()
           .orderBy(F.xxhash64(id_col), id_col).limit(sample_rows))
    sample = (labelled.filter(F.col(lang_col).isNotNull()).select(id_col, lang_col, text_col)
              .join(F.broadcast(ids), id_col)  # at most sample_rows ids
              .select(F.col(lang_col).alias("lang"), _frequencies()(F.col(text_col)).alias("f")).toArrow())
    if not len(sample):
        return None
    lang = np.array(sample["lang"].to_pylist(), object)
    x = np.frombuffer(b"".join(sample["f"].to_pylist()), np.float16).reshape(-1, BINS).astype(np.float32)
    languages = sorted(set(lang))
    codes = codewords(len(languages))
    target = codes[np.searchsorted(languages, lang)].astype(np.float32)
    weights, bias = np.zeros((BINS, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    for step in range(steps):  # logistic regression of all bits at once
        slope = -target / (1 + np.exp(np.clip(target * (x @ weights + bias), -30, 30))) / len(x)
        weights -= 8 * (x.T @ slope + 1e-5 * weights)
        bias -= slope.sum(0)
    right = (np.sign(x @ weights + bias) == target).mean(0)
    return LanguageModel(languages, codes, weights, bias, np.maximum(2 * right - 1, 0.01))


def _frequencies():
    @F.arrow_udf("binary")
    def frequencies(texts: pa.Array) -> pa.Array:
        out = []
        for _, bins, bounds in trigram_counts(texts):
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                x = np.sqrt(np.bincount(bins[lo:hi], minlength=BINS))
                out.append((x / max(np.linalg.norm(x), 1)).astype(np.float16).tobytes())
        return pa.array(out, pa.binary())
    return frequencies


def identify(text: str | Column, model: LanguageModel | None, least_gap: float = 0.2) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``ambiguous``."""
    kind = "struct<lang string, score double, ambiguous boolean>"
    text = F.col(text) if isinstance(text, str) else text
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if model is None:
        return none

    @F.arrow_udf(kind)
    def classify(texts: pa.Array) -> pa.Array:
        margins = np.zeros((len(texts), model.weights.shape[1]), np.float32)
        for rows, bins, bounds in trigram_counts(texts):
            for i, lo, hi in zip(range(rows.start, rows.stop), bounds[:-1], bounds[1:]):
                x = np.sqrt(np.bincount(bins[lo:hi], minlength=BINS)).astype(np.float32)
                margins[i] = x @ model.weights / max(np.linalg.norm(x), 1) + model.bias
        best, score, gap = model.decode(margins) if len(texts) else (np.zeros(0, int),) * 3
        names = pa.array(np.array(model.languages, object)[best], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(score, pa.float64()), pa.array(gap < least_gap)],
                                          names=["lang", "score", "ambiguous"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), classify(text)).otherwise(none)
