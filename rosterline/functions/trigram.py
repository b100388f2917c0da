"""Word-trigram sets and their Jaccard similarity.

Lower-case the text and take each maximal run of Unicode letters and decimal digits as a
word. Pad each word with two spaces in front and one behind and collect the distinct
three-character substrings over all words. Similarity is shared trigrams over the size
of the union. Word order and punctuation do not matter; accents do.

Thresholds are rationals ``(num, den)`` and are tested in integers, so a similarity of
exactly 4/5 passes a 4/5 threshold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.functions.text import _col

WORD = r"[\p{L}\p{Nd}]+"

# Fuzzy name rule of the merge: at least four fifths of the trigrams shared.
FUZZY_THRESHOLD = (4, 5)
# Name search: at least three tenths shared.
SEARCH_THRESHOLD = (3, 10)


def trigrams(text) -> Column:
    """Sorted distinct word trigrams; NULL for NULL text, [] for text without words."""
    words = F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD), 0)

    def word_grams(w):
        padded = F.concat(F.lit("  "), w, F.lit(" "))
        return F.transform(F.sequence(F.lit(1), F.length(w) + 1),
                           lambda i: F.substr(padded, i, F.lit(3)))

    return F.array_sort(F.array_distinct(F.flatten(F.transform(words, word_grams))))


def shared_count(left, right) -> Column:
    return F.size(F.array_intersect(_col(left), _col(right)))


def union_count(left, right) -> Column:
    return F.size(_col(left)) + F.size(_col(right)) - shared_count(left, right)


def similarity(left, right) -> Column:
    """Shared over union of two trigram sets; 0 when either is empty, NULL for NULL."""
    shared = shared_count(left, right)
    union = F.size(_col(left)) + F.size(_col(right)) - shared
    return F.when(union > 0, shared / union).otherwise(F.lit(0.0))


def passes(shared, union, threshold=FUZZY_THRESHOLD) -> Column:
    """shared > 0 and shared / union >= num / den, in integers."""
    num, den = threshold
    return (_col(shared) > 0) & (_col(shared) * den >= _col(union) * num)


def prefix_length(n, threshold=FUZZY_THRESHOLD) -> Column:
    """How many of a set's rarest trigrams two sets must share one of to be able to
    reach the threshold: n - ceil(t * n) + 1 (Chaudhuri, Ganti and Kaushik, 2006)."""
    num, den = threshold
    size = _col(n)
    return size - F.floor((size * num + (den - 1)) / den) + 1
