"""Document fingerprints: the k smallest hashes of a text's word shingles.

A fingerprint has a fixed size whatever the text's length. Fingerprints of
parts merge into that of the whole, and two of them estimate how much of their
texts' shingles are shared. All functions build plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.llm.common import SPACES, lower_ascii

#: Hashes kept per text; the standard error of a likeness is at most 0.5 / sqrt(K).
K = 128
SHINGLE_WORDS = 5


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fingerprint(text: Column, k: int = K, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest distinct 64-bit shingle hashes, ascending.

    A text with fewer words than a shingle has one shingle, all its words. A
    null text, or one without words, has an empty fingerprint.
    """
    trimmed = F.btrim(lower_ascii(text), F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))

    def shingles(w: Column) -> Column:
        last = F.greatest(F.size(w) - F.lit(shingle_words - 1), F.lit(1))
        hashed = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(w, i, shingle_words)))
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(hashed)

    return F.slice(F.sort_array(F.array_distinct(bind(words, shingles))), 1, k)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two parts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard likeness, from 0 to 1. Two empty fingerprints are alike (1)."""
    def share(union: Column) -> Column:
        both = F.size(F.array_intersect(union, F.array_intersect(a, b)))
        return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(both / F.size(union))

    return bind(merged(a, b, k), share)


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    spread = (F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(F.lit(k - 1.0) / spread)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too, from 0 to 1; 1 if ``a`` is empty."""
    union = merged(a, b, k)
    shared = resemblance(a, b, k) * distinct_shingles(union, k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, 16 digits each."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
