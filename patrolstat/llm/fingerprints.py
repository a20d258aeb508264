"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every shingle hash below a fixed share of the hash range.
Whether a shingle is kept thus depends on nothing else in its document, so
fingerprints can be merged, and a short text is found within a very long one by
the share of its hashes that the long one's fingerprint also holds.

A text may be too short to have a hash below the threshold.  Its least hash then
stands in, as a negative number: it tells such texts apart, but counts for
nothing where texts are merged or looked for in one another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstat.llm.corpus import once

SHINGLE_WORDS = 5
#: One in so many hashes is kept.
SCALE = 4
_RANGE = (1 << 63) - 1


def fingerprint(text: Column) -> Column:
    """Sorted kept hashes of a text's shingles, as an array of longs.

    Null, empty and blank texts have none.  A text of fewer than
    ``SHINGLE_WORDS`` words has one shingle of them all.
    """
    hashes = F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - SHINGLE_WORDS, F.lit(0)))
        each = F.transform(starts, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(SHINGLE_WORDS))).bitwiseAND(_RANGE))
        return F.when(F.size(h) > 0, each).otherwise(F.array().cast("array<long>"))

    def kept(all_: Column) -> Column:
        low = F.filter(all_, lambda h: h < _RANGE // SCALE)
        stand_in = F.filter(F.array(-1 - F.array_min(all_)), lambda h: h.isNotNull())
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(stand_in)

    return once(once(hashes, shingles), kept)


def _below_threshold(prints: Column) -> Column:
    return F.filter(prints, lambda h: h >= 0)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of the shingles of both texts together."""
    both = F.array_union(a, b)
    low = _below_threshold(both)
    return F.when(F.size(low) > 0, F.array_sort(low)).otherwise(F.slice(F.sort_array(both, asc=False), 1, 1))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` holds too, whatever their lengths.

    Null if ``part`` has no hash below the threshold, as some texts of few words.
    """
    low = _below_threshold(part)
    return F.size(F.array_intersect(low, whole)) / F.nullif(F.size(low), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the texts behind two fingerprints; two empty ones are alike."""
    both, size = F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)
    return F.when(size == 0, 1.0).otherwise(both / (size - both))


def as_text(prints: Column) -> Column:
    """A fingerprint as hexadecimal numbers joined by commas."""
    return F.concat_ws(",", F.transform(prints, lambda h: F.lower(F.hex(h))))


def compare_texts(docs: DataFrame, text: str, others: list[str]) -> DataFrame:
    """``docs`` with the fingerprints of these text columns, and how ``text`` compares with each of the ``others``.

    Adds ``<column>_print`` for each text column, and for each other one
    ``near_<column>``, the likeness of both, and ``in_<column>``, the share of
    ``text`` that it contains.
    """
    rows = docs.withColumns({f"{column}_print": fingerprint(F.col(column)) for column in [text, *others]})
    own = F.col(f"{text}_print")
    near = {f"near_{column}": likeness(own, F.col(f"{column}_print")) for column in others}
    return rows.withColumns(near | {f"in_{column}": containment(own, F.col(f"{column}_print")) for column in others})
