"""Threshold-scaled document fingerprints.

A fingerprint keeps every shingle hash in a fixed lowest fraction of all hash
values.  Its size follows the document's, and what one document keeps another
keeps too, so the overlap of two fingerprints estimates how much of a short
document a very long one contains.  The fingerprint of two documents together
is the union of theirs.  The smallest hash is always kept, so that only a text
without words has an empty fingerprint; a union keeps the smaller of the two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from goalscope.llm.text import shingle_hashes

SHINGLE_WORDS = 5
#: One shingle hash in this many is kept.
SCALE = 8


def _kept_below(hashes: Column, scale: int) -> Column:
    highest = F.lit(-(1 << 63) + (1 << 64) // scale - 1)
    low = F.filter(hashes, lambda h: h <= highest)
    smallest = F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull())
    return F.array_sort(F.array_distinct(F.concat(low, smallest)))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE) -> Column:
    """Sorted kept hashes of a text's word shingles, as an array of longs.

    Letter case and the kind of white space don't matter.  Null and empty texts
    have no hashes; a text of fewer words than a shingle has one.
    """
    hashes = shingle_hashes(text, shingle_words)
    return F.flatten(F.transform(F.array(hashes), lambda h: _kept_below(h, scale)))


def merge(left: Column, right: Column, scale: int = SCALE) -> Column:
    """The fingerprint of two documents' shingles together."""
    return F.flatten(F.transform(F.array(F.array_union(left, right)), lambda h: _kept_below(h, scale)))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too; 1 for an empty part."""
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity; 1 for two empty fingerprints, 0 for one."""
    common = F.size(F.array_intersect(left, right))
    return F.when((F.size(left) == 0) & (F.size(right) == 0), F.lit(1.0)).otherwise(common / (F.size(left) + F.size(right) - common))


def as_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal hashes with a space between them."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), " ")
