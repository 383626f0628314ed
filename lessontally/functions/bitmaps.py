"""Exact distinct counts of lesson ids using 64-bit bitmaps.

Each id maps to one bit in a 64-bit word. Grouping by word and aggregating with bitwise OR deduplicates
just as grouping by id does, but a course's lessons have adjacent ids and share a word, so far fewer
rows are shuffled. Spark's built-in bitmap functions use 4 KB buckets, too large for per-user daily groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lesson_word_index() -> Column:
    """Return the grouping key ``word``, the index of the 64-bit word containing ``lesson_id``."""
    return F.shiftright("lesson_id", 6).alias("word")


def lesson_bitmap_agg() -> Column:
    """Aggregate lesson ids that share a word index into the bitmap column ``bits``."""
    return F.bit_or(F.expr("shiftleft(1L, int(lesson_id & 63))")).alias("bits")


def bitmap_union_agg() -> Column:
    """Merge existing ``bits`` bitmaps that share a word index using bitwise OR."""
    return F.bit_or("bits").alias("bits")


def bitmap_cardinality_agg() -> Column:
    """Count a group's lessons by summing the set bits in ``bits``."""
    return F.sum(F.bit_count("bits"))
