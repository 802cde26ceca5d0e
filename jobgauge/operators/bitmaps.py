"""Exact, mergeable integer sets stored as sparse bitmaps that omit empty words.

A set is a table of (``word``, ``bits``) rows, where bit b of word w represents 64 * w + b.
Spark's built-in bitmaps take 4 KB even for one member, which is too much for many small sets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, collect_list, shiftright, struct

# A packed bitmap covers 2**_BUCKET_BITS words.
_BUCKET_BITS = 9

# SQL expressions for the count, minimum and maximum of a single word's members.
CARDINALITY = "bigint(bit_count(bits))"
MIN_MEMBER = "64 * word + instr(reverse(bin(bits)), '1') - 1"
MAX_MEMBER = "64 * word + length(bin(bits)) - 1"


def merge_words(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the union of each group's sets."""
    return words.groupBy(*keys, "word").agg(bit_or("bits").alias("bits"))


def pack_members(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack each group's non-null ``member`` values into one ``bitmap`` per ``bucket`` of 32,768."""
    words = df.where("member IS NOT NULL").selectExpr(
        *keys,
        "shiftright(bigint(member), 6) AS word",
        "shiftleft(1L, int(member & 63)) AS bits"
    )
    return (
        merge_words(words, keys)
        .groupBy(*keys, shiftright("word", _BUCKET_BITS).alias("bucket"))
        .agg(collect_list(struct("word", "bits")).alias("bitmap"))
    )
