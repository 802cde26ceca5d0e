"""The arithmetic of a Jaccard threshold, in whole numbers, for arrays and columns alike."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, least

from jobgauge.operators.joins import lookup_join


class JaccardThreshold:
    """A minimum similarity in (0, 1]. *Misses* are tokens known to be absent from the other set."""

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError(f"A Jaccard threshold lies in (0, 1], unlike {similarity}")
        self.shared, self.out_of = (
            Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
        )

    def is_met(self, overlap, size, other_size):
        """Check whether two sets with ``overlap`` tokens in common meet the threshold."""
        return (
            overlap * (self.shared + self.out_of) >= (size + other_size) * self.shared
        )

    def max_misses(self, size):
        """Return the maximum misses allowed for a match. The prefix length is this plus one."""
        return size * (self.out_of - self.shared) // self.out_of

    def max_partner_size(self, size, misses):
        """Return the size of the largest set that can still meet the threshold given ``misses``."""
        return (size - misses) * (self.shared + self.out_of) // self.shared - size

    def is_within_reach(self, left: Column, right: Column) -> Column:
        """Apply the length and positional filters to two structs with ``size`` and ``misses``."""
        max_overlap = least(
            left["size"] - left["misses"], right["size"] - right["misses"]
        )
        return self.is_met(max_overlap, left["size"], right["size"])


def verified_pairs(
    pairs: DataFrame,
    token_sets: DataFrame,
    threshold: JaccardThreshold,
    decode_tokens: Callable[[str], Column] = col,
) -> DataFrame:
    """Keep ``pairs`` (``node``, ``other``) whose ``token_sets`` (``node``, ``tokens``) are similar.

    Extra ``token_sets`` columns pass through, named ``other_<name>`` for the second set. If a
    ``size`` column is provided, ``tokens`` may omit tokens unique to one set. It may then also use
    a non-array encoding, which ``decode_tokens`` converts to an array after the joins.
    """
    if "size" not in token_sets.columns:
        token_sets = token_sets.withColumn("size", F.size("tokens").cast("long"))
    rename_map = {name: f"other_{name}" for name in token_sets.columns} | {
        "node": "other"
    }
    joined = lookup_join(
        lookup_join(pairs, token_sets, "node"),
        token_sets.withColumnsRenamed(rename_map),
        "other",
    )
    overlap = F.size(
        array_intersect(decode_tokens("tokens"), decode_tokens("other_tokens"))
    ).cast("long")
    is_similar = threshold.is_met(overlap, col("size"), col("other_size"))
    return joined.where(is_similar).drop("tokens", "other_tokens")
