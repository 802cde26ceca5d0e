"""Clustering of strings at edit distance 1, without pairwise comparison."""

from pyspark.sql import DataFrame

from jobgauge.operators.graphs import connected_components
from jobgauge.operators.joins import lookup_join
from jobgauge.operators.numbering import with_unique_ids

# Longer variants are hashed, which keeps the shuffle size linear in a string's length.
_MAX_UNHASHED_VARIANT_LENGTH = 63


def _one_edit_links(nodes: DataFrame) -> DataFrame:
    """Build edges that connect strings one edit apart, from distinct (``node``, ``text``) rows.

    Each string is emitted unchanged (``gap`` 0) and with each of its code points deleted. Strings
    that yield the same variant at the same position differ by a substitution, and a string equal
    to that variant differs from them by a deletion. Each gets an edge to just one of its matches,
    which is enough to connect them all. The number of strings sharing a variant is bounded by its
    length times the alphabet size.
    """
    variants = nodes.selectExpr(
        "*", "explode(sequence(0, length(text))) AS gap"
    ).selectExpr(
        "node", "gap", "IF(gap = 0, text, overlay(text, '', gap, 1)) AS variant"
    )
    signature = f"IF(length(variant) > {_MAX_UNHASHED_VARIANT_LENGTH}, sha2(variant, 256), variant)"
    deletion_match = (
        "min(IF(gap = 0, node, NULL)) OVER (PARTITION BY signature ORDER BY gap)"
    )
    substitution_match = (
        "min(node) OVER (PARTITION BY signature ORDER BY gap RANGE CURRENT ROW)"
    )
    return (
        variants.selectExpr("node", "gap", f"{signature} AS signature")
        .selectExpr(
            "node", f"coalesce({deletion_match}, {substitution_match}) AS other"
        )
        .where("node <> other")
    )


def with_spelling_group(
    df: DataFrame, text_col: str, output_col: str, min_length: int
) -> DataFrame:
    """Add ``output_col``, a cluster id for ``text_col`` values linked by a chain of single edits.

    An edit inserts, deletes or substitutes one code point, between two strings that both have at
    least ``min_length`` code points. Equal strings always share an id.
    """
    nodes = with_unique_ids(df.selectExpr(f"{text_col} AS text").distinct(), "node")
    edges = _one_edit_links(nodes.where(f"length(text) >= {min_length:d}"))
    clusters = nodes.join(connected_components(edges), "node", "left").selectExpr(
        f"text AS {text_col}", f"coalesce(component, node) AS {output_col}"
    )
    return lookup_join(df, clusters, text_col).select(*df.columns, output_col)
