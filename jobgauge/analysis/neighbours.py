"""Category similarity and shortest paths between categories, based on shared postings."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from jobgauge.analysis.market import Market
from jobgauge.operators.graphs import shortest_paths
from jobgauge.schema import POSTING_ID
from jobgauge.sources.scratch import materialize


def category_overlap(market: Market) -> DataFrame:
    """Compute Jaccard similarity and lift for each pair of categories that share a posting.

    Postings are first counted per category combination. Only the distinct combinations are
    exploded into pairs, and every generated pair contributes to an output row.
    """
    combinations_df = materialize(
        market.links.name_sets()
        .join(market.postings.select(POSTING_ID).distinct(), POSTING_ID)
        .groupBy("names")
        .agg(count("*").alias("postings"))
    )
    exploded_df = combinations_df.selectExpr(
        "*", "posexplode(names) AS (place, category_a)"
    )
    category_counts_df = exploded_df.groupBy("category_a").agg(
        F.sum("postings").alias("postings_a")
    )
    pair_counts_df = (
        exploded_df.withColumn(
            "category_b", expr("explode(slice(names, place + 2, size(names)))")
        )
        .groupBy("category_a", "category_b")
        .agg(F.sum("postings").alias("shared_postings"))
    )
    return (
        pair_counts_df.join(category_counts_df, "category_a")
        .join(category_counts_df.toDF("category_b", "postings_b"), "category_b")
        .withColumn("categorised", combinations_df.select(F.sum("postings")).scalar())
        .selectExpr(
            "category_a",
            "category_b",
            "postings_a",
            "postings_b",
            "shared_postings",
            "shared_postings / (postings_a + postings_b - shared_postings) AS jaccard",
            "double(shared_postings) * categorised / (double(postings_a) * postings_b) AS lift",
        )
    )


def category_switch_paths(
    market: Market, min_share: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Compute the shortest path length and next hop between categories.

    A directed edge from A to B exists if at least ``min_share`` of A's postings are also in B.
    """
    edges_expr = "stack(2, category_a, category_b, postings_a, category_b, category_a, postings_b)"
    edges_df = (
        category_overlap(market)
        .selectExpr("shared_postings", f"{edges_expr} AS (origin, target, postings)")
        .where(
            f"shared_postings * {min_share.denominator} >= postings * {min_share.numerator}"
        )
    )
    return shortest_paths(edges_df).toDF(
        "from_category", "to_category", "step_count", "next_category"
    )
