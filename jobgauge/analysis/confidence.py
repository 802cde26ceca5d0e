"""Bootstrap confidence intervals for the shortage ranking.

This is a Poisson bootstrap over blocks (Chamandy et al., "Estimating Uncertainty for Massive Data
Streams", 2012). Posting ids are hashed into blocks, and each resample weights every block by a
random count. A posting's duplicate rows and categories are therefore sampled together, and the
postings are scanned once regardless of the number of resamples.
"""

import math
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    percentile,
    pmod,
    sequence,
    xxhash64,
)

from jobgauge.analysis.market import Market
from jobgauge.analysis.measures import (
    SUMS,
    standard_measures,
    summarize,
    with_interest_ratios,
)
from jobgauge.analysis.reports import TOP_N
from jobgauge.analysis.scores import MIN_POSTINGS, SHORTAGE_SIGNAL
from jobgauge.schema import CATEGORY_NAME, POSTING_ID
from jobgauge.sources.scratch import materialize

_SIGNAL = SHORTAGE_SIGNAL.headline
_TOTALS = standard_measures("total_job_postings", *SUMS)


def _aggregate_blocks(market: Market, num_blocks: int, seed: int) -> DataFrame:
    block_id = pmod(xxhash64(POSTING_ID, lit(seed)), lit(num_blocks))
    links = replace(
        market.links, bridge=market.links.bridge.withColumn("block", block_id)
    )
    return summarize(market.postings, [CATEGORY_NAME, "block"], _TOTALS, links)


def _poisson_draw(*hash_cols: Column | str) -> Column:
    """Draw a Poisson(1) count by hashing ``hash_cols``, so it is deterministic across retries."""
    uniform = pmod(xxhash64(*hash_cols), lit(2**32)) / 2**32
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(10))
    return sum((uniform >= threshold).cast("int") for threshold in cdf)


def _rank_resamples(weighted_blocks: DataFrame, min_postings: int) -> DataFrame:
    """Compute each category's signal and rank (``place``) within each ``resample``."""
    sums = (expr(f"sum(weight * {total}) AS {total}") for total in _TOTALS)
    inputs = with_interest_ratios(
        weighted_blocks.groupBy("resample", CATEGORY_NAME).agg(*sums)
    )
    rank = F.rank().over(Window.partitionBy("resample").orderBy(desc(_SIGNAL)))
    return SHORTAGE_SIGNAL.apply(inputs, min_postings, ["resample"]).withColumn(
        "place", rank
    )


def _confidence_intervals(
    ranked: DataFrame, level: float, num_resamples: int
) -> DataFrame:
    quantiles = [(1 - level) / 2, (1 + level) / 2]
    score_bounds = percentile(_SIGNAL, quantiles)
    rank_bounds = percentile("place", quantiles)
    return ranked.groupBy(CATEGORY_NAME).agg(
        score_bounds[0].alias("score_low"),
        score_bounds[1].alias("score_high"),
        floor(rank_bounds[0]).cast("int").alias("rank_best"),
        ceil(rank_bounds[1]).cast("int").alias("rank_worst"),
        (count_if(col("place") <= TOP_N) / num_resamples).alias("top_ten_share"),
    )


def ranking_confidence(
    market: Market,
    min_postings: int = MIN_POSTINGS,
    num_resamples: int = 200,
    level: float = 0.9,
    num_blocks: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each scored category's shortage signal and rank, with confidence intervals for both.

    Every resample ranks the categories scored on the full data, except those missing an input in
    that resample. ``top_ten_share`` is the fraction of resamples that rank a category in the top
    ten. ``is_firm`` is true if its rank interval is within one position of ``shortage_rank``.
    """
    block_totals = materialize(_aggregate_blocks(market, num_blocks, seed))
    original_sample = block_totals.selectExpr("*", "0 AS resample", "1 AS weight")
    observed = materialize(
        _rank_resamples(original_sample, min_postings).selectExpr(
            CATEGORY_NAME, "place AS shortage_rank", "total_job_postings", _SIGNAL
        )
    )
    samples = (
        block_totals.join(observed, CATEGORY_NAME, "left_semi")
        .withColumn("resample", explode(sequence(lit(1), lit(num_resamples))))
        .withColumn("weight", _poisson_draw("block", "resample", lit(seed)))
    )
    intervals = _confidence_intervals(
        _rank_resamples(samples, min_postings=0), level, num_resamples
    )
    return observed.join(intervals, CATEGORY_NAME, "left").selectExpr(
        "*",
        "rank_best >= shortage_rank - 1 AND rank_worst <= shortage_rank + 1 AS is_firm",
    )
