"""Test quantile sketches against exact quantiles of synthetic data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, count, lit

from jobgauge.llm.quantile_sketches import (
    group_sketches,
    quantile,
    roll_up,
    build_sketches,
    value_count,
)

QUANTILES = (0, 0.25, 0.5, 0.99, 1)
ACCURACY = 100


def test_merged_sketches_are_compact_accurate_and_partition_independent(spark):
    rng = np.random.default_rng(0)
    values = rng.lognormal(size=30_000) * (rng.random(30_000) < 0.7)
    pdf = pd.DataFrame(
        {"source": ["hot"] * 29_990 + ["rare"] * 9 + ["lone"], "x": values}
    )
    measures = {"x": col("x"), "absent": lit(None)}

    def summarize(num_partitions: int) -> dict:
        df = spark.createDataFrame(pdf).repartition(num_partitions)
        sketches = roll_up(
            build_sketches(df, ["source"], measures, ACCURACY), ["source"]
        )
        summary_df = group_sketches(sketches, ["source", "merged"]).agg(
            count("*").alias("buckets"),
            value_count("x").alias("values"),
            quantile("absent", 0.5).alias("absent"),
            array(*(quantile("x", q) for q in QUANTILES)).alias("quantiles"),
        )
        return {row.source: row for row in summary_df.collect()}

    actual = summarize(1)
    assert actual == summarize(7) and set(actual) == {"hot", "rare", "lone", None}
    for source, row in actual.items():
        group_values = pdf.x if row.merged else pdf.x[pdf.source == source]
        exact = np.quantile(group_values, QUANTILES, method="inverted_cdf")
        assert row.quantiles == pytest.approx(exact, rel=1 / ACCURACY)
        assert (
            row.values == len(group_values)
            and row.buckets < 1000
            and row.absent is None
        )
