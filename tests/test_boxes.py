"""Compare prefix sums, box queries, bitmaps and dominance sums with brute-force results."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from jobgauge.operators import boxes, slabs
from jobgauge.operators.bitmaps import (
    MAX_MEMBER,
    MIN_MEMBER,
    CARDINALITY,
    merge_words,
    pack_members,
)
from jobgauge.operators.boxes import Boxes
from jobgauge.operators.dominance import dominance_sums
from jobgauge.operators.prefix_sums import box_sums, prefix_sums
from tests.samples import tuples

AXES = ("x", "y", "z")


@pytest.mark.parametrize("axes", [1, 2, 3, 4])
@pytest.mark.parametrize("size", [0, 1, 200])
def test_prefix_and_box_sums(axes, size):
    rng = np.random.default_rng(axes)
    points = rng.integers(-9, 9, (size, axes))
    values = rng.integers(-(2**40), 2**40, (size, 2))
    starts, stops = np.sort(rng.integers(-11, 11, (2, 90, axes)), axis=0)
    below_stop = (points < stops[:, None]).all(axis=2)
    groups = rng.integers(3, size=size), rng.integers(4, size=90)
    prefix_mask = below_stop & (groups[0] == groups[1][:, None])
    assert (prefix_sums(points, values, stops, groups) == prefix_mask @ values).all()
    box_mask = below_stop & (points >= starts[:, None]).all(axis=2)
    assert (box_sums(points, values, starts, stops) == box_mask @ values).all()


def frame(spark, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def box_contains(box: dict, point: dict) -> bool:
    return box["group"] == point["group"] and all(
        point[axis] is None or box[f"{axis}_start"] <= point[axis] < box[f"{axis}_stop"]
        for axis in AXES
    )


class TestWithManySlabsAndBlocks:
    @pytest.fixture(autouse=True)
    def small_pieces(self, monkeypatch):
        monkeypatch.setattr(slabs, "SLAB_ROWS", 40)
        monkeypatch.setattr(boxes, "BLOCK_BOXES", 16)

    @pytest.fixture(scope="class")
    @staticmethod
    def case():
        rng = random.Random(0)
        groups = ["hot"] * 6 + ["cold", "", "no boxes"]
        coords = [*range(-8, 30), None, None]
        points = [
            {
                "group": rng.choice(groups),
                **{axis: rng.choice(coords) for axis in AXES},
                "kind": rng.choice("ab"),
                "value": rng.choice(
                    [7, 7, rng.randrange(-70, 70), rng.randrange(-(10**6), 10**6)]
                ),
                "copies": rng.choice([1, 1, 2, 9]),
            }
            for _ in range(600)
        ]

        def make_box(group: str, box_id: int) -> dict:
            ranges = {
                axis: sorted(rng.choices(range(-10, 40, 5), k=2)) for axis in AXES
            }
            bounds = {
                f"{a}_{end}": v
                for a in AXES
                for end, v in zip(("start", "stop"), ranges[a])
            }
            return {"group": group, "box": box_id, **bounds}

        query_boxes = [
            make_box(g, n) for g in ("hot", "cold", "", "no points") for n in range(40)
        ]
        points_by_box = defaultdict(list)
        for box in query_boxes:
            for point in filter(lambda point: box_contains(box, point), points):
                points_by_box[box["group"], point["kind"], box["box"]].append(point)
        return points, query_boxes, points_by_box

    @pytest.mark.parametrize("max_grid_boxes", [40, 39])
    def test_sums_with_and_without_grid(
        self, spark_at_scale, case, monkeypatch, max_grid_boxes
    ):
        monkeypatch.setattr(boxes, "MAX_GRID_BOXES", max_grid_boxes)
        points, query_boxes, points_by_box = case
        index = Boxes(frame(spark_at_scale, query_boxes), AXES, most=40)
        cells = index.snap(frame(spark_at_scale, points).where("kind = 'a'"))
        assert tuples(index.sums(cells, ["copies", "value"])) == sorted(
            (
                group,
                box,
                sum(p["copies"] for p in matches),
                sum(p["value"] for p in matches),
            )
            for (group, kind, box), matches in points_by_box.items()
            if kind == "a"
        )
        with pytest.raises(ValueError, match="whole numbers"):
            index.sums(cells.selectExpr("*", "value / 2 AS half"), ["half"])

    def test_medians(self, spark_at_scale, case):
        points, query_boxes, points_by_box = case
        index = Boxes(frame(spark_at_scale, query_boxes), AXES, most=40)
        doubled_medians = index.doubled_medians(
            index.snap(frame(spark_at_scale, points))
        )
        assert tuples(doubled_medians) == sorted(
            (
                *key,
                2
                * np.median([p["value"] for p in matches for _ in range(p["copies"])]),
            )
            for key, matches in points_by_box.items()
        )

    def test_bitmap_cardinality_min_and_max(self, spark_at_scale, case):
        points, query_boxes, points_by_box = case
        index = Boxes(frame(spark_at_scale, query_boxes), AXES, most=40)
        keys = ["group", "kind", "box"]
        cells = index.snap(
            frame(spark_at_scale, points).withColumnRenamed("value", "member")
        )
        words = merge_words(
            index.members(pack_members(cells, ["group", "kind", *AXES])), keys
        )
        actual = defaultdict(list)
        for row in words.selectExpr(
            *keys, CARDINALITY, MIN_MEMBER, MAX_MEMBER
        ).collect():
            actual[row[:3]].append(row[3:])
        assert actual.keys() == points_by_box.keys()
        for key, matches in points_by_box.items():
            members, (counts, minima, maxima) = {p["value"] for p in matches}, zip(
                *actual[key]
            )
            assert (sum(counts), min(minima)) == (len(members), min(members))
            assert max(maxima) == max(members)

    def test_dominance_sums(self, spark_at_scale):
        rng = random.Random(1)
        groups = (
            ["hot"] * 40 + [f"small {number}" for number in range(20)] + ["a", "z"] * 8
        )
        keys = {
            tuple(map(rng.choice, (groups, range(4), range(4), range(25))))
            for _ in range(900)
        }
        rows = [
            dict(zip(("group", "x", "y", "pay"), key), n=rng.randrange(-3, 9))
            for key in keys
        ]

        def expected(row: dict) -> tuple:
            group_rows = [r for r in rows if r["group"] == row["group"]]
            dominated = [
                r for r in group_rows if r["x"] <= row["x"] and r["y"] <= row["y"]
            ]
            higher_pay_sum = sum(r["n"] for r in dominated if r["pay"] > row["pay"])
            return *row.values(), sum(r["n"] for r in dominated), higher_pay_sum

        actual = dominance_sums(frame(spark_at_scale, rows), ["x", "y"], "pay", ["n"])
        assert tuples(actual) == sorted(map(expected, rows))

    def test_dominance_sums_with_expiry_duplicates_and_ties(self, spark_at_scale):
        rng = random.Random(2)
        groups = ["hot"] * 9 + ["small"]
        pays = [7] * 20 + list(range(25))
        keys = [
            tuple(map(rng.choice, (groups, range(6), range(3), pays)))
            for _ in range(300)
        ] * 2
        rows = [
            dict(zip(("group", "x", "y", "pay"), key), n=rng.randrange(3))
            for key in keys
        ]
        rows = [
            row | {"end": rng.choice([None, row["x"], row["x"] + 2])} for row in rows
        ]

        def expected(row: dict) -> tuple:
            group_rows = [r for r in rows if r["group"] == row["group"]]
            dominated = [
                r for r in group_rows if r["x"] <= row["x"] and r["y"] <= row["y"]
            ]
            dominated = [
                r for r in dominated if r["end"] is None or row["x"] <= r["end"]
            ]
            higher_pay_sum = sum(r["n"] for r in dominated if r["pay"] > row["pay"])
            return *row.values(), sum(r["n"] for r in dominated), higher_pay_sum

        actual = dominance_sums(
            frame(spark_at_scale, rows), ["x", "y"], "pay", ["n"], until="end"
        )
        assert sorted(map(tuple, actual.collect()), key=str) == sorted(
            map(expected, rows), key=str
        )
