"""Test batch evaluation of saved selections: results and pre-aggregated cell counts."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest

from jobgauge.analysis.cells import CELL_KEYS, MarketCells
from jobgauge.analysis.filters import Filters
from jobgauge.analysis.headline_cells import HeadlineCells
from jobgauge.analysis.market import Market
from jobgauge.analysis.scores import SHORTAGE_MEASURES
from jobgauge.definitions import load_definition
from jobgauge.named_queries import NAMED_QUERIES
from jobgauge.operators import boxes, slabs
from jobgauge.sources.tables import read_table
from tests.awkward_tables import CATEGORIES, generate_edge_case_tables, write_tables
from tests.comparing import assert_matches_sql
from tests.samples import market, table, tuples


def random_selection(rng: random.Random, selection_id: int) -> tuple:
    """Generate a selection with bounds at or next to stored values, sometimes reversed or null."""

    def pick_bounds(values: list) -> list:
        bounds = sorted(rng.choices(values, k=2), reverse=rng.random() < 0.05)
        return [None if rng.random() < 0.05 else bound for bound in bounds]

    names = rng.sample([*CATEGORIES.values(), "Unknown"], rng.choice([0, 0, 1, 2, 6]))
    salary = pick_bounds(
        [-2, -1, 0, 1, 2, 3000, 3001, 4000, 4001, 9001, 30000, 2**31 - 1]
    )
    dates = pick_bounds(
        [date(2023, 11, 1) + timedelta(day) for day in range(-3, 203)] + [date.max] * 9
    )
    return (
        selection_id,
        names,
        *salary,
        *pick_bounds([-1, 0, 1, 2, 3, 20, 2**31 - 1]),
        *dates,
        4,
        3,
        9,
    )


@pytest.fixture(scope="module")
def many_selections(tmp_path_factory, spark) -> str:
    rng = random.Random(0)
    selections = {"filter_selections": [random_selection(rng, i) for i in range(300)]}
    return write_tables(
        generate_edge_case_tables() | selections, tmp_path_factory.mktemp("selections")
    )


@pytest.mark.parametrize(
    "name",
    ["shortage_metrics_filtered", "categories_included", "dataset_summary_filtered"],
)
def test_many_selections_match_sql_definition(
    spark, many_selections, monkeypatch, name
):
    monkeypatch.setattr(slabs, "SLAB_ROWS", 300)
    monkeypatch.setattr(boxes, "BLOCK_BOXES", 200)
    result = NAMED_QUERIES[name](spark, many_selections)
    assert_matches_sql(result, load_definition(name), many_selections)


def test_pre_aggregation_reduces_row_count(spark, sample_folder):
    # The smaller samples have too few postings to fill the grid.
    folder = str(Path(sample_folder).with_name("sf0.1"))
    source = Market.open(spark, folder)
    filters = Filters(read_table(spark, folder, "filter_selections"))
    assert (
        MarketCells(source, filters, SHORTAGE_MEASURES).sums().count()
        < source.pairs().count() / 10
    )


@pytest.fixture(scope="module")
def many_employers(spark) -> tuple[Market, Filters]:
    """Build 5,000 postings with unique employers and salaries, and two filters over three cells."""
    january = [date(2024, 1, day) for day in range(1, 32)]
    postings = [
        {
            "id": str(n),
            "company": n,
            "salary": n,
            "years": n % 9,
            "posted": january[n % 31],
        }
        for n in range(5000)
    ]
    salary_ranges = enumerate([(1000, 2999), (2000, 3999)])
    selections = [
        (i, [], *bounds, 0, 20, None, None, 5, 0, 0) for i, bounds in salary_ranges
    ]
    filters = Filters(table(spark, "filter_selections", selections))
    return market(spark, postings, {row["id"]: ["Law"] for row in postings}), filters


def test_cells_split_at_filter_bounds_and_histograms_keep_distinct_values(
    many_employers,
):
    cells = MarketCells(*many_employers, SHORTAGE_MEASURES)
    assert tuples(cells.sums(), "copies") == [(1000,)] * 3
    assert cells.histograms().count() == 3000


def test_cell_count_does_not_grow_per_employer(spark, many_employers):
    source, filters = many_employers
    companies = table(spark, "company", [(n, f"Firm {n}") for n in range(5000)])
    cells = HeadlineCells(source, companies, filters)
    assert len(tuples(cells.bitmaps().where("kind = 'employer'"), *CELL_KEYS)) == 3
    date_range = date(2024, 1, 1), date(2024, 1, 31)
    assert tuples(cells.summarize()) == [
        (n, 2000, 1, 2000, *date_range) for n in range(2)
    ]
