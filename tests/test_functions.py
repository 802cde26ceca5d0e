"""Tests for casts, text normalization and category parsing. All malformed inputs are synthetic."""

import json
import random
import sys
import unicodedata
from contextlib import suppress
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from jobgauge.functions import casts, text
from jobgauge.functions.arithmetic import safe_ratio, weighted_sum
from jobgauge.loading.normalize import extract_categories
from tests.samples import table, tuples

MARCH_5 = date(2024, 3, 5)

INTS = {
    **dict.fromkeys(["3", "3.0", "2.5", " 3 ", "003", "+3", "3.", ".3e1", "30E-1"], 3),
    **dict.fromkeys(["0", "-0.4", "0e50", "1e-999999999"], 0),
    **dict.fromkeys(
        ["", " ", "1,000", "3+", "NaN", "2147483648", "1e999999999", "3d", None]
    ),
    "\N{ARABIC-INDIC DIGIT THREE}": None,
    "2147483647.5": None,
    "2147483647.4": 2147483647,
    "-2147483648": -2147483648,
    "2.4" + "9" * 60: 2,
    "-2.5": -3,
}
AMOUNTS = {
    "1.005": Decimal("1.01"),
    "-1.005": Decimal("-1.01"),
    "5e-3": Decimal("0.01"),
    "16e2": Decimal("1600"),
    "9999999999.994": Decimal("9999999999.99"),
    **dict.fromkeys(
        ["9999999999.995", "1e10", "1,000", "$5", "NaN", "Infinity", ".", None]
    ),
}
DATES = {
    **dict.fromkeys(["2024-03-05", "2024-3-5", "2024/03/05", " 2024-03-05 "], MARCH_5),
    **dict.fromkeys(["2024-03-05T10:00:00", "2024-03-05 23:59"], MARCH_5),
    **dict.fromkeys(["05/03/2024", " 5/3/2024 "], MARCH_5),
    **dict.fromkeys(
        ["2024", "2024-03", "31/02/2024", "2023-02-29", "05-03-2024", "05/03/24"]
    ),
    **dict.fromkeys(
        ["5/3/2024 10:00", "2024-03-05 junk", "2024-03-055", "0000-01-01", "", None]
    ),
    "29/2/2024": date(2024, 2, 29),
}
LABELS = {
    " Acme\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}": "Acme",
    "\tAcme \n": "\tAcme \n",
    "a  B": "a  B",
    "A": "A",
    **dict.fromkeys(["", " \N{NO-BREAK SPACE}", None]),
}
TITLE_KEYS = {
    " Head \t\nCOOK ": "head cook",
    "CAF\xc9\xa0": "caf\xe9\xa0",
    " \n": "",
    None: None,
}
TITLE_WORDS = {"Cook (5-day) #A1B2 R2D2 #FACE": ["cook", "day"], "": [], None: []}
SPELLING_KEYS = {"\xc9clair & Co., No. 2": "\xe9claircono2", "...": ""}


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (casts.safe_int, INTS),
        (casts.safe_money, AMOUNTS),
        (casts.safe_date, DATES),
        (text.clean_label, LABELS),
        (text.title_key, TITLE_KEYS),
        (text.title_words, TITLE_WORDS),
        (text.spelling_key, SPELLING_KEYS),
        (
            lambda words: text.word_ngrams(words, 2),
            {"a b c": ["a b", "b c"], "a": [], "": []},
        ),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_column_functions_return_expected_values(spark, function, cases, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = session.createDataFrame([(cell,) for cell in cases], "cell string")
    assert dict(df.select("cell", function(col("cell"))).collect()) == cases


def test_numeric_casts_match_python_decimal_on_random_strings(spark):
    def parse_decimal(cell: str, unit: str, limit: int | Decimal) -> Decimal | None:
        with suppress(InvalidOperation):
            number = Decimal(cell).quantize(Decimal(unit), ROUND_HALF_UP)
            return number if -limit <= number < limit else None

    rng = random.Random(0)
    cells = {
        "".join(rng.choices("000145599..eE+- ", k=rng.randrange(13)))
        for _ in range(20_000)
    }
    df = spark.createDataFrame([(cell,) for cell in cells], "cell string")
    typed_df = df.select("cell", casts.safe_int(df.cell), casts.safe_money(df.cell))
    assert set(typed_df.collect()) == {
        (
            raw,
            parse_decimal(raw, "1", 2**31),
            parse_decimal(raw, "0.01", Decimal("9999999999.995")),
        )
        for raw in cells
    }


def test_whitespace_constants_match_unicode():
    characters = [chr(code) for code in range(sys.maxunicode)]
    assert set(text.SPACE_SEPARATORS) == {
        c for c in characters if unicodedata.category(c) == "Zs"
    }
    assert set(text.WHITE_SPACE) == {c for c in characters if c.isspace()}


def test_safe_ratio_is_null_for_zero_denominator_or_null_input(spark):
    df = spark.createDataFrame([(1, 4), (1, 0), (1, None), (None, 2)], "a int, b int")
    assert [row[0] for row in df.select(safe_ratio("a", "b")).collect()] == [
        0.25,
        *[None] * 3,
    ]


def test_equal_weighted_sums_produce_identical_doubles(spark):
    assert 0.7 * 3 + 0.3 * 0 != 0.7 * 0 + 0.3 * 7
    df = spark.createDataFrame([(3, 0), (0, 7)], "a int, b int")
    sum_col = weighted_sum({"a": Fraction(7, 10), "b": Fraction(3, 10)}, lit(1))
    assert [row[0] for row in df.select(sum_col).collect()] == [2.1, 2.1]


def read_cells(spark, cells) -> dict:
    raw_df = table(
        spark, "jobs_raw", [{"id": "", "categories": cell} for cell in cells]
    )
    items = tuples(extract_categories(raw_df))
    return {
        cell: [item[3:] for item in items if item[1] == source_order]
        for source_order, cell in enumerate(cells, start=1)
    }


def test_parses_valid_and_malformed_category_cells(spark):
    cases = {
        **{
            cell: []
            for cell in (None, "", " ", "[]", "42", "oops", "[" * 5000, "\0", "{[]: 1}")
        },
        '[{"id":1,"category":" A\\t"}]': [(1, "A")],
        '\xa0{"id":1,"category":"A"}\n': [(1, "A")],
        "[{'id': 1, 'category': \"O'x\"}]": [(1, "O'x")],
        "[{'id': 1, 'category': 'Caf\\xe9\\xa0', 'main': True}]": [(1, "Caf\xe9")],
        '[{"id":1,"category":"A"},5,"x",null,{"id":9},{"id":2,"category":"B"}]': [
            (1, "A"),
            (2, "B"),
        ],
        '[{"id":"7","category":9},{"id":-2.9,"category":"B"}]': [(7, "9"), (-2, "B")],
        '[{"id":"1_0","category":"A"},{"id":" +3 ","category":"B"}]': [(3, "B")],
        '[{"id":1,"category":"A","id":"2"}]': [(2, "A")],
        '[{"id":"2.9","category":"A"},{"id":"x","category":"B"},{"id":NaN,"category":"C"}]': [],
        '[{"id":2147483648,"category":"A"},{"id":-2147483648,"category":"B"}]': [
            (-(2**31), "B")
        ],
        '[{"id":0,"category":"  "}]': [(0, "")],
        '[{"id":1,"category":"A"},{"id":1,"category":"A"}]': [(1, "A"), (1, "A")],
        '[{"id":1,"category":"A \\/ B","parent":{"id":2,"category":"]"}}]': [
            (1, "A / B")
        ],
        '[[{"id":1,"category":"A"}]]': [],
        '[{"ID":1,"category":"A"}]': [],
        "[{'id': None, 'category': 'A'}, {'id': 2, 'category': 'B'}]": [(2, "B")],
        "[{'id': 1, 'category': 'A', 'neither JSON nor Python': null}]": [],
        "[{'id': 1, 'category': '\\ud800'}]": [(1, "?")],
        '[{"id":1,"category":"A"},]': [(1, "A")],
        "({'id': 1, 'category': 'A'},)": [],
    }
    assert read_cells(spark, cases) == cases


def test_json_truncated_at_any_offset_yields_no_categories(spark):
    payload = json.dumps(
        [{"id": 12, "category": "A", "tags": [1]}, {"category": "B", "id": 34}]
    )
    assert not any(
        read_cells(spark, [payload[:end] for end in range(len(payload))]).values()
    )


def test_json_and_python_literals_parse_identically(spark):
    ids = [
        0,
        7,
        -0.0,
        2.9,
        1e3,
        1e30,
        999_999_999,
        2**31 - 1,
        2**31,
        10**40,
        None,
        [1],
        {},
    ]
    ids += ["8", "\u3000-08\n", "1e3", "2.0", "", "\u0663", "9" * 30, -(2**31) - 0.5]
    names = [
        "A",
        ' \\ " / \t',
        "\N{GRINNING FACE}",
        "",
        12,
        None,
        '{"id":1,"category":"B"}',
    ]
    values = [
        {"id": category_id, "category": name} for category_id in ids for name in names
    ]
    values += [
        [5, value, [value], json.dumps(value), None, value] for value in values[:20]
    ]
    values += [[value, values[0]] for value in values[: len(ids) * len(names)]]
    as_literals = read_cells(spark, list(map(repr, values)))
    for options in (
        {},
        {"separators": (",", ":"), "ensure_ascii": False},
        {"indent": 1},
    ):
        as_json = read_cells(spark, [json.dumps(value, **options) for value in values])
        assert list(as_json.values()) == list(as_literals.values())


def test_parses_large_arrays_and_rejects_multiple_top_level_values(spark):
    item = '{"id":1,"category":"A"}'
    large = f"[{','.join([item] * 50_000)}]"
    multiple = f"{item},{item}"
    assert read_cells(spark, [large, multiple]) == {
        large: [(1, "A")] * 50_000,
        multiple: [],
    }
