"""Test conversation repair against a brute-force edit search. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from jobgauge.llm import conversations
from jobgauge.llm.conversations import repair_conversations, repair_log, repair_report
from jobgauge.llm.role_grammar import (
    BEGIN,
    END,
    ROLES,
    EditCosts,
    compose_paths,
    parse_segment,
)
from jobgauge.sources.scratch import materialize
from tests.llm.corpus import words

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
CLASHING_COLUMNS = [
    "conversation",
    "number",
    "order",
    "row",
    "edit",
    "position",
    "_row",
    "odd.name",
]


def table(spark, rows: list[tuple]):
    arrow_table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def min_cost_edits(
    symbols, costs: EditCosts = EditCosts(), exhaustive: bool = False
) -> tuple:
    """Return the smallest valid (cost, audit, role initials) tuple using uniform-cost search."""
    frontier, seen = [(0, "", "", 0)], set()
    while True:
        cost, audit, roles, offset = heapq.heappop(frontier)
        if offset == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, roles
        state = offset, roles if exhaustive else roles[-1:]
        if state in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add(state)
        transitions = [(costs.insert, "I", role, 0) for role in "ua"]
        for symbol in symbols[offset : offset + 1]:
            transitions.append((costs.delete, "D", "", 1))
            if symbol != "-":
                penalty = costs.truncated * symbol.endswith("~")
                transitions.append((penalty, "K", symbol[0], 1))
                transitions += [
                    (costs.rerole + penalty, "R", r, 1) for r in "ua" if r != symbol[0]
                ]
        for edit_cost, edit, role, consumed in transitions:
            heapq.heappush(
                frontier,
                (cost + edit_cost, audit + edit, roles + role, offset + consumed),
            )


def reference_report(rows: list[tuple]) -> tuple:
    """Compute the expected report for one conversation from its (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    turns, rows = {row[1] for row in rows} - {None}, [row[2:] for row in rows]
    faults, symbols = [], []
    for i, (role, text) in enumerate(rows):
        if not words(text) or (role, text) in rows[:i]:
            faults.append("duplicate" if words(text) else "blank")
            symbols.append("-")
        else:
            faults.append(None if words(text)[-1][-1] in ".!?" else "truncated")
            symbols.append((role[:1] or "?") + "~" * bool(faults[-1]))
    cost, audit, initials = min_cost_edits(symbols)
    lines = []
    row_iter = iter(rows)
    initials = iter(initials)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(row_iter)
        if edit != "D":
            assigned_role = ROLES[next(initials)]
            lines.append(f"{role if edit == 'K' else assigned_role}:{text}")
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def reference_reports(rows: list[tuple]) -> dict:
    rows_by_conv = defaultdict(list)
    for conv_id, *row in rows:
        rows_by_conv[conv_id].append(row)
    return {
        conv_id: reference_report(conv_rows)
        for conv_id, conv_rows in rows_by_conv.items()
    }


def random_turns(rng: random.Random) -> list[tuple]:
    roles = ["user", "assistant"] * 4 + [
        "system",
        "tool",
        "admin",
        "User",
        "^",
        "$",
        " ",
        "",
        None,
    ]
    texts = [
        "Yes.",
        "Why?\n ",
        "So",
        "é!",
        "No.\xa0",
        "",
        " \t\v",
        None,
        "a" * 50_000 + ".",
    ]
    sizes = {n: rng.randrange(1, 9) for n in range(60)} | {
        -1: 130,
        None: 20,
        99: 9,
        98: 27,
    }
    rows = [
        (
            conv_id,
            rng.choice([turn] * 6 + [turn - 1, 3 * turn, -turn, None]),
            rng.choice(roles),
            rng.choice(
                [rng.choice(texts), f"Turn {turn}.", f"Turn {turn}.", f"Cut {turn}"]
            ),
        )
        for conv_id, size in sizes.items()
        for turn in range(size)
    ]
    return rows + rows[:20] + [(97, 1, "user", "Again.")] * 150


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=1, insert=1, truncated=2)]
)
def test_parser_finds_min_cost_edits_for_all_short_inputs(costs):
    for length in range(5):
        for symbols in product(["s", "u", "a", "u~", "a~", "?", "-"], repeat=length):
            (path,) = parse_segment([BEGIN, *symbols, END], costs)
            actual = path.cost, path.audit, path.roles.replace("-", "")
            assert actual == min_cost_edits(symbols, costs, exhaustive=True)


def test_composed_segments_match_unsegmented_repair():
    rng = random.Random(0)
    for _ in range(300):
        symbols = [
            BEGIN,
            *rng.choices(["s", "u", "a", "u", "a", "a~", "?", "-"], k=12),
            END,
        ]
        bounds = [0, *sorted(rng.sample(range(2, 13), rng.randrange(1, 8))), 14]
        segments = [
            parse_segment(symbols[start:stop], EditCosts())
            for start, stop in pairwise(bounds)
        ]
        ((_, _, cost, path_indices),) = compose_paths(segments)
        audit = "".join(segment[i].audit for segment, i in zip(segments, path_indices))
        assert (cost, audit) == min_cost_edits(symbols[1:-1])[:2]


def test_repair_log_and_output_match_worked_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", "Hi, I am"),
        (1, 5, "assistant", None),
        (1, 6, "user", "Who?"),
        (1, 7, "assistant", "A helper."),
        (1, 8, "user", "Bye."),
        (2, 0, "system", "Alone."),
    ]
    turns_df = table(spark, rows).select(
        "*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS)
    )
    log = (
        repair_log(turns_df)
        .orderBy("conv_id", "position")
        .drop("conv_id", "position")
        .collect()
    )
    assert list(map(tuple, log)) == [
        ("K", None, 0, 0, "system", "system", "Be brief."),
        ("K", None, 0, 1, "user", "user", "Hello?"),
        ("D", "duplicate", 3, 1, "user", "user", "Hello?"),
        ("R", "truncated", 3, 4, "user", "assistant", "Hi, I am"),
        ("D", "blank", 3, 5, "assistant", "assistant", ""),
        ("K", None, 0, 6, "user", "user", "Who?"),
        ("K", None, 0, 7, "assistant", "assistant", "A helper."),
        ("K", None, 0, 8, "user", "user", "Bye."),
        ("I", None, 2, None, None, "assistant", ""),
        ("D", None, 3, 0, "system", "system", "Alone."),
    ]
    repaired_df = repair_conversations(turns_df)
    assert repaired_df.columns == turns_df.columns
    texts = ["Be brief.", "Hello?", "Hi, I am", "Who?", "A helper.", "Bye.", ""]
    assert sorted(map(tuple, repaired_df.collect())) == [
        (1, turn, ROLES[initial], text, *["mine"] * len(CLASHING_COLUMNS))
        for turn, (initial, text) in enumerate(zip("suauaua", texts))
    ]


def test_short_conversations_match_reference_with_one_shuffle(spark):
    rows = random_turns(random.Random(2))
    report_df = repair_report(materialize(table(spark, rows)))
    assert (
        report_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert {row[0]: row[1:] for row in report_df.collect()} == reference_reports(rows)


def test_repair_log_is_independent_of_segment_byte_limit(spark, monkeypatch):
    turns_df = table(spark, random_turns(random.Random(3))).selectExpr(
        "*", "map('a', turn) AS tags"
    )
    expected = Counter(repair_log(turns_df).collect())
    monkeypatch.setattr(conversations, "SEGMENT_BYTES", 20)
    assert Counter(repair_log(turns_df).collect()) == expected


def test_empty_input_returns_empty_report(spark):
    assert repair_report(table(spark, [])).collect() == []


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)


class TestWithShuffledAndSaltedJoins:
    def test_multi_segment_conversations_match_reference(
        self, spark_at_scale, monkeypatch
    ):
        monkeypatch.setattr(conversations, "FAN_IN", 3)
        rows = random_turns(random.Random(1))
        report = repair_report(table(spark_at_scale, rows)).collect()
        assert len(report) == len(reference_reports(rows))
        assert {row[0]: row[1:] for row in report} == reference_reports(rows)
