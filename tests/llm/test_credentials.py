"""Test credential scanning. All keys, passwords and hosts are synthetic."""

import random
import re
from bisect import bisect

import regex

from jobgauge.llm.credentials import DETECTORS, MAX_PAIR_DISTANCE, with_credentials
from tests.llm.corpus import BLANK_ROWS, assert_passed_through, documents

ACCESS = "AKIA" + "MADEUP00" * 2
RANDOM = "madeUp0" * 6
HEX = "0123abcd" * 4


def strong_parts(text: str | None) -> list[tuple]:
    """Return (kind, start, end) for strong matches, using plain regexes and a length filter."""
    key_names = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""(?ai)({key_names})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda match: match[1])


def test_strong_matches_equal_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        *"=:'\" \né",
        "token",
        "Secret=",
        "API_KEY : ",
        "abc",
        "AKIA",
        "\N{GRINNING FACE}",
    ]
    fragments += [ACCESS, ACCESS[:-1], HEX[:23], "to\N{KELVIN SIGN}en="]
    rows = [
        (n // 2, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for n in range(400)
    ]
    rows += [*rows[:9], *BLANK_ROWS, (None, f"user=me1 token={HEX}\n" * 1000)]
    result_df = with_credentials(documents(spark, rows))
    scanned_rows = result_df.collect()
    assert len(scanned_rows) == len(rows)
    for row in scanned_rows:
        strong_matches = [
            (m.kind, m.match_start, m.end) for m in row.credentials if m.strong
        ]
        assert strong_matches == strong_parts(row.text)
    assert_passed_through(result_df, "credentials")


def test_weak_matches_require_nearby_complementary_match(spark):
    expected = {
        RANDOM: [],
        "user=alice host=db.example.org": [],
        f"pwd=hunter2 {RANDOM}": [],
        f"{ACCESS} {RANDOM}": [(ACCESS, 21), (RANDOM, 0)],
        f"{ACCESS}{' ' * MAX_PAIR_DISTANCE}{RANDOM}": [
            (ACCESS, 20 + MAX_PAIR_DISTANCE),
            (RANDOM, 0),
        ],
        f"{ACCESS}{' ' * (MAX_PAIR_DISTANCE + 1)}{RANDOM}": [(ACCESS, None)],
        f"{ACCESS}\n \n{RANDOM}": [(ACCESS, None)],
        "[a]\nuser=alice\n[b]\npwd=hunter2": [],
        "é user=bob\npwd=hunter2\n10.0.0.7:22": [
            ("bob", 15),
            ("hunter2", 23),
            ("10.0.0.7:22", 15),
        ],
        "db://me:hunter2@db.example.org/x": [("hunter2", 16), ("db.example.org", 8)],
        "client_id: abc1 password: hunter2": [("abc1", 26), ("hunter2", 11)],
    }
    scanned_rows = with_credentials(documents(spark, enumerate(expected))).collect()
    assert {
        row.text: [
            (row.text[match.start : match.end], match.linked_to)
            for match in row.credentials
        ]
        for row in scanned_rows
    } == expected


def linked_parts(text: str, max_distance: int) -> set[tuple]:
    """Return (kind, start, end, linked_to) tuples by comparing all candidate pairs in the text."""
    boundaries = [
        match.start() for match in re.finditer(r"\n[ \t\r]*(\n\s*|\[[^\]\n]+\])", text)
    ]
    candidates = [
        (detector, *match.span(detector.group))
        for detector in DETECTORS
        for match in regex.finditer(detector.pattern, text, regex.ASCII)
        if len(match[detector.group]) >= detector.min_length
    ]
    strong_spans = {candidate[1:] for candidate in candidates if candidate[0].strong}
    matches = set()
    for detector, start, end in candidates:
        links = [
            (gap, other_start)
            for other, other_start, other_end in candidates
            if 0 <= (gap := max(start - other_end, other_start - end)) <= max_distance
            and (detector.role == "secret") != (other.role == "secret")
            and bisect(boundaries, start) == bisect(boundaries, other_start)
        ]
        if detector.strong or (links and (start, end) not in strong_spans):
            matches.add((detector.kind, start, end, min(links, default=(0, None))[1]))
    return matches


def test_links_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        ACCESS,
        RANDOM,
        HEX,
        "user=bob",
        "pwd=hunter2",
        "password: hunter2",
        "10.0.0.7",
    ]
    fragments += [
        "db://me:pw@db.example.org",
        "host=example.org",
        "\n",
        "\n\n",
        "\n[a]",
        "é" * 13,
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)]
    for row in with_credentials(documents(spark, enumerate(texts)), reach=30).collect():
        actual = {
            (match.kind, match.start, match.end, match.linked_to)
            for match in row.credentials
        }
        assert actual == linked_parts(row.text, 30)


def test_empty_input_returns_no_rows(spark):
    assert with_credentials(documents(spark, [])).collect() == []
