"""Repair conversation structure by fixing role order and removing unusable turns.

The input has ``conv_id``, ``turn``, ``role`` and ``text`` columns. Rows are ordered by turn, nulls
first, with ties broken by role and text. A null role or text is treated as empty, roles are
identified by their first letter, and all rows with a null ``conv_id`` form one conversation. Texts
are read in full regardless of length, but the parser receives only one symbol per row.

A conversation that fits in one segment is repaired in a single shuffle. Longer ones are never
loaded into one task: rows are numbered in sorted ranges and parsed per segment, the segments' paths
(``passages``) are merged by tree reduction, and the cheapest path is propagated back down. Both
strategies use the same parser and produce the same results.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_sort,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    inline_outer,
    isnull,
    lead,
    left,
    lit,
    map_from_arrays,
    right,
    row_number,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from jobgauge.llm.documents import WORD, text_or_empty
from jobgauge.llm.role_grammar import (
    BEGIN,
    END,
    OTHER_ROLE,
    ROLES,
    UNUSABLE,
    EditCosts,
    compose_paths,
    parse_segment,
)
from jobgauge.operators.joins import lookup_join
from jobgauge.operators.numbering import with_dense_ids
from jobgauge.sources.scratch import materialize, materialize_and_count, materialized

# Maximum rows per segment, and maximum segments or subgroups per group in the tree reduction.
FAN_IN = 512
# Maximum total bytes for a segment's texts to be collected into a single row.
SEGMENT_BYTES = 2**20

FAULTS = ("blank", "duplicate", "truncated")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_ASCII_SPACE = " \t\n\v\f\r"
# Exclusive upper bound on edits per row, counting the row's own edit and adjacent insertions.
_EDITS_PER_ROW = 8

_TRANSITION_FIELDS = {"entry": pa.int32(), "exit": pa.int32(), "cost": pa.int64()}
_TRANSITION_DDL = "entry: int, exit: int, cost: long"
_SEGMENT_KEYS = ["conversation", "part"]
_TURN_FIELDS = ["number", "role", "text", "fault", "clashes", "gap", "row"]
# One step of a path: the row index, the step index within that row, the edit and the assigned role.
_STEP_EXPR = """struct(
    place AS place,
    step + 1 - array_position(passage.rows, place) AS step,
    substr(passage.audit, step + 1, 1) AS edit,
    substr(passage.roles, step + 1, 1) AS given)"""


def _add_conversation_keys(turns: DataFrame) -> DataFrame:
    """Wrap each record in a ``row`` struct with a ``conversation`` key and ``order`` sort key."""
    role = coalesce("role", lit(""))
    # Identical rows can sort in any order; salting by input partition spreads them across ranges.
    order = struct("turn", role.alias("role"), text_or_empty().alias("text"))
    metadata = struct(
        *(col(f"`{name.replace('`', '``')}`") for name in turns.drop("text").columns)
    )
    tie_breakers = xxhash64(metadata.cast("string")).alias(
        "rest"
    ), spark_partition_id().alias("salt")
    return turns.select(
        to_json(struct("conv_id")).alias("conversation"),
        struct(order.alias("own"), *tie_breakers).alias("order"),
        metadata.alias("row"),
    )


def _split_by_length(turns: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split keyed rows into single-segment conversations and longer ones (None if absent)."""
    keyed = _add_conversation_keys(turns)
    is_long = (
        f"count(*) > {FAN_IN} OR sum(octet_length(order.own.text)) > {SEGMENT_BYTES}"
    )
    length_flags = keyed.groupBy("conversation").agg(expr(is_long).alias("is_long"))
    long_keys, long_count = materialize_and_count(
        length_flags.where("is_long").drop("is_long")
    )
    if not long_count:
        return keyed, None
    join_long_keys = partial(lookup_join, keyed, long_keys, "conversation")
    return join_long_keys("left_anti"), join_long_keys("left_semi")


def _add_row_numbers(keyed: DataFrame) -> DataFrame:
    """Add ``number``, the 1-based row number within each conversation."""
    numbered = with_dense_ids(keyed, "order", "number", within=["conversation"])
    return materialize(numbered.select("conversation", "number", "order.own.*", "row"))


def _traits() -> list[Column]:
    """Return the per-row role and text features used for diagnostics."""
    last_char = right(btrim("text", lit(_ASCII_SPACE)), lit(1))
    return [
        left("role", lit(1)).alias("initial"),
        col("text").rlike(WORD).alias("has_words"),
        last_char.isin(".", "!", "?").alias("is_finished"),
    ]


def _diagnostic_columns() -> list[Column]:
    """Return a row's fault and last-row flag, plus its role clash and turn gap to the next row."""
    fault = (
        when(~col("has_words"), "blank")
        .when(col("first") < col("number"), "duplicate")
        .when(~col("is_finished"), "truncated")
    )
    return [
        fault.alias("fault"),
        isnull("next_initial").alias("closes"),
        (~concat("initial", "next_initial").isin(*_VALID_ROLE_TRANSITIONS)).alias(
            "clashes"
        ),
        expr("greatest(cast(next_turn AS decimal(20)) - turn - 1, 0) AS gap"),
    ]


def _diagnose_turns(numbered: DataFrame) -> DataFrame:
    """Compute diagnostics for each row. The result excludes the text."""
    content_hash = sha2(to_json(struct("conversation", "role", "text")), 256).alias(
        "content"
    )
    features = materialize(
        numbered.select("conversation", "number", "turn", content_hash, *_traits())
    )
    occurrences = features.groupBy("content").agg(
        F.min("number").alias("first"), count("*").alias("n")
    )
    duplicates = materialize(occurrences.where("n > 1").drop("n"))
    next_turns = features.selectExpr(
        "conversation",
        "number - 1 AS number",
        "initial AS next_initial",
        "turn AS next_turn",
    )
    return (
        lookup_join(features, duplicates, "content", "left")
        .join(next_turns, ["conversation", "number"], "left")
        .select("conversation", "number", "initial", *_diagnostic_columns())
    )


def _parse_segments(costs: EditCosts, segments: pa.Array) -> pa.Array:
    """Parse each segment into candidate paths, including the row index of each edit."""

    def iter_paths(segment: str) -> Iterator[tuple]:
        symbols = segment.split()
        last_index = (
            len([symbol for symbol in symbols if symbol not in (BEGIN, END)]) - 1
        )
        for path in parse_segment(symbols, costs):
            row_indices = accumulate(
                (edit != "I" for edit in path.audit[:-1]), initial=0
            )
            yield *path, [min(index, last_index) for index in row_indices]

    distinct = segments.dictionary_encode()
    fields = _TRANSITION_FIELDS | {
        "audit": pa.string(),
        "roles": pa.string(),
        "rows": pa.list_(pa.int32()),
    }
    parsed = [list(iter_paths(segment)) for segment in distinct.dictionary.to_pylist()]
    return pa.array(parsed, pa.list_(pa.struct(fields))).take(distinct.indices)


def _compose_transitions(groups: pa.Array) -> pa.Array:
    composed = [
        compose_paths(
            [[tuple(path.values()) for path in segment] for segment in segments.as_py()]
        )
        for segments in groups
    ]
    return pa.array(
        composed,
        pa.list_(pa.struct(_TRANSITION_FIELDS | {"route": pa.list_(pa.int32())})),
    )


def _collect_sorted(order: str, value: Column) -> Column:
    """Collect a group's values into an array sorted by ``order``. Group size must be bounded."""
    return sort_array(collect_list(struct(order, value.alias("value"))))["value"]


def _parser_symbol() -> Column:
    """Encode a diagnosed row as a parser input symbol."""
    initial, fault = col("initial"), col("fault")
    role = when(initial.isin(*ROLES), initial).otherwise(OTHER_ROLE)
    symbol = when(fault.isNull(), role).when(
        fault == "truncated", concat(role, lit("~"))
    )
    begin = when(col("number") == 1, BEGIN)
    end = when(col("closes"), END)
    return concat_ws(" ", begin, symbol.otherwise(UNUSABLE), end)


def _segment_paths(symbols: Column, costs: EditCosts) -> Column:
    """Compute the cheapest paths through a segment from its array of symbols."""
    result_type = f"array<struct<{_TRANSITION_DDL}, audit: string, roles: string, rows: array<int>>>"

    def parse(segments: pa.Array) -> pa.Array:
        return _parse_segments(costs, segments)

    return arrow_udf(parse, result_type)(array_join(symbols, " "))


def _build_segments(diagnosed: DataFrame, costs: EditCosts) -> DataFrame:
    """Group rows into segments with a 0-based ``part``, candidate paths and a last-segment flag."""
    return (
        diagnosed.groupBy("conversation", expr(f"(number - 1) DIV {FAN_IN} AS part"))
        .agg(
            F.max("closes").alias("closes"),
            _collect_sorted("number", _parser_symbol()).alias("passages"),
        )
        .withColumn("passages", _segment_paths(col("passages"), costs))
    )


def _select_cheapest_paths(segments: DataFrame) -> DataFrame:
    """Select each segment's path (``passage``) in its conversation's minimum-cost repair."""
    is_partial = "NOT (part = 0 AND closes)"
    segments, partial_count = materialize_and_count(segments, is_partial)
    resolved = segments.where("part = 0 AND closes").selectExpr(
        *_SEGMENT_KEYS, "passages[0] AS passage"
    )
    if not partial_count:
        return resolved

    partial_segments = segments.where(is_partial)
    transitions = expr(
        "transform(passages, way -> struct(way.entry, way.exit, way.cost))"
    )
    compose_udf = arrow_udf(
        _compose_transitions, f"array<struct<{_TRANSITION_DDL}, route: array<int>>>"
    )
    groups = (
        partial_segments.selectExpr("*", "part AS place")
        .groupBy("conversation", expr(f"place DIV {FAN_IN} AS part"))
        .agg(
            F.max("closes").alias("closes"),
            _collect_sorted("place", transitions).alias("passages"),
        )
        .withColumn("passages", compose_udf("passages"))
    )
    choices = (
        _select_cheapest_paths(groups)
        .selectExpr(*_SEGMENT_KEYS, "posexplode(passage.route) AS (place, choice)")
        .selectExpr("conversation", f"part * {FAN_IN} + place AS part", "choice")
    )
    return resolved.union(
        partial_segments.join(choices, _SEGMENT_KEYS).selectExpr(
            *_SEGMENT_KEYS, "passages[choice]"
        )
    )


def _apply_step(step: Column, turn: Column, costs: EditCosts) -> Column:
    """Build a step's edit record, with the resulting ``role`` and ``text`` and source ``row``."""
    edit = step["edit"]
    unless_inserted = partial(when, edit != "I")
    role_names = map_from_arrays(lit(list(ROLES)), lit(list(ROLES.values())))
    keep_cost = when(turn["fault"] == "truncated", costs.truncated).otherwise(0)
    cost = when(edit == "I", costs.insert).when(edit == "D", costs.delete)
    cost = cost.when(edit == "R", costs.rerole + keep_cost).otherwise(keep_cost)
    return struct(
        (turn["number"].cast("long") * _EDITS_PER_ROW + step["step"]).alias("position"),
        edit.alias("edit"),
        cost.cast("long").alias("cost"),
        coalesce(
            when(edit.isin("I", "R"), role_names[step["given"]]), turn["role"]
        ).alias("role"),
        unless_inserted(turn["text"]).otherwise("").alias("text"),
        *(
            unless_inserted(turn[name]).alias(name)
            for name in ("fault", "clashes", "gap")
        ),
        turn["row"].alias("row"),
    )


def _short_conversation_edits(keyed: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the ``edits`` array for each single-segment conversation."""
    turn_window = Window.partitionBy("conversation").orderBy(
        "turn", "role", "text", "rest"
    )
    duplicate_window = Window.partitionBy("conversation", "role", "text")
    diagnosed = (
        keyed.select("conversation", "order.own.*", "order.rest", "row")
        .select("*", *_traits())
        .select(
            "*",
            row_number().over(turn_window).alias("number"),
            lead("initial").over(turn_window).alias("next_initial"),
            lead("turn").over(turn_window).alias("next_turn"),
        )
        .withColumn("first", F.min("number").over(duplicate_window))
        .select("*", *_diagnostic_columns())
    )
    turn_struct = struct(*_TURN_FIELDS, _parser_symbol().alias("symbol"))
    turns = array_sort(
        collect_list(turn_struct), lambda a, b: a["number"] - b["number"]
    )
    steps = expr(f"transform(passage.rows, (place, step) -> {_STEP_EXPR})")
    edits = transform(
        steps, lambda step: _apply_step(step, get("turns", step["place"]), costs)
    )
    return (
        diagnosed.groupBy("conversation")
        .agg(turns.alias("turns"))
        .withColumn("passage", _segment_paths(col("turns.symbol"), costs)[0])
        .select("conversation", edits.alias("edits"))
    )


@materialized
def _long_conversation_edits(keyed: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute one row per edit for conversations of any length."""
    numbered = _add_row_numbers(keyed)
    diagnosed = materialize(_diagnose_turns(numbered))
    row_number_expr = f"part * {FAN_IN} + place + 1 AS number"
    steps = (
        _select_cheapest_paths(_build_segments(diagnosed, costs))
        .selectExpr(
            *_SEGMENT_KEYS, "passage", "posexplode(passage.rows) AS (step, place)"
        )
        .selectExpr("conversation", row_number_expr, f"{_STEP_EXPR} AS step")
    )
    join_keys = ["conversation", "number"]
    edit = _apply_step(col("step"), struct(*_TURN_FIELDS), costs).alias("applied")
    applied = (
        steps.join(diagnosed, join_keys)
        .join(numbered, join_keys)
        .select("conversation", edit)
    )
    return applied.select("conversation", "applied.*")


@materialized
def _compute_edits(turns: DataFrame, costs: EditCosts) -> DataFrame:
    short_df, long_df = _split_by_length(turns)
    edits = _short_conversation_edits(short_df, costs).select(
        "conversation", inline_outer("edits")
    )
    return (
        edits
        if long_df is None
        else edits.union(_long_conversation_edits(long_df, costs))
    )


def repair_log(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return the minimum-cost edits that make each conversation valid.

    A valid conversation is empty, or an optional system turn followed by complete exchanges.

    A row's ``fault`` is the first that applies: blank, duplicate (same role and text as an earlier
    row in the conversation) or truncated (doesn't end in ".", "!" or "?"). Its ``edit`` is K
    (keep), R (reassign to user or assistant) or D (delete, required for blank and duplicate rows).
    I inserts an empty turn. Cost ties go to the edit sequence that sorts first.

    The result has one row per edit, with ``conv_id``, an increasing ``position``, the ``cost``, the
    original ``turn`` and ``former_role`` (null for insertions), and the resulting ``role`` and
    ``text``. Empty input returns no rows, and other input columns are ignored.
    """
    return _compute_edits(turns, costs).selectExpr(
        "row.conv_id",
        "position",
        "edit",
        "fault",
        "cost",
        "IF(edit = 'I', NULL, row.turn) AS turn",
        "IF(edit = 'I', NULL, row.role) AS former_role",
        "role",
        "text",
    )


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Apply the edits from ``repair_log`` and renumber ``turn`` from 0.

    All columns are preserved, regardless of name. An inserted turn inherits its other column values
    from the adjacent row.
    """
    retained_edits = _compute_edits(turns, costs).where("edit <> 'D'")
    repaired = retained_edits.select("conversation", "position", "role", "text", "row")
    row = col("row").withField("turn", col("number") - 1)
    row = row.withField("role", col("role")).withField("text", col("text"))
    numbered = with_dense_ids(repaired, "position", "number", within=["conversation"])
    return numbered.select(*(row[name].alias(name) for name in turns.columns))


def _summarize_transcripts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce sorted edits to each conversation's audit string and digest without buffering text."""
    column_names = ["conversation", "audit", "repaired_sha256"]
    edits = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    summaries = []
    for conversation, conversation_edits in groupby(edits, key=lambda row: row[0]):
        audit = bytearray()
        digest = hashlib.sha256()
        separator = ""
        for _, edit, role, text in conversation_edits:
            audit += edit.encode()
            if edit != "D":
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
        summaries.append((conversation, audit.decode(), digest.hexdigest()))
        if len(summaries) == FAN_IN:
            yield pa.record_batch(list(map(list, zip(*summaries))), column_names)
            summaries = []
    if summaries:
        yield pa.record_batch(list(map(list, zip(*summaries))), column_names)


def _short_conversation_reports(repaired: DataFrame) -> DataFrame:
    def sum_field(name: str, data_type: str) -> Column:
        zero = lit(0).cast(data_type)
        return aggregate(array_compact(f"edits.{name}"), zero, lambda acc, x: acc + x)

    def count_edits(condition: str) -> Column:
        return expr(f"bigint(size(filter(edits, own -> own.{condition})))")

    lines = expr(
        "transform(edits, own -> IF(own.edit = 'D', NULL, own.role || ':' || own.text))"
    )
    return repaired.select(
        expr("edits[0].row.conv_id AS conv_id"),
        sum_field("gap", "decimal(38)").try_cast("long").alias("gaps"),
        *(count_edits(f"fault = '{fault}'").alias(fault) for fault in FAULTS),
        count_edits("clashes").alias("illegal"),
        sum_field("cost", "long").alias("cost"),
        array_join("edits.edit", "").alias("audit"),
        sha2(array_join(lines, "\n"), 256).alias("repaired_sha256"),
    )


def _long_conversation_reports(edits: DataFrame) -> DataFrame:
    counts = edits.groupBy("conversation", "row.conv_id").agg(
        F.sum("gap").try_cast("long").alias("gaps"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
        count_if("clashes").alias("illegal"),
        F.sum("cost").alias("cost"),
    )
    transcripts = (
        edits.repartition("conversation")
        .sortWithinPartitions("conversation", "position")
        .select("conversation", "edit", "role", "text")
        .mapInArrow(
            _summarize_transcripts,
            "conversation string, audit string, repaired_sha256 string",
        )
    )
    return counts.join(transcripts, "conversation").drop("conversation")


def repair_report(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Summarize the faults and ``repair_log`` edits for each ``conv_id``.

    ``gaps`` counts missing turn numbers between the minimum and maximum (null on 64-bit overflow).
    ``blank``, ``duplicate`` and ``truncated`` count rows with each fault, and ``illegal`` counts
    role transitions other than system-user, user-assistant and assistant-user. ``audit`` lists the
    edits, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. Hashing is
    sequential, so a long conversation is streamed through a single task for these two columns.
    """
    short_df, long_df = _split_by_length(turns)
    reports = _short_conversation_reports(_short_conversation_edits(short_df, costs))
    return (
        reports
        if long_df is None
        else reports.unionByName(
            _long_conversation_reports(_long_conversation_edits(long_df, costs))
        )
    )
