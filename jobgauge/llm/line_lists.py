"""Self-join the prefix posting lists of lines, avoiding all-pairs comparison in skewed lists.

Templated lines have no rare token, so their posting lists grow with the corpus. But two similar
lines also share their second common token within a prefix that is one token longer, and so on
(Wang, Li and Feng, 2012). A skewed list is therefore split into one list per possible next token,
for as long as that is worth the cost. This affects only the number of candidates, never the result.

A posting is a ``probe`` until its line is known to match an earlier one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, lit, shiftright, struct

from jobgauge.llm.jaccard import JaccardThreshold
from jobgauge.operators.joins import lookup_join
from jobgauge.operators.unions import union_all
from jobgauge.sources.scratch import materialize, materialize_and_count

# A list is skewed if it exceeds this many pairs per posting that extending its key would create.
PAIRS_PER_POSTING = 16
# Maximum number of tokens in a join key. Lists still skewed at this length are joined as is.
KEY_TOKENS = 6

# A token that always follows another doesn't split the list, but the next token may. Extending a
# key is therefore allowed to increase the pair count by up to this fraction.
_SPLIT_OVERHEAD = 0.25
_PAIR_COUNT_EXPR = "double(count(*)) * count_if(probe)"


def _candidate_pairs(postings: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Pair each probe with the lines of equal or lower rank in its list that pass the filters."""
    probe, candidate = col("one"), col("other")
    pairs = lookup_join(
        postings.select("token", struct("*").alias("other")),
        materialize(postings.where("probe")).select("token", struct("*").alias("one")),
        "token",
    )
    bitmap_columns = ("low_bits", "high_bits")
    hamming_distance = sum(
        bit_count(probe[name].bitwiseXOR(candidate[name])) for name in bitmap_columns
    )
    max_overlap = shiftright(probe["size"] + candidate["size"] - hamming_distance, 1)
    return pairs.where(
        (candidate["rank"] <= probe["rank"])
        & (candidate["node"] != probe["node"])
        & threshold.is_within_reach(probe, candidate)
        & threshold.is_met(max_overlap, probe["size"], candidate["size"])
    ).select(probe["node"].alias("node"), candidate["node"].alias("other"))


def _disable_settled_probes(
    postings: DataFrame, known_duplicates: DataFrame
) -> DataFrame:
    """Set ``probe`` to false for the postings of lines in ``known_duplicates``."""
    flagged = postings.join(
        known_duplicates.withColumn("settled", lit(True)), "node", "left"
    )
    updated = flagged.withColumn("probe", expr("probe AND settled IS NULL"))
    return materialize(updated.select(postings.columns))


def _pair_with_earliest(postings: DataFrame) -> DataFrame:
    """Pair each probe with the earliest line in its posting list."""
    earliest = F.min(struct("rank", "node"))["node"].alias("other")
    earliest_by_token = materialize(postings.groupBy("token").agg(earliest))
    pairs = lookup_join(postings.where("probe"), earliest_by_token, "token")
    return pairs.where("node <> other").select("node", "other")


def _max_misses_expr(threshold: JaccardThreshold, key_length: int) -> str:
    """Build SQL for the maximum misses a line can have before its next matching token or end."""
    allowed_misses = (
        f"size * {threshold.out_of - threshold.shared} DIV {threshold.out_of}"
    )
    return f"greatest(misses, least({allowed_misses}, size - {key_length}))"


def _extend_prefix_keys(
    postings: DataFrame, line_tokens: DataFrame, max_misses_sql: str, key_length: int
) -> DataFrame:
    """Emit each posting for every extension of its ``parent`` key, including end of line."""
    extensions_sql = f"""transform(sequence(misses, {max_misses_sql}), missed -> struct(
        missed AS misses, xxhash64(token, get(tokens, int(missed) + {key_length})) AS token))"""
    return postings.join(line_tokens, "node").selectExpr(
        "token AS parent",
        "* EXCEPT (token, tokens, misses)",
        f"inline({extensions_sql})",
    )


def _lists_to_split(
    skewed_postings: DataFrame, extended_postings: DataFrame
) -> DataFrame:
    """Return the ``token`` of each list that can be split within the allowed pair overhead."""
    pair_count = expr(f"{_PAIR_COUNT_EXPR} AS pairs")
    child_counts = extended_postings.groupBy("parent", "token").agg(pair_count)
    counts_after_split = child_counts.groupBy(col("parent").alias("token")).agg(
        F.sum("pairs").alias("after")
    )
    comparison = (
        skewed_postings.groupBy("token")
        .agg(pair_count)
        .join(counts_after_split, "token")
    )
    return comparison.where(col("after") < (1 + _SPLIT_OVERHEAD) * col("pairs")).select(
        "token"
    )


def match_in_lists(
    postings: DataFrame,
    known_duplicates: DataFrame,
    threshold: JaccardThreshold,
    verify: Callable[[DataFrame], DataFrame],
    get_tokens: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the nodes in ``known_duplicates`` plus all others that match an earlier line.

    ``verify`` takes pairs (``node``, ``other``) and returns the later node of each similar pair.
    ``get_tokens`` returns the given nodes with their ``tokens`` in ascending frequency order.
    """
    postings = _disable_settled_probes(
        postings.withColumn("probe", lit(True)), known_duplicates
    )
    matches, unsplit_postings = [known_duplicates], []
    for key_length in range(1, KEY_TOKENS):
        max_misses_sql = _max_misses_expr(threshold, key_length)
        is_skewed_sql = f"{_PAIR_COUNT_EXPR} > {PAIRS_PER_POSTING} * sum({max_misses_sql} - misses + 1) AS is_crowded"
        skew_flags = postings.groupBy("token").agg(expr(is_skewed_sql))
        skewed_keys, num_skewed = materialize_and_count(
            skew_flags.where("is_crowded").select("token")
        )
        if not num_skewed:
            break
        earliest_pairs = _pair_with_earliest(
            lookup_join(postings, skewed_keys, "token", "left_semi")
        )
        matches.append(materialize(verify(earliest_pairs)))
        postings = _disable_settled_probes(postings, matches[-1])

        skewed_postings = lookup_join(postings, skewed_keys, "token", "left_semi")
        line_tokens = get_tokens(skewed_postings.select("node").distinct())
        extended_postings = materialize(
            _extend_prefix_keys(
                skewed_postings, line_tokens, max_misses_sql, key_length
            )
        )
        split_keys, num_splits = materialize_and_count(
            _lists_to_split(skewed_postings, extended_postings)
        )
        if not num_splits:
            break
        unsplit_postings.append(
            lookup_join(postings, split_keys, "token", "left_anti").select(
                postings.columns
            )
        )
        child_postings = lookup_join(
            extended_postings, split_keys.toDF("parent"), "parent", "left_semi"
        )
        postings = child_postings.select(postings.columns)
    matches.append(
        verify(_candidate_pairs(union_all([*unsplit_postings, postings]), threshold))
    )
    return union_all(matches).distinct()
