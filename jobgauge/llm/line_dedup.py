"""Line-level fuzzy deduplication: remove near-duplicates of earlier lines in the corpus."""

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    ltrim,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from jobgauge.llm.arrays import bounded_batches
from jobgauge.llm.documents import (
    annotate_documents,
    distinct_texts,
    document_key,
    bind_once,
    text_digest,
)
from jobgauge.llm.jaccard import JaccardThreshold, verified_pairs
from jobgauge.llm.line_lists import match_in_lists
from jobgauge.llm.line_prefixes import (
    open_postings,
    ordered_tokens,
    compute_token_order,
)
from jobgauge.operators.joins import chunked_broadcast_join, lookup_join
from jobgauge.sources.scratch import materialize, materialized


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its ``place`` (document key and line number)."""
    numbered_lines = posexplode(split("text", "\n")).alias("number", "text")
    return (
        docs.select(document_key().alias("key"), "text")
        .select("key", numbered_lines)
        .where(ltrim("text", lit(string.whitespace)) != "")
        .select("text", struct("key", "number").alias("place"))
    )


def _word_sets(lines: DataFrame) -> DataFrame:
    """Return each line's ``node``, ``first`` occurrence, distinct ``tokens`` and set ``size``.

    Tokens are stored as a space-delimited string, which is far cheaper to store and shuffle than
    an array of strings.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            # Unlike str, bytes lowercases only A-Z and splits only on ASCII whitespace.
            encoded = batch["text"].cast(pa.large_binary()).to_pylist()
            word_sets = (dict.fromkeys(line.lower().split()) for line in encoded)
            tokens, sizes = zip(
                *((b" ".join(words), len(words)) for words in word_sets)
            )
            token_columns = {
                "tokens": pa.array(tokens, batch["text"].type),
                "size": pa.array(sizes),
            }
            yield pa.record_batch(
                {"node": batch["node"], "first": batch["first"], **token_columns}
            )

    texts = lines.select("node", "first", "text")
    output_template = texts.selectExpr(
        "node", "first", "text AS tokens", "bigint(NULL) AS size"
    )
    return texts.mapInArrow(tokenize_batches, output_template.schema)


def _find_near_duplicates(lines: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the nodes and digests of the distinct lines that are similar to an earlier line.

    One match is enough to remove a line, so each is first compared only with its best candidate
    per posting list. That resolves nearly all of a near-duplicate cluster with one comparison per
    line. Only the remaining lines go on to probe their full posting lists.
    """
    token_order = compute_token_order(lines)
    ranked_lines = lines.select("node", "first.key.rank", "text")
    postings = materialize(open_postings(ranked_lines, token_order, threshold))
    candidate_lines = chunked_broadcast_join(
        lines, postings.select("node").distinct(), "node"
    )
    word_sets = materialize(_word_sets(candidate_lines))

    def find_duplicate_nodes(pairs: DataFrame) -> DataFrame:
        distinct_pairs = materialize(pairs.distinct())
        similar_pairs = verified_pairs(
            distinct_pairs, word_sets, threshold, lambda tokens: split(tokens, " ")
        )
        return similar_pairs.selectExpr(
            "IF(first > other_first, node, other) AS node"
        ).distinct()

    def get_tokens(nodes: DataFrame) -> DataFrame:
        return ordered_tokens(
            candidate_lines.join(materialize(nodes), "node", "left_semi"), token_order
        )

    best_pairs = postings.where("partner IS NOT NULL").selectExpr(
        "node", "partner AS other"
    )
    known_duplicates = materialize(find_duplicate_nodes(best_pairs))
    duplicates = match_in_lists(
        postings.drop("partner"),
        known_duplicates,
        threshold,
        find_duplicate_nodes,
        get_tokens,
    )
    return candidate_lines.join(duplicates, "node", "left_semi").select(
        "node", "digest", "check"
    )


@materialized
def _redundant_lines(docs: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the digests of duplicate lines, with the occurrence to keep (``stay``), if any."""
    lines = materialize(distinct_texts(_explode_lines(docs)))
    near_duplicates = _find_near_duplicates(lines, threshold).withColumn(
        "matched", lit(True)
    )
    return (
        lines.where("copies > 1")
        .join(near_duplicates, ["node", "digest", "check"], "full")
        .selectExpr(
            "digest", "check AS expected_check", "IF(matched, NULL, first) AS stay"
        )
    )


@materialized
def _line_numbers_to_remove(docs: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the line ``numbers`` to remove from each affected document."""
    redundant = _redundant_lines(docs, threshold)
    occurrences = materialize(_explode_lines(docs).select(*text_digest(), "place"))
    return (
        lookup_join(occurrences, redundant, "digest")
        .where("check = expected_check AND NOT place <=> stay")
        .groupBy("place.key")
        .agg(collect_set("place.number").alias("numbers"))
    )


def remove_similar_lines(
    docs: DataFrame, similarity: float = 0.8, count_as: str = "lines_removed"
) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and add a column with the number removed.

    A line is treated as a set of words, with A-Z lowercased. It is removed if its Jaccard
    similarity to any earlier line, kept or not, is at least ``similarity``. Lines are ordered by
    document key, then by line number. The similarity join is exact.

    Blank lines are always kept, so null and empty texts are returned unchanged. Texts of any length
    are processed in full. No row is dropped: a document whose lines are all removed gets an empty
    text, and duplicate rows all get the same result. Empty input produces empty output.
    """

    def build_output_columns(removals: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            line_numbers = array_except(
                sequence(lit(0), size(lines) - 1), removals["numbers"]
            )
            return array_join(
                transform(line_numbers, lambda number: lines[number]), "\n"
            )

        deduplicated_text = bind_once(split("text", "\n"), join_remaining_lines)
        return {
            "text": when(removals.isNull(), col("text")).otherwise(deduplicated_text),
            count_as: coalesce(array_size(removals["numbers"]), lit(0)).cast("long"),
        }

    return annotate_documents(
        docs,
        _line_numbers_to_remove(docs, JaccardThreshold(similarity)),
        build_output_columns,
    )
