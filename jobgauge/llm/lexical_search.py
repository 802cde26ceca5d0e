"""Exact batch BM25 top-k search over a corpus, using MaxScore with term-pair upper bounds.

Queries stay in a DataFrame. They are hash-partitioned into blocks of bounded size, and each block
is joined to the posting lists of its terms, per shard. The posting lists are first converted to
impact lists, and those of paired terms are intersected. The shards are then searched in waves of
exponentially increasing size. A query's k-th best score so far is the threshold for the next wave,
so nearly all of the corpus is searched with a threshold that prunes most documents.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    lit,
    log,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from jobgauge.llm.inverted_index import (
    ALL_DOCUMENTS,
    FREQUENCY,
    NUMBER,
    InvertedIndex,
    extract_terms,
)
from jobgauge.llm.max_score import (
    Clause,
    ImpactList,
    QueryTerm,
    intersect,
    top_documents,
)
from jobgauge.operators.joins import lookup_join
from jobgauge.operators.numbering import with_unique_ids
from jobgauge.operators.top_k import top_k
from jobgauge.sources.scratch import materialize, materialize_and_count, materialized

# Target number of terms per query block. A single large query can exceed it.
BLOCK_TERMS = 2**15
# Each wave has about 2**WAVE_BITS times as many shards as the previous one.
WAVE_BITS = 3

_IMPACT_DTYPE = np.dtype("<u4")
_IMPACT_LIST_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "numbers": pa.binary(),
        "impacts": pa.binary(),
        "ids": pa.list_(pa.int64()),
    }
)
_HITS_SCHEMA = pa.schema(
    {"query": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class Bm25:
    """BM25 in whole numbers, so that a score doesn't depend on the order of its terms.

    ``k1`` is given in tenths and ``b`` in percent. Weights are in thousandths, impacts in
    millionths, and a score is the sum of their products.
    """

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"Not a usable BM25: {self}")

    def damping(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization term for the impact denominator."""
        scaled_lengths = (
            self.b_percent
            * num_docs
            * doc_lengths.astype(object)
            // max(total_terms, 1)
        )
        return (self.k1_tenths * (100 - self.b_percent + scaled_lengths)).astype(
            np.int64
        )


def _query_terms(queries: DataFrame) -> DataFrame:
    """Return one row per ``query`` and ``term``, with its ``count`` and the query's ``block``."""
    exploded = queries.select(
        "query", explode(extract_terms(col("text"))).alias("term")
    )
    term_counts, num_rows = materialize_and_count(
        exploded.groupBy("query", "term").count()
    )
    num_blocks = max(math.ceil(num_rows / BLOCK_TERMS), 1)
    return term_counts.withColumn("block", pmod(xxhash64("query"), lit(num_blocks)))


def _build_clauses(
    query_terms: DataFrame, posting_lists: DataFrame, num_docs: int
) -> DataFrame:
    """Pair each query's terms by similar weight into a ``key`` (one or two terms) and ``weights``.

    This way, frequent terms form the same pairs across many queries, and rare terms form pairs
    that occur in very few documents.
    """
    idf = floor(1000 * log((2 * num_docs + 2) / (2 * F.sum("df") + 1)))
    term_idfs = materialize(
        posting_lists.groupBy("term").agg(idf.alias("rarity")).where("rarity > 0")
    )
    term_rank = row_number().over(Window.partitionBy("query").orderBy("weight", "term"))
    clause_terms = sort_array(collect_list(struct("term", "weight")))
    return (
        lookup_join(query_terms, term_idfs, "term")
        .withColumn("weight", col("count") * col("rarity"))
        .withColumn("clause", ceil(term_rank / 2))
        .groupBy("block", "query", "clause")
        .agg(
            array_join(clause_terms["term"], " ").alias("key"),
            clause_terms["weight"].alias("weights"),
        )
        .drop("clause")
    )


def _compute_shard_impacts(
    posting_lists: pa.Table, scoring: Bm25, corpus_stats: tuple[int, int]
) -> pa.Table:
    """Compute the impact lists of the terms and term pairs for one shard and query block."""
    rows_by_term = {row["term"]: row for row in posting_lists.to_pylist()}
    all_docs_row = rows_by_term.pop(ALL_DOCUMENTS)
    length_norms = scoring.damping(
        np.frombuffer(all_docs_row["frequencies"], FREQUENCY), *corpus_stats
    )
    impact_lists = {}
    for term, row in rows_by_term.items():
        doc_numbers = np.frombuffer(row["numbers"], NUMBER)
        term_freqs = np.frombuffer(row["frequencies"], FREQUENCY).astype(np.int64)
        impact_lists[term] = ImpactList(
            doc_numbers,
            10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_numbers]),
        )
    for term, row in rows_by_term.items():
        for paired_term in rows_by_term.keys() & row["partners"]:
            impact_lists[f"{term} {paired_term}"] = intersect(
                impact_lists[term], impact_lists[paired_term]
            )

    output_rows = [{"key": ALL_DOCUMENTS, "ids": all_docs_row["ids"]}] + [
        {
            "key": key,
            "numbers": doc_numbers.tobytes(),
            "impacts": impacts.astype(_IMPACT_DTYPE).tobytes(),
        }
        for key, (doc_numbers, impacts) in impact_lists.items()
        if len(doc_numbers)
    ]
    table = pa.Table.from_pylist(output_rows, _IMPACT_LIST_SCHEMA)
    for name in ("shard", "block"):
        table = table.append_column(name, pa.repeat(posting_lists[name][0], len(table)))
    return table


def _impact_lists(
    posting_lists: DataFrame,
    clauses: DataFrame,
    scoring: Bm25,
    corpus_stats: tuple[int, int],
) -> DataFrame:
    """Build non-empty term and pair impact lists per shard and block, partitioned by ``wave``."""
    terms = clauses.selectExpr("block", "split(key, ' ') AS terms").select(
        "*", explode(array_append("terms", ALL_DOCUMENTS)).alias("term")
    )
    paired_terms = expr(
        "collect_set(IF(term = terms[0], get(terms, 1), NULL)) AS partners"
    )
    block_terms = materialize(terms.groupBy("block", "term").agg(paired_terms))

    def compute_impacts(group: pa.Table) -> pa.Table:
        return _compute_shard_impacts(group, scoring, corpus_stats)

    schema = "key string, numbers binary, impacts binary, ids array<long>, shard long, block long"
    shard_lists = lookup_join(posting_lists, block_terms, "term").groupBy(
        "shard", "block"
    )
    shard_lists = shard_lists.applyInArrow(compute_impacts, schema)
    # Waves run in descending order. Numbering by a hash's leading zeros keeps the first ones small.
    wave = expr(f"(64 - length(bin(xxhash64(shard)))) DIV {WAVE_BITS}")
    return materialize(shard_lists.withColumn("wave", wave), partition_by="wave")


def _build_requests(clauses: DataFrame, top_hits: DataFrame, k: int) -> DataFrame:
    """Group queries by block, with their clauses and threshold (``bar``, null until ``k`` hits)."""
    thresholds = top_hits.where(col("position") == k).selectExpr(
        "query", "score AS bar"
    )
    return (
        clauses.groupBy("block", "query")
        .agg(collect_list(struct("key", "weights")).alias("clauses"))
        .join(thresholds, "query", "left")
        .groupBy("block")
        .agg(collect_list(struct("query", "bar", "clauses")).alias("queries"))
    )


def _search_shard(shard_impacts: pa.Table, request: pa.Table, k: int) -> pa.Table:
    """Return one shard's top ``k`` documents for each query in a block."""
    columns = (
        shard_impacts[name].to_pylist() for name in ("key", "numbers", "impacts")
    )
    impact_lists = {
        key: ImpactList(
            np.frombuffer(doc_numbers, NUMBER), np.frombuffer(impacts, _IMPACT_DTYPE)
        )
        for key, doc_numbers, impacts in zip(*columns)
    }
    max_impacts = {
        key: int(postings.impacts.max())
        for key, postings in impact_lists.items()
        if " " not in key
    }

    def build_clause(key: str, weights: list[int]) -> Clause | None:
        terms = [
            QueryTerm(impact_lists[term], weight, weight * max_impacts[term])
            for term, weight in zip(key.split(" "), weights)
            if term in impact_lists
        ]
        return (
            Clause.of(terms, impact_lists.get(key) if len(terms) == 2 else None)
            if terms
            else None
        )

    doc_ids = request["ids"][0].as_py()
    hits = defaultdict(list)
    for query in request["queries"][0].as_py():
        if clauses := list(
            filter(None, (build_clause(**spec) for spec in query["clauses"]))
        ):
            doc_numbers, scores = top_documents(clauses, k, query["bar"])
            hits["query"] += [query["query"]] * len(doc_numbers)
            hits["doc_id"] += [doc_ids[doc_number] for doc_number in doc_numbers]
            hits["score"] += scores.tolist()
    return pa.table([hits[name] for name in _HITS_SCHEMA.names], _HITS_SCHEMA)


def _search_shards(impact_lists: DataFrame, requests: DataFrame, k: int) -> DataFrame:
    is_all_docs_row = col("key") == ALL_DOCUMENTS
    # Alias the keys, since Spark can't disambiguate identical columns on both sides of a cogroup.
    shards = impact_lists.where(is_all_docs_row).selectExpr(
        "shard AS asked", "block AS asking", "ids"
    )
    shard_requests = lookup_join(
        shards, requests.withColumnRenamed("block", "asking"), "asking"
    )
    grouped_impacts = (
        impact_lists.where(~is_all_docs_row)
        .drop("ids", "wave")
        .groupBy("shard", "block")
    )

    def search_shard(shard_impacts: pa.Table, request: pa.Table) -> pa.Table:
        return _search_shard(shard_impacts, request, k)

    cogrouped = grouped_impacts.cogroup(shard_requests.groupBy("asked", "asking"))
    return cogrouped.applyInArrow(search_shard, "query long, doc_id long, score long")


@materialized
def _search_top_k(
    items: DataFrame, corpus: DataFrame | InvertedIndex, k: int, scoring: Bm25
) -> DataFrame:
    index = corpus if isinstance(corpus, InvertedIndex) else InvertedIndex.of(corpus)
    queries = with_unique_ids(items.select("item_id", "text").distinct(), "query")
    query_terms = _query_terms(queries)
    vocabulary = query_terms.select(
        explode(array("term", lit(ALL_DOCUMENTS))).alias("term")
    )
    posting_lists = lookup_join(
        index.lists, materialize(vocabulary.distinct()), "term", "left_semi"
    )
    posting_lists = materialize(posting_lists)
    corpus_stats = InvertedIndex(posting_lists).totals()
    clauses = materialize(_build_clauses(query_terms, posting_lists, corpus_stats[0]))
    impact_lists = _impact_lists(posting_lists, clauses, scoring, corpus_stats)

    top_hits = queries.limit(0).selectExpr(
        "query", "1 AS position", "0L AS doc_id", "0L AS score"
    )
    sort_order = [desc("score"), asc_nulls_last("doc_id")]
    for (wave,) in sorted(
        impact_lists.select("wave").distinct().collect(), reverse=True
    ):
        requests = materialize(_build_requests(clauses, top_hits, k))
        hits = _search_shards(impact_lists.where(col("wave") == wave), requests, k)
        top_hits = materialize(
            top_k(hits.union(top_hits.drop("position")), sort_order, k, ["query"])
        )
    ranked = lookup_join(top_hits, queries.drop("text"), "query", hot={})
    return ranked.selectExpr("item_id", "position AS rank", "doc_id", "score")


def search(
    corpus: DataFrame | InvertedIndex,
    items: DataFrame,
    k: int = 20,
    scoring: Bm25 = Bm25(),
) -> DataFrame:
    """Return the top ``k`` documents in a corpus or index for each item (``item_id``, ``text``).

    The result has ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``, and is identical to
    exhaustive scoring. Only positive scores are returned. Ties are broken by id, nulls last.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A term is
    weighted by its frequency in the item, and texts are never truncated. Null and empty texts have
    no terms: they match nothing and don't count as documents. Duplicate documents are counted and
    ranked separately, while items are deduplicated. Empty inputs produce no rows, and other columns
    are ignored.
    """
    if k < 1:
        raise ValueError("A search returns at least one document per item")
    return _search_top_k(items, corpus, k, scoring)
