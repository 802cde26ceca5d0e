"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

Connected components need only enough edges to be connected, not every similar pair. Texts that
share a signature are therefore first compared with a single pivot, which links a family of near
duplicates with one comparison per member. ``family_links`` then finds the edges between families.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    row_number,
    struct,
    xxhash64,
)

from jobgauge.llm.documents import (
    distinct_texts,
    document_key,
    text_digest,
    text_or_empty,
    temp_column_name,
)
from jobgauge.llm.family_links import family_links
from jobgauge.llm.jaccard import JaccardThreshold, verified_pairs
from jobgauge.llm.shingle_signatures import signed_texts
from jobgauge.operators.graphs import connected_components
from jobgauge.operators.joins import lookup_join
from jobgauge.sources.scratch import materialize, materialized


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``, defaulting to the node itself if unmatched."""
    joined = lookup_join(rows, components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


@materialized
def _pivot_links(text_signatures: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return edges from each text (``node``) to its similar pivots (``other``).

    ``members`` is the number of texts sharing the signature. A signature's pivot is the text with
    the fewest rarer shingles, which in a family of edited copies is the original.
    """
    postings = text_signatures.select(
        "node", "size", inline(arrays_zip("signatures", "misses"))
    ).selectExpr("signatures AS signature", "struct(misses, size, node) AS one")
    pivots = postings.groupBy("signature").agg(
        F.min("one").alias("other"), count("*").alias("members")
    )
    candidates = (
        lookup_join(postings, materialize(pivots.where("members > 1")), "signature")
        .where("one.node <> other.node")
        .where(threshold.is_within_reach(col("one"), col("other")))
        .groupBy(col("one.node").alias("node"), col("other.node").alias("other"))
        .agg(F.max("members").alias("members"))
    )
    token_sets = text_signatures.select("node", "size", "tokens")
    return verified_pairs(materialize(candidates), token_sets, threshold).select(
        *candidates.columns
    )


@materialized
def _find_components(
    text_signatures: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    edges = _pivot_links(text_signatures, threshold)
    initial_components = connected_components(edges)
    # A text's family ID is the pivot of the most frequent signature that linked it.
    families = (
        edges.selectExpr(
            "explode(array(node, other)) AS node", "struct(members, other) AS pivot"
        )
        .groupBy("node")
        .agg(F.max("pivot")["other"].alias("family"))
    )
    labels = materialize(_with_component(families, initial_components))
    members = text_signatures.join(labels, "node", "left").withColumns(
        {name: coalesce(name, "node") for name in ("family", "component")}
    )
    return connected_components(
        family_links(members, threshold).union(initial_components)
    )


@materialized
def _group_similar_texts(
    texts: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return each distinct text's digest, ``n_shingles`` and group representative (``leader``)."""
    text_signatures = signed_texts(
        distinct_texts(texts).drop("copies"), shingle_words, threshold
    )
    components = _find_components(
        text_signatures.where("tokens IS NOT NULL"), threshold
    )
    nodes = text_signatures.drop("tokens", "signatures", "misses")
    labelled = materialize(_with_component(nodes, components))
    representatives = materialize(
        labelled.groupBy("component").agg(F.min("first").alias("leader"))
    )
    return lookup_join(labelled, representatives, "component").selectExpr(
        "digest", "check AS expected_check", "size AS n_shingles", "leader"
    )


@materialized
def _assign_groups(docs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Return each row's identifier (``place``), ``n_shingles`` and representative (``leader``).

    Both ``place`` and ``leader`` are (``key``, ``doc_id``) structs.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    doc_ref = struct(document_key().alias("key"), "doc_id")
    texts = docs.select(doc_ref.alias("place"), text_or_empty().alias("text"))
    groups = _group_similar_texts(texts, shingle_words, JaccardThreshold(similarity))
    return (
        lookup_join(
            materialize(texts.select("place", *text_digest())), groups, "digest"
        )
        .where("check = expected_check")
        .selectExpr(
            "place", "n_shingles", "IF(n_shingles = 0, place, leader) AS leader"
        )
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the group's smallest ID) per row.

    Each document is represented by its set of ``shingle_words``-word shingles, with A-Z lowercased.
    A shorter text is a single shingle, and long texts are not truncated. Two documents share an
    edge if their Jaccard similarity is at least ``similarity``, and groups are the connected
    components. There are no false negatives.

    A null text, or one without words, has no shingles and forms its own group. Duplicate rows are
    preserved, and empty input gives empty output. A group's ID is null only if all its IDs are.
    """
    return _assign_groups(docs, shingle_words, similarity).selectExpr(
        "place.doc_id AS doc_id", "n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest key in each of the ``near_duplicate_groups``.

    Ties are broken by a hash of all columns.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    memberships = _assign_groups(docs, shingle_words, similarity)
    duplicate_keys = memberships.where("place.key <> leader.key").select(
        col("place.key").alias(key_col)
    )
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    return (
        docs.withColumns(
            {key_col: document_key(), rank_col: xxhash64(struct("*").cast("string"))}
        )
        .withColumn(rank_col, row_number().over(dedup_window))
        .where(col(rank_col) == 1)
        .join(duplicate_keys.distinct(), key_col, "left_anti")
        .drop(key_col, rank_col)
    )
