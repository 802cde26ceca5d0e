"""Mix sources to target weights and produce shards of fixed-length blocks for training.

Each source's documents are shuffled, concatenated and split into indexed blocks. Every output
shard samples its number of slots per source. A source's slots are indexed across all shards, and a
pseudorandom permutation maps each index to a block, so blocks are sampled without replacement
within an epoch. Each shard is computed independently from its index and the seed, and its blocks
are then joined by index. Tokens are words delimited by ASCII whitespace.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from jobgauge.llm.arrays import concat_ranges, mix64
from jobgauge.llm.documents import WORD, document_key, bind_once, matches, text_or_empty
from jobgauge.sources.scratch import materialize, release

# Weights by source, or a function from all source names (code point order, null last) to weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# The plan (one row per source) is built on the driver and broadcast, so its size is limited.
MAX_SOURCES = 100_000

_FEISTEL_ROUNDS = 4
_SLOT_FIELDS = ("shard", "slot", "source_id", "epoch", "block", "n_words")


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling ``budget`` times the corpus's words, up to ``max_epochs`` per source."""

    budget: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.budget, self.max_epochs, self.block_words, self.shard_blocks) <= 0:
            raise ValueError(f"All sizes must be positive: {self}")


def capped_targets(weights: np.ndarray, caps: np.ndarray, total: float) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other sources."""
    is_capped = np.zeros(len(weights), bool)
    while weights[~is_capped].any():
        shares = (total - caps[is_capped].sum()) * weights / weights[~is_capped].sum()
        if not (exceeds_cap := ~is_capped & (shares > caps)).any():
            return np.where(is_capped, caps, shares)
        is_capped |= exceeds_cap
    return np.where(is_capped, caps, 0.0)


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, cycle walking until the result is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left ^ mix64(mix64(keys[pending] + round_idx) + right) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _sample_counts(
    available: np.ndarray, n_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts in proportion to ``available``, resampling any excess."""
    counts = np.zeros_like(available)
    while shortfall := n_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


def shard_counts(
    quotas: np.ndarray, shard: int, config: MixConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's slot count in all preceding shards and in this shard.

    The shard range is bisected repeatedly. The first half samples from the range's slots and the
    second gets the remainder, so the counts of all shards sum exactly to the quotas.
    """
    offsets, counts = np.zeros_like(quotas), quotas
    low = 0
    high = math.ceil(quotas.sum() / config.shard_blocks)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([config.seed, low, high])
        first_half = _sample_counts(counts, (middle - low) * config.shard_blocks, rng)
        if shard < middle:
            counts, high = first_half, middle
        else:
            offsets = offsets + first_half
            counts = counts - first_half
            low = middle
    return offsets, counts


def _compute_slot_quotas(
    sizes: np.ndarray, targets: np.ndarray, block_size: int
) -> np.ndarray:
    """Return the number of slots each source needs to reach its target word count."""
    epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
    return epochs * -(-sizes // block_size) + -(-remainder // block_size)


def _build_shard_slots(
    shard: int, sizes: np.ndarray, targets: np.ndarray, config: MixConfig
) -> list:
    """Build the slot columns for one shard.

    A source's last block may be partial. It stays last in each epoch, and the source's final slot
    is truncated, so every source meets its target word count exactly.
    """
    block_size = config.block_words
    offsets, counts = shard_counts(
        _compute_slot_quotas(sizes, targets, block_size), shard, config
    )
    sources = np.repeat(np.arange(len(sizes)), counts)
    size = sizes[sources]
    epochs, positions = np.divmod(
        concat_ranges(offsets, counts), -(-size // block_size)
    )
    n_words = np.minimum(
        block_size,
        np.minimum(size, targets[sources] - epochs * size) - positions * block_size,
    )
    keys = mix64(mix64(sources << 32 | epochs) + np.uint64(config.seed))
    blocks = positions.copy()
    is_full = positions < size // block_size
    blocks[is_full] = permute(
        positions[is_full], size[is_full] // block_size, keys[is_full]
    )
    slots = np.random.default_rng([config.seed, shard, shard]).permutation(len(sources))
    return [np.full(len(sources), shard), slots, sources, epochs, blocks, n_words]


def _with_shuffled_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, each document's word offset in its shuffled and concatenated source.

    A source with n documents is hashed into about sqrt(n) buckets. Prefix sums run within each
    bucket and over the bucket totals, so each window partition has only about sqrt(n) rows.
    """
    shuffle_key = xxhash64("key", lit(seed))
    bucketed = doc_sizes.withColumns(
        {"lot": shuffle_key, "pile": pmod(shuffle_key, ceil(sqrt("documents")))}
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding_words(partition_cols: Sequence[str], *order_cols: str) -> Column:
        total = F.sum("size").over(
            preceding_rows.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return coalesce(total, lit(0))

    bucket_cols = ["source_id", "pile"]
    bucket_sizes = bucketed.groupBy(*bucket_cols).agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_sizes.select(
        *bucket_cols, sum_preceding_words(["source_id"], "pile").alias("base")
    )
    return (
        bucketed.withColumn("offset", sum_preceding_words(bucket_cols, "lot", "key"))
        .join(bucket_offsets, bucket_cols)
        .selectExpr("key", "doc_id", "source_id", "size", "base + offset AS offset")
    )


class Mixture:
    """A deterministic sampling plan for ``docs`` (``doc_id``, ``text``, ``source``).

    Null is treated as a regular source, and sources without a weight are not sampled. Null or empty
    texts have size 0, and long texts span multiple blocks. Duplicate rows count as separate
    documents. Other columns are ignored. Empty input produces an empty mixture.
    """

    def __init__(
        self, docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
    ):
        self._recipe = config
        self._texts = docs.select(
            document_key("source").alias("key"), "doc_id", "source", "text"
        )
        size = regexp_count(text_or_empty(), lit(WORD)).cast("long")
        doc_sizes = materialize(
            self._texts.select("key", "doc_id", "source", size.alias("size"))
        )
        plan = self._plan(doc_sizes, weights)
        #: Per source: ``documents``, word count (``source_size``), ``weight`` and ``target``.
        self.sources = docs.sparkSession.createDataFrame(plan)
        #: Per ``shard`` and ``slot``: ``source_id``, ``epoch``, ``block`` and ``n_words``.
        self.slots = materialize(self._draw_slots(plan))
        source_lookup = broadcast(self.sources.withColumnRenamed("source", "name"))
        docs_with_source = doc_sizes.join(
            source_lookup, col("source").eqNullSafe(col("name"))
        )
        self._layout = materialize(
            _with_shuffled_offsets(docs_with_source, config.seed)
        )
        release(doc_sizes)

    def _plan(self, doc_sizes: DataFrame, weights: Weights) -> pa.Table:
        totals = doc_sizes.groupBy("source").agg(
            count("*").alias("documents"), F.sum("size").alias("source_size")
        )
        plan = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
        if len(plan) > MAX_SOURCES:
            raise ValueError(
                f"More than {MAX_SOURCES} sources; group them before mixing"
            )
        names = plan["source"].to_pylist()
        sizes = plan["source_size"].to_numpy()
        raw_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        source_weights = np.array(raw_weights, float)
        if (
            source_weights.shape != sizes.shape
            or not (np.isfinite(source_weights) & (source_weights >= 0)).all()
        ):
            raise ValueError("Each source needs one finite weight that isn't negative")
        caps = self._recipe.max_epochs * sizes
        total = self._recipe.budget * sizes.sum()
        return (
            plan.append_column("source_id", pa.array(np.arange(len(plan))))
            .append_column("weight", pa.array(source_weights))
            .append_column(
                "target", pa.array(capped_targets(source_weights, caps, total))
            )
        )

    def _draw_slots(self, plan: pa.Table) -> DataFrame:
        config = self._recipe
        sizes = plan["source_size"].to_numpy()
        targets = np.rint(plan["target"].to_numpy()).astype(np.int64)

        def generate_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch["id"].to_pylist():
                    yield pa.record_batch(
                        _build_shard_slots(shard, sizes, targets, config), _SLOT_FIELDS
                    )

        n_shards = math.ceil(
            _compute_slot_quotas(sizes, targets, config.block_words).sum()
            / config.shard_blocks
        )
        schema = ", ".join(f"{name} long" for name in _SLOT_FIELDS)
        return self._texts.sparkSession.range(n_shards).mapInArrow(
            generate_slots, schema
        )

    def _pieces(self) -> Column:
        """Return a document's spans: ``start``/``stop`` in each block, and words ``skipped``."""
        block_size = self._recipe.block_words
        offset = col("offset")

        def build_span(block: Column) -> Column:
            start = greatest(offset - block * block_size, lit(0))
            stop = least(offset + col("size") - block * block_size, lit(block_size))
            skipped = block * block_size + start - offset
            fields = {"block": block, "start": start, "stop": stop, "skipped": skipped}
            return struct(*(value.alias(name) for name, value in fields.items()))

        blocks = expr(
            f"sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size})"
        )
        return when(col("size") > 0, transform(blocks, build_span))

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` per row.

        ``taken`` is the number of words sampled from the document, including repeats.
        """
        overlap = least("stop", coalesce("n_words", lit(0))) - col("start")
        doc_usage = (
            self._layout.select("*", inline(self._pieces()))
            .join(self.slots, ["source_id", "block"], "left")
            .groupBy("source_id", "offset", "doc_id", "size")
            .agg(F.sum(greatest(overlap, lit(0))).alias("taken"))
        )
        empty_docs = (
            self._layout.where("size = 0").drop("key").withColumn("taken", col("size"))
        )
        return (
            doc_usage.unionByName(empty_docs)
            .join(broadcast(self.sources), "source_id")
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def blocks(self) -> DataFrame:
        """Return ``source``, ``epoch``, ``n_words``, ``doc_ids``, ``text`` per ``shard``/``slot``.

        Blocks preserve the whitespace after each word and separate documents with a blank line.
        Each shard is in a single partition, sorted by slot.
        """
        # Join spans to slots before attaching text, so the text is shuffled directly to its shard.
        length = (least("stop", "n_words") - col("start")).alias("length")
        sampled_spans = (
            self._layout.select("*", inline(self._pieces()))
            .join(self.slots, ["source_id", "block"])
            .where("start < n_words")
            .groupBy("key", "doc_id", "offset")
            .agg(
                collect_list(struct(*_SLOT_FIELDS, "start", "skipped", length)).alias(
                    "uses"
                )
            )
        )

        def extract_span_texts(words: Column) -> Column:
            def with_text(span: Column) -> Column:
                span_words = F.slice(words, span["skipped"] + 1, span["length"])
                return span.withField("text", array_join(span_words, ""))

            return transform("uses", with_text)

        # Deduplicate rows before they are shuffled.
        row_number = (
            F.row_number()
            .over(Window.partitionBy("key").orderBy("doc_id"))
            .alias("copy")
        )
        texts = self._texts.select("key", "text", row_number).where("copy = 1")
        words_with_whitespace = matches(col("text"), rf"{WORD}[\x20\x09-\x0D]*")
        return (
            sampled_spans.join(texts, "key")
            .select(
                "doc_id", inline(bind_once(words_with_whitespace, extract_span_texts))
            )
            .repartition("shard")
            .groupBy(*_SLOT_FIELDS)
            .agg(
                sort_array(collect_list(struct("start", "doc_id", "text"))).alias(
                    "pieces"
                )
            )
            .join(broadcast(self.sources), "source_id")
            .withColumn("doc_ids", col("pieces.doc_id"))
            .withColumn("text", array_join("pieces.text", "\n\n"))
            .select("shard", "slot", "source", "epoch", "n_words", "doc_ids", "text")
            .sortWithinPartitions("shard", "slot")
        )
