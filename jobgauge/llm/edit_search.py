"""Approximate search for word sequences in texts, by word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current word, and a random bit derived from that word and step decides whether to
advance. Two walks misaligned by an edit soon realign, so a small edit distance maps to a small
Hamming distance. A few sampled steps of the walk then form a locality-sensitive hash, which is
repeated with new random bits until the recall is high enough (Zhang and Zhang, "EmbedJoin", 2017).

The number of walks required grows quickly with the edit count, so long items are hashed in pieces.
A match within a given edit rate has at least one piece within that rate. Pieces are only used for
candidate generation: verification always uses the whole item.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from jobgauge.llm.arrays import concat_ranges, mix64
from jobgauge.llm.words import (
    IGNORE_CASE_AND_PUNCTUATION,
    Words,
    ngram_hashes,
    split_words,
)

# Each sampled step contributes a whole word, so a few are enough to distinguish unrelated windows.
SAMPLED_STEPS = 3
# Maximum piece length. Longer items are split into pieces of nearly equal length for hashing.
PIECE_WORDS = 120

_WALK_BATCH_SIZE = 2**15
_WALKS_PER_TRIAL = 16
_BIGRAM_BUCKETS = 2**21


def walk_hashes(
    words: np.ndarray, starts: np.ndarray, length: int, walks: range
) -> np.ndarray:
    """Hash windows of ``length`` words, returning one row per start and one column per walk."""
    # A walk advances with probability 1/2, so on average it needs twice the length to finish.
    num_steps = 2 * length - 1
    seeds = mix64(np.array(walks))
    multipliers = mix64(
        seeds + np.arange(num_steps, dtype=np.uint64)[:, None]
    ) | np.uint64(1)
    is_sampled = np.zeros((num_steps, len(walks)), bool)
    for sample in range(SAMPLED_STEPS):
        sampled_steps = mix64(~seeds + np.uint64(sample)) % np.uint64(num_steps)
        is_sampled[sampled_steps, range(len(walks))] = True

    positions = np.repeat(starts[:, None], len(walks), axis=1)
    ends = starts[:, None] + length
    hashes = np.tile(seeds, (len(starts), 1))
    for multiplier, sampled in zip(multipliers, is_sampled):
        current = words.take(positions, mode="clip")
        if sampled.any():
            padded = current[:, sampled] * (positions[:, sampled] < ends)
            hashes[:, sampled] = (hashes[:, sampled] + padded) * multiplier[sampled]
        positions += (current * multiplier).view(np.int64) < 0
    return hashes


def _apply_random_edits(
    items: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``num_edits`` random word edits per row, then truncate or pad to the input length."""
    num_rows, length = items.shape
    filler = rng.integers(2**63, size=(num_rows, 2 * length), dtype=np.uint64)
    # Reserve an insertion slot before each word and append padding after the last one.
    interleaved = np.dstack([filler[:, :length], items]).reshape(num_rows, -1)
    words = np.hstack([interleaved, filler[:, length:]])
    is_edited = rng.permuted(
        np.tile(np.arange(length) < num_edits, (num_rows, 1)), axis=1
    )
    edit_types = rng.choice(["insert", "replace", "delete"], size=items.shape)
    keep_mask = np.ones(words.shape, bool)
    keep_mask[:, 0 : 2 * length : 2] = is_edited & (edit_types != "delete")
    keep_mask[:, 1 : 2 * length : 2] = ~is_edited | (edit_types == "insert")
    return words[keep_mask & (np.cumsum(keep_mask, axis=1) <= length)].reshape(
        items.shape
    )


def walks_for_recall(length: int, max_edits: int, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall`` on matches with ``max_edits`` edits.

    The embedding's worst-case bound is too loose to be useful, so this simulates random edits.
    """
    rng = np.random.default_rng([length, max_edits])
    num_trials = round(4 / (1 - recall))
    items = rng.integers(2**63, size=(num_trials, length), dtype=np.uint64)
    missed = np.hstack([items, _apply_random_edits(items, max_edits, rng)])
    num_walks = 0
    while not num_walks or len(missed) > (1 - recall) * num_trials:
        new_walks = range(num_walks, num_walks + _WALKS_PER_TRIAL)
        hashes = walk_hashes(
            missed.ravel(), np.arange(0, missed.size, length), length, new_walks
        )
        missed = missed[(hashes[::2] != hashes[1::2]).all(axis=1)]
        num_walks = new_walks.stop
    return num_walks


def best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return (edit distance, earliest end offset) of the span of ``text`` closest to ``pattern``.

    Uses Myers' bit-parallel algorithm (1999), which stores a column of the distance matrix as two
    bit vectors: the positive and the negative vertical deltas.
    """
    word_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def _bigram_buckets(words: np.ndarray) -> np.ndarray:
    return ngram_hashes(words, 2).view(np.int64) & (_BIGRAM_BUCKETS - 1)


def _length_bit(length: int) -> np.uint64:
    return np.uint64(1 << length % 64)


def _allowed_edits(lengths: np.ndarray | int, edit_share: float) -> np.ndarray:
    return np.round(edit_share * lengths, 9).astype(np.int64)


def _pieces(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items of the given lengths and return each piece's item index, offset and length."""
    piece_counts = -(-lengths // PIECE_WORDS)
    items = np.repeat(np.arange(len(lengths)), piece_counts)
    ordinals = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    offsets, ends = (
        n * lengths[items] // piece_counts[items] for n in (ordinals, ordinals + 1)
    )
    return items, offsets, ends - offsets


def build_index(texts: pa.ChunkedArray, edit_share: float, recall: float) -> dict:
    """Build an LSH index of the items to find, using only plain values so it can be broadcast."""
    words = split_words(texts, IGNORE_CASE_AND_PUNCTUATION)
    items, offsets, lengths = _pieces(np.diff(words.bounds))
    starts = words.bounds[items] + offsets
    length_masks = np.zeros(_BIGRAM_BUCKETS, np.uint64)
    for start, length in zip(starts.tolist(), lengths.tolist()):
        length_masks[
            _bigram_buckets(words.hashes[start : start + length])
        ] |= _length_bit(length)

    tables = []
    for length in np.unique(lengths).tolist():
        pieces = np.flatnonzero(lengths == length)
        max_edits = int(_allowed_edits(length, edit_share))
        walks = range(walks_for_recall(length, max_edits, recall))
        hashes = walk_hashes(words.hashes, starts[pieces], length, walks).ravel()
        order = np.argsort(hashes)
        tables.append(
            (length, max_edits, walks, hashes[order], pieces[order // len(walks)])
        )
    return {
        "words": words.hashes,
        "bounds": words.bounds,
        "edits": _allowed_edits(np.diff(words.bounds), edit_share),
        "piece_items": items,
        "piece_offsets": offsets,
        "bigram_lengths": length_masks,
        "tables": tables,
    }


def _candidate_starts(
    hits: np.ndarray, length: int, max_edits: int, num_words: int
) -> np.ndarray:
    """Return candidate start offsets, given the positions of bigrams from pieces of this length.

    An edit breaks at most two bigrams, so pruning windows with too few hits loses no matches.
    """
    min_hits = length - 1 - 2 * max_edits
    max_span = length + max_edits - 2
    if min_hits < 1:
        return np.arange(num_words)
    latest = hits[: max(len(hits) - min_hits + 1, 0)]
    earliest = hits[min_hits - 1 :] - max_span
    earliest = np.maximum(earliest, np.append(-1, latest)[:-1] + 1)
    is_valid = earliest <= latest
    return concat_ranges(earliest[is_valid], (latest - earliest + 1)[is_valid])


def _find_collisions(words: np.ndarray, starts: np.ndarray, table: tuple) -> np.ndarray:
    """Return the sorted, distinct (piece, start) rows whose hashes collide in at least one walk."""
    length, _, walks, piece_hashes, pieces = table
    collisions = [np.empty(0, np.int64)]
    batch_size = max(_WALK_BATCH_SIZE // len(walks), 1)
    for offset in range(0, len(starts), batch_size):
        hashes = walk_hashes(
            words, starts[offset : offset + batch_size], length, walks
        ).ravel()
        left = np.searchsorted(piece_hashes, hashes)
        hits = np.flatnonzero(piece_hashes.take(left, mode="clip") == hashes)
        hit_counts = np.searchsorted(piece_hashes, hashes[hits], "right") - left[hits]
        windows = np.repeat(starts[offset + hits // len(walks)], hit_counts)
        collisions.append(
            np.unique(pieces[concat_ranges(left[hits], hit_counts)] << 32 | windows)
        )
    return np.column_stack(np.divmod(np.sort(np.concatenate(collisions)), 2**32))


def _candidate_spans(
    index: dict, collisions: np.ndarray, bounds: np.ndarray
) -> list[list]:
    """Expand collisions to merged whole-item spans (item, text, low, high), clipped to the text."""
    pieces, starts = collisions.T
    items = index["piece_items"][pieces]
    texts = np.searchsorted(bounds, starts, "right") - 1
    item_starts = starts - index["piece_offsets"][pieces]
    margin = 2 * index["edits"][items]
    lows = np.maximum(item_starts - margin, bounds[texts])
    highs = np.minimum(
        item_starts + np.diff(index["bounds"])[items] + margin, bounds[texts + 1]
    )
    merged: list[list] = []
    for span in np.column_stack([items, texts, lows, highs])[
        np.lexsort((lows, items))
    ].tolist():
        if merged and merged[-1][:2] == span[:2] and merged[-1][3] > span[2]:
            merged[-1][3] = max(merged[-1][3], span[3])
        else:
            merged.append(span)
    return merged


def search(index: dict, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield verified matches as (text, item, edit distance, start word, exclusive end word)."""
    length_masks = index["bigram_lengths"][_bigram_buckets(words.hashes)]
    hits = np.flatnonzero(length_masks)
    length_masks = length_masks[hits]
    collisions = [np.empty((0, 2), np.int64)]
    for table in index["tables"]:
        length, max_edits = table[:2]
        table_hits = hits[length_masks & _length_bit(length) != 0]
        starts = _candidate_starts(table_hits, length, max_edits, len(words.hashes))
        collisions.append(_find_collisions(words.hashes, starts, table))
    for item, text, low, high in _candidate_spans(
        index, np.concatenate(collisions), words.bounds
    ):
        (item_start, item_end), max_edits = (
            index["bounds"][item : item + 2],
            index["edits"][item],
        )
        if high - low < item_end - item_start - max_edits:
            continue
        pattern = index["words"][item_start:item_end].tolist()
        span = words.hashes[low:high].tolist()
        distance, end = best_match(pattern, span)
        if distance <= max_edits:
            _, match_length = best_match(pattern[::-1], span[:end][::-1])
            match_end = low + end - int(words.bounds[text])
            yield text, item, distance, match_end - match_length, match_end
