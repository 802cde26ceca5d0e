"""Count the BPE tokens in every prefix of a word using dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is. The encoding of a
prefix is therefore that of a shorter prefix plus one token: the unique token that ends there and is
compatible with the shorter prefix's last token (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Each prefix needs only its last token and count, and costs a few lookups.
"""

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache, reduce
from itertools import combinations, groupby
from os.path import commonprefix
from typing import NamedTuple

from tokenizers import Tokenizer, normalizers

# Pre-tokenization rules that split lowercased text into pieces, which are encoded separately.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_PIECE_PATTERN = "|".join(
    [*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)
_CACHE_SIZE = 2**18

# DP table row: (token count if the text ends here, token count if the piece continues, last token
# if it continues, last byte, previous row). Each piece starts with a sentinel row with no token.
Row = tuple
# State of the current piece: (DP row, character class, partially matched contraction,
# offset to add to the token counts in the rows).
State = tuple[Row, str, tuple[str, int] | None, int]

# Exclusive upper bound on the accents of one combining class that can compose with a base letter.
_MAX_COMPOSING_ACCENTS = 4


class _AccentStack(NamedTuple):
    """A letter's accents of one combining class past the first few, as a (last, rest) linked list.

    Normalisation leaves them unchanged but may reorder later accents before them, so ``counted``
    caches, for each preceding context, the accents already processed and the resulting state.
    """

    accents: tuple
    counted: dict[tuple, tuple[tuple, State]]


class _GraphemeCluster(NamedTuple):
    """The ``state`` after a letter and its accents, plus the data needed to append another accent."""

    state: State
    before: State
    text: str
    piles: dict[int, _AccentStack]


def _new_piece_row(n_tokens: int) -> Row:
    return n_tokens, n_tokens, "", "", None


def _state_after_tokens(n_tokens: int) -> State:
    return _new_piece_row(0), "single", None, n_tokens


def check_supported(definition: str) -> None:
    """Raise ``ValueError`` unless the tokenizer is byte-level BPE with an end-of-word suffix."""
    config = json.loads(definition)
    pre_tokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    patterns = [step.get("pattern") or step["type"] for step in pre_tokenizers]
    end_of_word_suffix = config["model"].get("end_of_word_suffix")
    if patterns != [{"Regex": _PIECE_PATTERN}, "ByteLevel"] or not end_of_word_suffix:
        raise ValueError(
            "Only byte-level BPE with word-end marks and no white space is supported"
        )


class PrefixCounter:
    """Count prefix tokens for one tokenizer definition.

    The ``tokenizers`` library is used only to normalise and pre-tokenize characters.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        model = config["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(merge): rank for rank, merge in enumerate(merges)}
        self._vocabulary = frozenset(model["vocab"])
        self._word_end = model["end_of_word_suffix"]
        self._special_tokens = tuple(
            token["content"] for token in config["added_tokens"]
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._normalize = lru_cache(_CACHE_SIZE)(tokenizer.normalizer.normalize_str)
        self._fits = lru_cache(_CACHE_SIZE)(self._stay_apart)
        self._traits = lru_cache(_CACHE_SIZE)(self._class_and_bytes)
        self._accents = lru_cache(_CACHE_SIZE)(_accents)

    @cached_property
    def _token_parts(self) -> set[str]:
        """All substrings of non-ASCII tokens, which may contain part of an accent."""
        tokens = (token for token in self._vocabulary if not token.isascii())
        return {
            token[a:b]
            for token in tokens
            for a, b in combinations(range(len(token) + 1), 2)
        }

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE encodes the concatenation of two tokens as the same two tokens."""
        text = right.removesuffix(self._word_end)
        parts = [*left, *text[:-1], right[len(text) - 1 :]]
        ranks = self._ranks
        no_merge_rank = len(self._ranks)
        while len(parts) > 1:
            pair_ranks = [
                ranks.get(pair, no_merge_rank) for pair in zip(parts, parts[1:])
            ]
            if (min_rank := min(pair_ranks)) == no_merge_rank:
                break
            idx = pair_ranks.index(min_rank)
            parts[idx] += parts.pop(idx + 1)
        return parts == ([left, right] if left else [right])

    def _last_token(self, row: Row, token: str) -> tuple[int, str]:
        """Extend ``token`` backwards until it can follow a prefix. Return (token count, token)."""
        vocabulary = self._vocabulary
        is_compatible = self._fits
        while not (token in vocabulary and is_compatible(row[2], token)):
            token, row = row[3] + token, row[4]
        return row[1] + 1, token

    def _add_byte(self, row: Row, byte: str) -> Row:
        terminal_count, _ = self._last_token(row, byte + self._word_end)
        continuation_count, last_token = self._last_token(row, byte)
        return terminal_count, continuation_count, last_token, byte, row

    def _class_and_bytes(self, character: str) -> tuple[str, str]:
        pieces = self._split(character * 2)
        if len(pieces) != 1:
            return "single", pieces[0][0] if pieces else ""
        is_letter = len(self._split("a" + character)) == 1
        return "letter" if is_letter else "sign", self._split(character)[0][0]

    def _add_character(self, state: State, character: str) -> State:
        row, prev_class, contraction, token_offset = state
        char_class, char_bytes = self._traits(character)
        if contraction:
            candidate = contraction[0] + character
            start_count = contraction[1]
            if candidate in _CONTRACTIONS:
                return (
                    reduce(self._add_byte, candidate, _new_piece_row(start_count)),
                    "single",
                    None,
                    token_offset,
                )
            contraction = (candidate, start_count) if len(candidate) < 3 else None
        if char_class != prev_class or char_class == "single":
            row = _new_piece_row(row[0])
            if character == "'":
                contraction = character, row[0]
        for byte in char_bytes:
            row = self._add_byte(row, byte)
        return row, char_class, contraction, token_offset

    def _add_text(self, state: State, text: Iterable[str]) -> State:
        return reduce(self._add_character, text, state)

    def _order_of(self, character: str) -> int:
        return next(
            (combining_class for combining_class, _ in self._accents(character)), 0
        )

    def _context(self, row: Row) -> tuple:
        """Build a cache key from the piece's trailing rows that a later token could span."""
        context, suffix, count = [row[2]], row[3], row[1]
        while row[4] and suffix in self._token_parts:
            row = row[4]
            context.append((suffix, row[2], row[1] - count))
            suffix = row[3] + suffix
        return tuple(context)

    def _add_pile(
        self, state: State, stack: _AccentStack
    ) -> tuple[State, _AccentStack]:
        context = self._context(state[0])
        count = state[0][1]
        processed, relative_state = stack.counted.get(
            context, ((), (*state[:3], -count))
        )
        pending, accents = [], stack.accents
        while accents is not processed:
            accent, accents = accents
            pending.append(accent)
        relative_state = self._add_text(relative_state, reversed(pending))
        cache = stack.counted | {context: (stack.accents, relative_state)}
        return (
            *relative_state[:3],
            relative_state[3] + state[3] + count,
        ), _AccentStack(stack.accents, cache)

    def _add_accent(
        self, cluster: _GraphemeCluster, combining_class: int, accent: str
    ) -> _GraphemeCluster:
        state, text, stacks = cluster.before, cluster.text, dict(cluster.piles)
        if (
            combining_class in stacks
            or list(map(self._order_of, text)).count(combining_class)
            >= _MAX_COMPOSING_ACCENTS
        ):
            accents, cache = stacks.get(combining_class, ((), {}))
            stacks[combining_class] = _AccentStack((accent, accents), cache)
        else:
            text += accent
        runs = [
            (run_class, list(run))
            for run_class, run in groupby(self._normalize(text), self._order_of)
        ]
        last_idx_by_class = {run_class: idx for idx, (run_class, _) in enumerate(runs)}
        for idx, (run_class, run) in enumerate(runs):
            state = self._add_text(state, run)
            if run_class in stacks and idx == last_idx_by_class[run_class]:
                state, stacks[run_class] = self._add_pile(state, stacks[run_class])
        return _GraphemeCluster(state, cluster.before, text, stacks)

    def _add(self, cluster: _GraphemeCluster, character: str) -> _GraphemeCluster:
        """Append a character, which may change how the preceding characters are normalised."""
        start_state, text = cluster.state, character
        if character >= "\u0300" and _may_combine(character):
            if accents := self._accents(character):
                return reduce(
                    lambda acc, accent: self._add_accent(acc, *accent), accents, cluster
                )
            normalized_separately = self._normalize(cluster.text) + self._normalize(
                character
            )
            if self._normalize(cluster.text + character) != normalized_separately:
                start_state = cluster.before
                text = cluster.text + character
        return _GraphemeCluster(
            self._add_text(start_state, self._normalize(text)), start_state, text, {}
        )

    def count(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each word with the token counts of its prefixes of length 0, 1, 2, ...

        Words are processed in sorted order, so the rows of a common prefix are computed only once.
        """
        clusters = [
            _GraphemeCluster(_state_after_tokens(0), _state_after_tokens(0), "", {})
        ]
        counts = [0]
        prev_word = ""
        for word in sorted(words):
            prefix_len = len(commonprefix((prev_word, word)))
            prev_word = word
            del clusters[prefix_len + 1 :], counts[prefix_len + 1 :]
            special_tokens = [token for token in self._special_tokens if token in word]
            for character in word[prefix_len:]:
                cluster = self._add(clusters[-1], character)
                for token in special_tokens:
                    if word.endswith(token, 0, len(counts)):
                        state = _state_after_tokens(counts[-len(token)] + 1)
                        cluster = _GraphemeCluster(state, state, "", {})
                clusters.append(cluster)
                counts.append(cluster.state[3] + cluster.state[0][0])
            yield word, counts.copy()


def _may_combine(character: str) -> bool:
    """Check for a mark or Hangul vowel or final, which can compose with the preceding character."""
    return (
        unicodedata.category(character)[0] == "M" or "\u1160" <= character <= "\u11ff"
    )


def _accents(character: str) -> list[tuple[int, str]]:
    """Decompose a character into (combining class, mark) pairs if all its marks are reorderable.

    Checks with the ``tokenizers`` normaliser, which doesn't know marks from recent Unicode versions.
    """
    decompose = normalizers.NFD().normalize_str
    marks = decompose(character)
    # U+0345 and U+0334 have the highest and lowest combining classes, so they swap across any accent.
    if decompose(f"\u0345{marks}\u0334")[-1] != "\u0345":
        return []
    return [(unicodedata.combining(mark), mark) for mark in marks]
