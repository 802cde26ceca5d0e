"""Rule-based quality filtering with limits that adapt to each language and source.

What is an unusual share of symbols, or an unusual word length, depends on where a text comes from.
So each limit is a Tukey fence around the quartiles of the document's peers. The quartiles come from
sketches that every task fills for its own rows and that are merged bucket by bucket, so a source
may be of any size. Unlike a cut at a fixed percentile, a fence rejects nothing in a clean source.
Everything here runs on built-in functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    expr,
    flatten,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    rint,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from jobgauge.llm.documents import (
    WORD,
    document_key,
    bind_once,
    matches,
    text_or_empty,
    exclude_documents,
)
from jobgauge.llm.quantile_sketches import (
    group_sketches,
    quantile,
    roll_up,
    build_sketches,
    value_count,
)
from jobgauge.operators.joins import lookup_join
from jobgauge.sources.scratch import materialize, materialized

# Whatever its peers are like, a document needs this many words, at most this share in repeats.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOL = "[#*$%&|<>]"
_PEER_GROUP_COLUMNS = ("lang", "source")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A SQL ratio of a document's counts that must not be far above, or below, that of its peers.

    If the ratio counts occurrences, ``step`` is SQL for what one of them adds to it. Quartiles say
    nothing about what most peers lack, and peers without any symbol mustn't rule out the first one.
    Where occurrences vary in size, ``by_chance`` is SQL for the peers whose ratio is still chance.
    ``noise`` is SQL for how much chance alone moves the ratio, however alike the peers are.
    """

    name: str
    ratio: str
    step: str | None = None
    two_sided: bool = False
    by_chance: str | None = None
    noise: str | None = None


RULES = (
    # The noise is the standard error of a mean of words that differ by a letter.
    Rule(
        "word_length", "word_chars / n_words", two_sided=True, noise="1 / sqrt(n_words)"
    ),
    Rule("symbols", "n_symbols / n_words", step="1 / n_words"),
    Rule("duplicate_lines", "n_dup_lines / n_lines", step="1 / (n_lines + 1)"),
    # The smallest repeat is three words, twice, but a single one may be a whole line.
    Rule(
        "repeated_words",
        "n_repeat_words / n_words",
        step="6 / n_words",
        by_chance=f"100 * n_repeat_words <= {MAX_REPEAT_PERCENT} * n_words",
    ),
)


@dataclass(frozen=True)
class IqrFences:
    """Limits lie ``width`` interquartile ranges outside the quartiles.

    Where quartiles tie or nearly so, the median peer's noise takes the place of their range.
    For a rule with a step, up to ``width`` occurrences count as chance. Its limit is at least the
    ``tail`` quantile of the peers that have no more than that, and at least the median peer's step.
    A document breaks it by having more than ``width`` occurrences too many.

    A language and source with fewer than ``min_peers`` distinct texts blends its limits with those
    of its language, by the share of texts that it lacks, and a language likewise with those of the
    corpus. Quantiles are off by a share of about 1 / ``accuracy`` at most.
    """

    rules: Sequence[Rule] = RULES
    width: float = 3.0
    min_peers: int = 50
    accuracy: int = 10_000
    tail: float = 0.99


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    """How many words lie in a trigram that occurs twice or more, given the trigrams' hashes."""

    def covered(by_hash: Column) -> Column:
        def repeats(place: Column) -> Column:
            return by_hash[place]["gram"] == by_hash[place - 1]["gram"]

        def words(place: Column) -> Column:
            starts = by_hash[place - 1]["start"], by_hash[place]["start"]
            return array(*(start + offset for start in starts for offset in range(3)))

        places = F.filter(sequence(lit(1), size(by_hash) - 1), repeats)
        return size(array_distinct(flatten(transform(places, words))))

    numbered = transform(
        trigrams, lambda gram, i: struct(gram.alias("gram"), i.alias("start"))
    )
    has_repeats = size(array_distinct(trigrams)) < size(trigrams)
    return when(has_repeats, bind_once(sort_array(numbered), covered)).otherwise(0)


def _word_counts(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - 3)
    trigrams = transform(
        starts, lambda i: xxhash64(words[i], words[i + 1], words[i + 2])
    )
    in_repeats = when(
        size(words) > 3, bind_once(trigrams, _count_repeated_trigram_words)
    ).otherwise(0)
    return struct(
        size(words).cast("long").alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        in_repeats.cast("long").alias("n_repeat_words"),
    )


def _line_counts(lines: Column) -> Column:
    repeats = size(lines) - size(array_distinct(lines))
    return struct(
        size(lines).alias("n_lines"), repeats.cast("long").alias("n_dup_lines")
    )


def _peer_group_key(*columns: str) -> Column:
    """One text for the values of some columns, in which null is a value like any other."""
    return to_json(struct(*columns))


def text_statistics(docs: DataFrame) -> DataFrame:
    """For each row its key, id, language, source and text hash, and the counts that rules read."""
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return docs.select(
        document_key(*_PEER_GROUP_COLUMNS).alias("key"),
        "doc_id",
        *_PEER_GROUP_COLUMNS,
        xxhash64(text).alias("digest"),
        regexp_count(text, lit(_SYMBOL)).cast("long").alias("n_symbols"),
        bind_once(matches(text, WORD), _word_counts).alias("words"),
        bind_once(lines, _line_counts).alias("lines"),
    ).select(
        "key",
        "doc_id",
        *_PEER_GROUP_COLUMNS,
        "digest",
        "n_symbols",
        "words.*",
        "lines.*",
    )


def _measures(rule: Rule, width: float) -> dict[str, Column]:
    """What is sketched for a rule, by name. A null stays out of its sketch."""
    ratio = expr(rule.ratio)
    measures = {rule.name: ratio}
    if rule.noise:
        measures[f"{rule.name} noise"] = expr(rule.noise)
    if rule.step:
        step = when(col("n_words") >= MIN_WORDS, expr(rule.step))
        has_few = rint(ratio / step) <= width
        by_chance = (
            step.isNotNull() & expr(rule.by_chance) if rule.by_chance else has_few
        )
        measures |= {
            f"{rule.name} step": step,
            f"{rule.name} chance": when(by_chance, ratio),
        }
    return measures


def adaptive_limits(
    statistics: DataFrame, fences: IqrFences = IqrFences()
) -> DataFrame:
    """Per ``lang`` and ``source`` that has words, the ``limits`` (``low``, ``high``) of each rule.

    Copies of a text count once, so that a flood of one page can't move the limits.
    """

    def fence(rule: Rule) -> Column:
        lower = quantile(rule.name, 0.25)
        upper = quantile(rule.name, 0.75)
        spread = upper - lower
        if rule.noise:
            spread = greatest(spread, quantile(f"{rule.name} noise", 0.5))
        margin = fences.width * spread
        low = lower - margin if rule.two_sided else lit(None).cast("double")
        high = upper + margin
        if rule.step:
            tail = quantile(f"{rule.name} chance", fences.tail)
            high = greatest(high, tail, quantile(f"{rule.name} step", 0.5))
        return struct(low.alias("low"), high.alias("high")).alias(rule.name)

    def blended(wider: Column) -> Column:
        def limit(rule: Rule, end: str) -> Column:
            own = col("limits")[rule.name][end]
            return (own + (1 - col("trust")) * (wider[rule.name][end] - own)).alias(end)

        pairs = {
            rule.name: (limit(rule, "low"), limit(rule, "high"))
            for rule in fences.rules
        }
        return struct(*(struct(*ends).alias(name) for name, ends in pairs.items()))

    texts = statistics.where("n_words > 0").drop("key", "doc_id").distinct()
    measures = {"texts": lit(1)}
    for rule in fences.rules:
        measures |= _measures(rule, fences.width)
    sketches = roll_up(
        build_sketches(texts, _PEER_GROUP_COLUMNS, measures, fences.accuracy),
        _PEER_GROUP_COLUMNS,
    )
    sketched = materialize(
        group_sketches(sketches, [*_PEER_GROUP_COLUMNS, "merged"]).agg(
            least(value_count("texts") / fences.min_peers, lit(1.0)).alias("trust"),
            struct(*map(fence, fences.rules)).alias("limits"),
        )
    ).withColumn("language", _peer_group_key("lang"))
    of_corpus = sketched.where("merged = 2").select("limits").scalar()
    languages = sketched.where("merged = 1").withColumn("wider", of_corpus)
    of_language = languages.select("language", blended(col("wider")).alias("wider"))
    own = lookup_join(sketched.where("merged = 0"), of_language, "language")
    return own.select(*_PEER_GROUP_COLUMNS, blended(col("wider")).alias("limits"))


@materialized
def _apply_rules(docs: DataFrame, fences: IqrFences) -> DataFrame:
    statistics = materialize(text_statistics(docs))
    peers = _peer_group_key(*_PEER_GROUP_COLUMNS).alias("peers")
    limits = materialize(adaptive_limits(statistics, fences).select(peers, "limits"))

    def name_if_broken(rule: Rule) -> Column:
        has_words = col("n_words") > 0
        limit = col("limits")[rule.name]
        ratio, step = (
            when(has_words, expr(sql)) for sql in (rule.ratio, rule.step or "0")
        )
        is_above = ratio > limit["high"] + fences.width * step
        return when((ratio < limit["low"]) | is_above, rule.name)

    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        lookup_join(statistics.select("*", peers), limits, "peers", "left")
        .withColumn("base_failed", expr(base_failed))
        .withColumn(
            "broken_rules", array_compact(array(*map(name_if_broken, fences.rules)))
        )
        .withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))
        .select("key", "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "broken_rules")
    )


def evaluate_quality(docs: DataFrame, fences: IqrFences = IqrFences()) -> DataFrame:
    """For each row: ``doc_id``, five counts, ``base_failed``, ``kept`` and its ``broken_rules``.

    The counts, over the whole text, are words, their characters, markup symbols, lines that repeat
    an earlier one, and words inside a repeated three-word run. A document is kept unless it is too
    short or mostly repeats (``base_failed``), or lies beyond a fence; one exactly on it stays.

    A null or empty text counts zero of everything and fails the base rule. A null language or
    source is a group like any other. Repeated rows each get a row, and an empty table gives none.
    """
    return _apply_rules(docs, fences).drop("key")


def filter_by_quality(docs: DataFrame, fences: IqrFences = IqrFences()) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``quality_verdicts`` keeps."""
    rejected = _apply_rules(docs, fences).where("NOT kept").select("key").distinct()
    return exclude_documents(docs, rejected, *_PEER_GROUP_COLUMNS)
