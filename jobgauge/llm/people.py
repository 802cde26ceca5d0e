"""Infer person names from a corpus and extract their mentions from each document.

Given names come from a predefined list or are inferred from context: after a title ("Mrs. Olivia
Wilson"), which also indicates gender, or joined to a person's name by "and" or "or". A name starts
at a given name or title and spans the capitalised words that follow. It ends at a common word: one
that is mostly lowercase in the corpus and never directly follows a title or a titled given name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    isnull,
    lit,
    lower,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from jobgauge.llm.documents import matches
from jobgauge.llm.names import CONJUNCTIONS, FUNCTION_WORDS, PARTICLES, TITLES, Script
from jobgauge.operators.joins import lookup_join
from jobgauge.sources.scratch import materialize


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


_TITLE = rf"(?iu:{_any_of(' '.join(TITLES.values()))})"
# Matches a capitalised or uppercase word that may be part of a name.
NAME_WORD = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?iu:{_any_of(FUNCTION_WORDS)}|{_TITLE})(?![\p{{L}}'’-]))"
    r"(?:\p{Lu}['’])?\p{Lu}\p{L}++(?:-\p{Lu}\p{L}++)*+"
)
# Initials and particles may appear between the words of a name and are left unchanged.
# The quantifier is possessive: Java recurses on each greedy repetition and can overflow the stack.
_NAME_SEPARATOR = rf" (?:\p{{Lu}}\. |{_any_of(PARTICLES)} )*+"
_NAME_SEQUENCE = rf"{NAME_WORD}(?:{_NAME_SEPARATOR}{NAME_WORD})*+"
_TITLED_NAME_SEQUENCE = (
    rf"(?:(?=\p{{Lu}})(?<!\p{{L}}){_TITLE}\.?{_NAME_SEPARATOR})?{_NAME_SEQUENCE}"
)
_CONJUNCTION = rf",? {_any_of(CONJUNCTIONS)} "


def _extract_name_sequences(texts: DataFrame) -> DataFrame:
    """Extract each candidate name's ``words``, ``title`` gender and conjunction group (``series``)."""
    series = array_distinct(
        matches(
            col("text"),
            rf"{_TITLED_NAME_SEQUENCE}(?:{_CONJUNCTION}{_TITLED_NAME_SEQUENCE})*+",
        )
    )
    sequence = col("run")
    title_patterns = {
        gender: rf"^(?iu:{_any_of(titles)})\.? " for gender, titles in TITLES.items()
    }
    title_gender = coalesce(
        *(
            when(sequence.rlike(pattern), gender)
            for gender, pattern in title_patterns.items()
        )
    )
    return (
        texts.select("key", explode(series).alias("series"))
        .withColumn("run", explode(split("series", _CONJUNCTION)))
        .withColumn("series", xxhash64("series"))
        .select(
            "key",
            "series",
            title_gender.alias("title"),
            matches(sequence, NAME_WORD).alias("words"),
        )
    )


def _find_common_words(texts: DataFrame, sequences: DataFrame) -> DataFrame:
    """Find words in multi-word sequences that are mostly lowercase and never a titled name."""
    words = sequences.where("size(words) > 1 OR title IS NOT NULL").selectExpr(
        "title", "posexplode(words) AS (place, spelling)"
    )
    follows_title = expr("bool_or(title IS NOT NULL AND place < 2) AS is_vouched")
    candidates = words.groupBy(lower("spelling").alias("word")).agg(follows_title)
    candidates = materialize(candidates.where("NOT is_vouched").select("word"))
    occurrences = texts.select(
        explode(matches(col("text"), r"(?<!\S)\p{L}++(?![.@]\w)")).alias("use")
    )
    return (
        lookup_join(occurrences.withColumn("word", lower("use")), candidates, "word")
        .groupBy("word")
        .agg(expr("2 * count_if(use = word) > count(*) AS is_ordinary"))
        .where("is_ordinary")
    )


def _lookup_gender(word: Column, scripts: Sequence[Script]) -> Column:
    name_lists = (
        (gender, getattr(s, gender).known)
        for s in scripts
        for gender in ("female", "male")
    )
    return coalesce(
        *(
            when(word.isin(names.lower().split()), gender)
            for gender, names in name_lists
        )
    )


def _infer_given_names(
    sequences: DataFrame, common_words: DataFrame, scripts: Sequence[Script]
) -> DataFrame:
    """Return the corpus's given names (``word``) with their ``gender``: female, male or unknown."""
    words = sequences.select(explode("words").alias("word")).select(
        lower("word").alias("word")
    )
    known_names = (
        words.withColumn("listed", _lookup_gender(col("word"), scripts))
        .dropna()
        .distinct()
    )
    first_words = sequences.where("size(words) > 1").selectExpr(
        "series", "title", "lower(words[0]) AS word"
    )
    first_words = materialize(
        first_words.distinct().join(common_words, "word", "left_anti")
    )
    titled_names = first_words.where("title IS NOT NULL")
    seed_names = materialize(
        known_names.unionByName(titled_names, allowMissingColumns=True)
    )
    person_series = (
        lookup_join(first_words, seed_names.select("word").distinct(), "word")
        .select("series")
        .distinct()
    )
    vote_margin = "count_if(title = 'female') - count_if(title = 'male')"
    majority_gender = f"CASE sign({vote_margin}) WHEN 1 THEN 'female' WHEN -1 THEN 'male' ELSE 'unknown' END"
    return (
        seed_names.unionByName(
            first_words.join(person_series, "series").drop("title"),
            allowMissingColumns=True,
        )
        .groupBy("word")
        .agg(expr(f"coalesce(max(listed), {majority_gender}) AS gender"))
    )


def extract_name_mentions(texts: DataFrame, scripts: Sequence[Script]) -> DataFrame:
    """Extract the distinct lowercased name words (``value``) of each (``key``, ``text``) document.

    ``kind`` is ``surname`` or the gender of a given name, and is consistent across documents.
    """
    sequences = materialize(_extract_name_sequences(texts))
    common_words = materialize(_find_common_words(texts, sequences))
    lexicon = materialize(
        _infer_given_names(sequences, common_words, scripts).join(
            common_words, "word", "full"
        )
    )
    words = sequences.selectExpr(
        "key",
        "title",
        "xxhash64(words, title) AS run",
        "size(words) AS size",
        "posexplode(words)",
    )
    tagged_words = lookup_join(
        words.withColumn("word", lower("col")), lexicon, "word", "left"
    )
    word_struct = struct(
        "pos",
        expr("gender IS NOT NULL OR (title IS NOT NULL AND pos = 0) AS opens"),
        isnull("is_ordinary").alias("continues"),
        col("word").alias("value"),
        coalesce("gender", lit("surname")).alias("kind"),
    )

    def append_name_word(acc: Column, word: Column) -> Column:
        is_adjacent = try_element_at(acc, lit(-1))["pos"] == word["pos"] - 1
        is_name_word = word["opens"] | (is_adjacent & word["continues"])
        return when(is_name_word, array_append(acc, word)).otherwise(acc)

    return (
        tagged_words.where("size > 1 OR title IS NOT NULL OR gender IS NOT NULL")
        .groupBy("key", "run")
        .agg(sort_array(collect_set(word_struct)).alias("words"))
        .select(
            "key", inline(aggregate("words", F.slice("words", 1, 0), append_name_word))
        )
        .select("key", "value", "kind")
    )
