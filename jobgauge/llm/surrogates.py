"""Replacing personal data by keyed surrogates, so that texts stay natural and consistent.

Unlike a mask such as <EMAIL>, a surrogate looks like what it replaces. The same entity gets the
same surrogate everywhere, and different entities never share one, nor get another's real value.
Everything here runs on built-in functions.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    initcap,
    isnotnull,
    isnull,
    lit,
    lower,
    map_contains_key,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from jobgauge.llm.documents import annotate_documents, document_key, bind_once, matches
from jobgauge.llm.entities import Entities, interleave
from jobgauge.llm.people import NAME_WORD, extract_name_mentions
from jobgauge.operators.joins import lookup_join
from jobgauge.operators.unions import union_all
from jobgauge.sources.scratch import (
    materialize,
    materialize_and_count,
    materialized,
    release,
)

# How many candidates an entity tries in each pass. Nearly all keep their first.
_ATTEMPTS_PER_PASS = (1, *[32] * 16, *[512] * 24, *[8192] * 24)


def _with_widened_flag(values: DataFrame, entities: Entities) -> DataFrame:
    """Add ``is_widened``: whether a format can't hold both its real values and their surrogates."""
    kind = col("kind")
    value = col("value")
    choices = col("choices")
    described = materialize(
        values.withColumn("choices", entities.format(kind, value, lit(False))).select(
            *values.columns,
            xxhash64(kind, choices).alias("format"),
            aggregate(choices, lit(1.0), lambda room, own: room * size(own)).alias(
                "room"
            ),
            (1 + entities.fits(kind, value, choices).cast("int")).alias("need"),
        )
    )
    loads = described.groupBy("format").agg(expr("sum(need) > min(room) AS is_widened"))
    flagged = lookup_join(
        described, materialize(loads.where("is_widened")), "format", "left"
    )
    return flagged.select(*values.columns, isnotnull("is_widened").alias("is_widened"))


def _generate_candidates(
    pending: DataFrame, count: int, secret: str, entities: Entities
) -> DataFrame:
    """Each entity's next candidates, which are drawn by a nested, keyed hash of it."""
    inner, outer = (
        hashlib.sha256(f"{side}:{secret}".encode()).hexdigest() for side in "io"
    )
    kind = col("kind")
    value = col("value")
    tried = col("tried")
    seed = sha2(concat(lit(outer), sha2(concat(lit(inner), "entity"), 256)), 256)
    drawn = entities.candidate(kind, value, col("choices"), col("attempt"), col("seed"))
    choices = entities.format(kind, value, col("is_widened"))
    return (
        pending.withColumns({"seed": seed, "choices": choices})
        .withColumn("attempt", explode(sequence(tried, tried + count - 1)))
        .select("entity", "attempt", explode_outer(array(drawn)).alias("surrogate"))
        .dropna()
    )


def _assign_surrogates(values: DataFrame, secret: str, entities: Entities) -> DataFrame:
    """Give each distinct ``entity`` (with ``kind`` and ``value``) a ``surrogate`` of its own.

    An entity claims its first candidate that is neither handed out nor a real value of the corpus.
    If several claim the same one, the least entity gets it and the others go on from there.
    """
    pending = _with_widened_flag(values, entities).withColumn("tried", lit(0))
    real = pending.selectExpr("entity", "value AS surrogate")
    settled = []
    for count in _ATTEMPTS_PER_PASS:
        claims = materialize(
            _generate_candidates(pending, count, secret, entities)
            .join(
                union_all([real, *settled]).select("surrogate"),
                "surrogate",
                "left_anti",
            )
            .groupBy("entity")
            .agg(
                expr("min_by(surrogate, attempt) AS surrogate"),
                F.min("attempt").alias("last"),
            )
        )
        winners = claims.groupBy("surrogate").agg(F.min("entity").alias("entity"))
        settled.append(materialize(winners.select("entity", "surrogate")))
        losers = pending.join(settled[-1], "entity", "left_anti").join(
            claims, "entity", "left"
        )
        tried = coalesce(col("last") + 1, col("tried") + count)
        pending, left = materialize_and_count(
            losers.withColumn("tried", tried)[pending.columns]
        )
        release(claims)
        if not left:
            return union_all(settled)
    raise RuntimeError(
        f"{left} entities found no free surrogate; their format is used up"
    )


@materialized
def _build_replacements(docs: DataFrame, secret: str, entities: Entities) -> DataFrame:
    """Per document with personal data, a map of its ``names`` and the other ``replacements``."""
    text = col("text")
    kind = col("kind")
    mention = col("mention")
    texts = docs.select(document_key().alias("key"), "text")
    found = posexplode(regexp_extract_all(text, entities.pattern(text), 0))
    names = extract_name_mentions(texts, entities.scripts).withColumnRenamed(
        "value", "mention"
    )
    mentions = materialize(
        texts.select("key", found.alias("number", "mention"))
        .withColumn("kind", entities.kind(mention))
        .unionByName(names, allowMissingColumns=True)
        .withColumn("value", entities.value(kind, mention))
        .withColumn("entity", concat_ws(":", "kind", "value"))
    )
    values = mentions.select("entity", "kind", "value").distinct()
    is_name = isnull("number")
    written = col("written")
    in_order = sort_array(collect_set(when(~is_name, struct("number", written))))
    by_word = map_from_entries(collect_set(when(is_name, struct(mention, written))))
    return (
        lookup_join(mentions, _assign_surrogates(values, secret, entities), "entity")
        .withColumn("written", entities.written_like(kind, mention, col("surrogate")))
        .groupBy("key")
        .agg(in_order["written"].alias("replacements"), by_word.alias("names"))
    )


def _replace_names(text: Column, names: Column) -> Column:
    """A text with other ``names``, capitalised or in capitals like the words that they replace."""

    def replaced(word: Column) -> Column:
        def cased(name: Column) -> Column:
            parts = transform(split(name, r"(?<=['’-])"), lambda part: initcap(part))
            return when(word == upper(word), upper(name)).otherwise(
                array_join(parts, "")
            )

        return coalesce(bind_once(names[lower(word)], cased), word)

    renamed = interleave(
        split(text, NAME_WORD), transform(matches(text, NAME_WORD), replaced)
    )
    return when(size(names) > 0, renamed).otherwise(text)


def replace_personal_data(
    docs: DataFrame, secret: str, entities: Entities = Entities()
) -> DataFrame:
    """Put surrogates for all personal data in ``text``, and add ``n_replaced``.

    Given names keep their gender and script, surnames their script and gendered ending, numbers and
    addresses their format. A word of a name is replaced wherever its document has it capitalised or
    in capitals. Where a format has too few values for all its entities, addresses and surnames get
    a longer one, and numbers raise ``RuntimeError``.

    The same corpus and ``secret`` always give the same result. Whoever can read the secret, or the
    job's query plans, can test guesses at the originals.

    A null or empty text, and any without personal data, comes back as it is; a text of any length
    is read whole. No row is dropped, repeated rows get the same result, and an empty table stays
    empty.
    """
    if not secret:
        raise ValueError("Surrogates need a secret")

    def outputs(found: Column) -> dict[str, Column]:
        text = col("text")
        replacements = found["replacements"]
        names = found["names"]
        gaps = split(text, entities.pattern(text))
        rewritten = interleave(
            transform(gaps, lambda gap: _replace_names(gap, names)), replacements
        )
        words = matches(array_join(gaps, " "), NAME_WORD)
        named = F.filter(words, lambda word: map_contains_key(names, lower(word)))
        count = size(replacements) + when(size(names) > 0, size(named)).otherwise(0)
        return {
            "text": when(found.isNull(), text).otherwise(rewritten),
            "n_replaced": when(found.isNull(), 0).otherwise(count).cast("long"),
        }

    return annotate_documents(
        docs, _build_replacements(docs, secret, entities), outputs
    )
