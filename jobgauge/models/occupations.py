"""Group free-text job titles into occupations.

Titles often include qualifiers such as seniority, location, hours and codes, but each occupation
is sometimes advertised without them. The occupation vocabulary is learned from these unqualified
titles, and every other title is assigned to the longest occupation that it contains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)

from jobgauge.analysis.market import Market
from jobgauge.analysis.measures import POSTINGS, summarize
from jobgauge.analysis.scores import SHORTAGE
from jobgauge.functions.text import WORD
from jobgauge.operators.joins import lookup_join
from jobgauge.operators.numbering import with_unique_ids
from jobgauge.schema import CATEGORY_NAME, POSTING_ID
from jobgauge.sources.scratch import materialize, materialized

ROLE_FAMILY = "role_family"

# Title prefixes that indicate seniority.
SENIORITY_WORDS = (
    "chief",
    "jr",
    "junior",
    "lead",
    "principal",
    "senior",
    "sr",
    "trainee",
)
# Brackets, commas, standalone dashes, symbols and a change of Unicode script delimit a qualifier.
_QUALIFIER_DELIMITER = (
    r"(?![a-z])(?:[^\p{L}\p{M}\p{N}\s#&'.-]"
    r"|\s-+\s"
    r"|\s(?![a-z])(?<=\p{IsLatin}\s)(?=[\p{L}&&\P{IsLatin}]))"
)


def _normalize_title(title: str) -> Column:
    """Normalize a title into lowercase ``|``-delimited segments without seniority prefixes."""
    delimited = regexp_replace(lower(title), _QUALIFIER_DELIMITER, "|")
    words = array_join(regexp_extract_all(delimited, lit(rf"{WORD}|\|"), 0), " ")
    seniority_pattern = rf"(?:(?:{'|'.join(SENIORITY_WORDS)}) (?!\|))*+"
    return btrim(
        regexp_replace(words, rf"(?:^| \|)[ |]*{seniority_pattern}", "|"), lit("|")
    )


def _match_occupations(titles: DataFrame, occupations: DataFrame) -> DataFrame:
    """Match each title to an ``occupation``: earliest segment, then longest, then most frequent.

    Each word is joined to the lengths of the occupations that start with it, so only n-grams of
    those lengths are generated as candidates.
    """
    lengths_by_first_word = occupations.groupBy(
        substring_index("phrase", " ", 1).alias("word")
    ).agg(expr("collect_set(regexp_count(phrase, ' ') + 1) AS lengths"))
    words = (
        titles.selectExpr(
            "wording_id", "posexplode(split(wording, '[|]')) AS (place, part)"
        )
        .selectExpr("wording_id", "place", "split(part, ' ') AS words")
        .selectExpr("*", "posexplode(words) AS (start, word)")
    )
    candidates = (
        lookup_join(words, materialize(lengths_by_first_word), "word")
        .selectExpr("*", "explode(lengths) AS length")
        .selectExpr("*", "array_join(slice(words, start + 1, length), ' ') AS phrase")
        .where("start + length <= size(words)")
    )
    sort_key = "struct(place, -length, -plain_uses, phrase)"
    return (
        lookup_join(candidates, occupations, "phrase")
        .groupBy("wording_id")
        .agg(expr(f"min({sort_key}).phrase AS occupation"))
    )


@materialized
def assign_occupations(postings: DataFrame, min_title_count: int = 3) -> DataFrame:
    """Add ``role_family`` to the postings, dropping those whose title contains no words.

    An occupation is a phrase of any length that is the full normalized title of at least
    ``min_title_count`` rows. The first title segment with a match determines the family. A title
    with no match falls back to its first segment as the family name.
    """
    normalized = materialize(postings.withColumn("wording", _normalize_title("title")))
    titles = with_unique_ids(
        normalized.where("wording <> ''").groupBy("wording").count(), "wording_id"
    )
    occupations = titles.where(col("count") >= min_title_count).selectExpr(
        "wording AS phrase", "count AS plain_uses"
    )
    families = titles.join(
        _match_occupations(titles, occupations), "wording_id", "left"
    ).selectExpr(
        "wording",
        f"coalesce(occupation, substring_index(wording, '|', 1)) AS {ROLE_FAMILY}",
    )
    return lookup_join(normalized, materialize(families), "wording").drop("wording")


@materialized
def title_role_families(market: Market, min_postings: int = 20) -> DataFrame:
    """Summarize demand, pay and interest per occupation, with its most frequent category.

    Occupations with at least ``min_postings`` postings and no missing inputs are also ranked by
    the talent shortage signal; for the others it is null.
    """
    measure_columns = [
        "number_of_vacancies",
        "total_applications",
        "total_views",
        "average_salary",
    ]
    postings = assign_occupations(
        market.postings.select(POSTING_ID, "title", *measure_columns)
    )
    families = materialize(summarize(postings, [ROLE_FAMILY], SHORTAGE.measures))
    signals = SHORTAGE.apply_distributed(families, min_postings).select(
        ROLE_FAMILY, "demand_score", "weak_interest_score", SHORTAGE.headline
    )
    main_category = expr(
        f"min(struct(-postings, {CATEGORY_NAME})).{CATEGORY_NAME} AS main_category"
    )
    pairs = market.links.attach(postings)
    categories = (
        summarize(pairs, [ROLE_FAMILY, CATEGORY_NAME], {"postings": POSTINGS})
        .groupBy(ROLE_FAMILY)
        .agg(main_category)
    )
    return categories.join(families, ROLE_FAMILY, "right").join(
        signals, ROLE_FAMILY, "left"
    )
