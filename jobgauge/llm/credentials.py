"""Finding leaked credentials, including those that give themselves away only in parts.

A credential has up to three parts: an identifier, a secret and the endpoint where they work. Some
patterns are strong enough to report alone. A user name, a random-looking token or a URL is harmless
by itself, and is reported only where a complementary part stands close by in the same paragraph or
configuration section. Everything here runs on built-in functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from jobgauge.llm.documents import annotate_documents, document_key, bind_once, matches
from jobgauge.sources.scratch import materialize, materialized

# Parts belong together if at most this many characters lie between them.
MAX_PAIR_DISTANCE = 200


@dataclass(frozen=True)
class Detector:
    """A pattern for one kind of part, whose ``role`` is identifier, secret or endpoint.

    The part is ``group`` of a match, which must end where the match does, if it has ``min_length``.
    A text without any of the ``clues`` can't match, and is spared the search.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    group: int = 0
    min_length: int = 1
    clues: Sequence[str] = ("",)


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_TOKEN = "[A-Za-z0-9+/_-]"
_HOST = r"[\w.-]++(?::\d++)?+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        group=2,
        min_length=6,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]{16,}", strong=True, clues=["AKIA"]),
    Detector("hex", "secret", "[0-9a-f]{24,}", strong=True),
    Detector(
        "account",
        "identifier",
        r"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:user|client|app|account|key|tenant)[_-]?s?id)"
        rf"{_ASSIGNMENT}([\w.@+-]+)",
        group=1,
        min_length=3,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "passphrase",
        "secret",
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|key|auth){_ASSIGNMENT}([^\s"',;]+)""",
        group=1,
        min_length=4,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "random",
        "secret",
        rf"(?<!{_TOKEN})(?={_TOKEN}{{24}})(?={_TOKEN}*?\d)(?={_TOKEN}*?[a-z])(?={_TOKEN}*?[A-Z])"
        rf"{_TOKEN}++=*+",
    ),
    Detector(
        "url_password",
        "secret",
        r"://[^\s/:@]++:([^\s/@]++)(?=@)",
        group=1,
        clues=["://"],
    ),
    Detector(
        "url_host", "endpoint", rf"://(?:[^\s/@]*+@)?({_HOST})", group=1, clues=["://"]
    ),
    Detector(
        "host",
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT}({_HOST})(?!:/)",
        group=1,
        min_length=3,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "address",
        "endpoint",
        rf"(?=\d)(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}\b(?::\d++)?",
    ),
)
# A blank line or a section heading such as [production] starts a new scope.
_SCOPE_BREAK = Detector(
    "break", "break", r"\n[\x20\t\r]*+(?:\n\s*+|\[[^\]\n]{1,100}\])"
)


def _matches_with_gaps(detector: Detector) -> Column:
    """Per match, the lengths of the ``gap`` before it, of the ``whole``, and of its ``part``."""
    text = col("text")

    def describe(found: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(found))
        parts = (
            matches(text, detector.pattern, detector.group) if detector.group else found
        )
        lengths = (
            transform(texts, lambda own: length(own)).alias(name)
            for name, texts in {"gap": gaps, "whole": found, "part": parts}.items()
        )
        return when(size(found) > 0, arrays_zip(*lengths))

    traits = ("kind", "role", "strong", "min_length")
    has_clue = exists(lit(list(detector.clues)), lambda clue: text.contains(clue))
    return struct(
        *(lit(getattr(detector, trait)).alias(trait) for trait in traits),
        when(has_clue, bind_once(matches(text, detector.pattern), describe)).alias(
            "found"
        ),
    )


def _parts(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Every candidate with its position and scope. Only lengths are shuffled, never a secret."""
    # Without a secret or a strong part nothing can be reported, so the rest isn't looked for.
    decisive = [
        detector
        for detector in detectors
        if detector.strong or detector.role == "secret"
    ]
    others = [
        detector for detector in (*detectors, _SCOPE_BREAK) if detector not in decisive
    ]

    def with_the_others(scans: Column) -> Column:
        found_any = exists(scans, lambda scan: scan["found"].isNotNull())
        return when(found_any, concat(scans, array(*map(_matches_with_gaps, others))))

    in_kind = Window.partitionBy("key", "kind").orderBy("number")
    in_text = Window.partitionBy("key").orderBy("start")
    return (
        docs.select(document_key().alias("key"), "text")
        .select(
            "key",
            inline(
                bind_once(array(*map(_matches_with_gaps, decisive)), with_the_others)
            ),
        )
        .select("*", posexplode("found").alias("number", "match"))
        .select("key", "kind", "role", "strong", "min_length", "number", "match.*")
        .distinct()
        .repartition("key")
        .withColumn("end", F.sum(col("gap") + col("whole")).over(in_kind))
        .withColumn("start", col("end") - col("part"))
        .withColumn("match_start", col("end") - col("whole"))
        .withColumn("scope", count_if(col("role") == "break").over(in_text))
        .where("role <> 'break' AND part >= min_length")
        .select("key", "scope", "kind", "role", "strong", "match_start", "start", "end")
    )


def _nearest_complements(parts: DataFrame, reach: int) -> DataFrame:
    """An interval join: for each part, the start of the nearest complementary one within reach.

    Parts are dealt into stretches of the text and meet only within one, so the pairs stay in
    proportion to the parts even in a file full of them.
    """

    def in_stretches(side: str, margin: int) -> DataFrame:
        first = floor((col("start") - margin) / (reach + 1))
        last = floor((col("end") + margin) / (reach + 1))
        stretch = explode(sequence(first, last)).alias("stretch")
        part = struct("kind", "role", "start", "end").alias(side)
        return parts.select("key", "scope", stretch, part)

    return (
        in_stretches("one", reach)
        .join(in_stretches("other", 0), ["key", "scope", "stretch"])
        .withColumn(
            "gap", expr("greatest(one.start - other.end, other.start - one.end)")
        )
        .where(
            f"gap BETWEEN 0 AND {reach} AND (one.role = 'secret') <> (other.role = 'secret')"
        )
        .groupBy("key", "one.kind", "one.start")
        .agg(F.min(struct("gap", "other.start"))["start"].alias("linked_to"))
    )


@materialized
def _detect_credentials(
    docs: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    parts = materialize(_parts(docs, detectors))
    same_text = Window.partitionBy("key", "start", "end")
    precedence = array_position(
        lit([detector.kind for detector in detectors]), col("kind")
    )
    fields = "kind", "role", "match_start", "start", "end", "strong", "linked_to"
    finding = struct(*fields).alias("finding")
    in_order = sort_array(collect_list(struct("match_start", precedence, finding)))
    return (
        parts.join(_nearest_complements(parts, reach), ["key", "kind", "start"], "left")
        .repartition("key")
        .withColumn("is_known", F.max("strong").over(same_text))
        .where("strong OR linked_to IS NOT NULL AND NOT is_known")
        .groupBy("key")
        .agg(in_order["finding"].alias("credentials"))
    )


def with_credentials(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Add ``credentials``: the parts to report, by match and then in the order of ``detectors``.

    Each has ``kind``, ``role``, ``start`` and ``end`` (in code points from 0, the end excluded),
    ``match_start`` (which includes a leading name such as ``token=``), ``strong``, and
    ``linked_to``: the start of the nearest complementary part, the earlier in a tie, or null.
    Secrets complement identifiers and endpoints, and the other way round. A strong part is always
    reported; a weak one only if it is linked and not the very text of a strong one.

    Each kind is matched leftmost and without overlaps, over the whole text. A null or empty text
    gets an empty array. No row is dropped, and repeated rows all get the same result. An empty
    table stays empty.
    """
    return annotate_documents(
        docs,
        _detect_credentials(docs, detectors, reach),
        lambda found: {"credentials": coalesce(found["credentials"], array())},
    )
