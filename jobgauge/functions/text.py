"""Text normalization and comparison keys for labels, titles and employer names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rlike,
    trim,
    when,
)

# The Unicode space separators (general category Zs).
SPACE_SEPARATORS = (
    " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)
# Everything that ``str.strip`` removes: the above, plus control, line and paragraph separators.
WHITE_SPACE = SPACE_SEPARATORS + "\t\n\v\f\r\x1c\x1d\x1e\x1f\x85\u2028\u2029"

# A sequence of letters that is not part of a number or an advert code such as "#1D6E0".
WORD = r"(?<![#\p{L}\p{M}\p{N}])\p{L}[\p{L}\p{M}]*+(?!\p{N})"


def _trim(text: Column | str, characters: str) -> Column:
    # Trimming by a character set is slow, and few values need it.
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(r"^[!-~].*[!-~]\z"), text).otherwise(
        btrim(text, lit(characters))
    )


def clean_label(text: Column | str) -> Column:
    """Trim space separators and convert blank values to null. Case and tabs are preserved."""
    return nullif(_trim(text, SPACE_SEPARATORS), lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or only space separators. Null input returns null."""
    return ~rlike(text, lit(r"\P{Zs}"))


def strip_white_space(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace. Blank values become the empty string."""
    return _trim(text, WHITE_SPACE)


def title_key(title: Column | str) -> Column:
    """Lowercase a title and collapse its whitespace, so comparisons ignore formatting."""
    return trim(regexp_replace(lower(title), r"\s{2,}|[\t-\r]", " "))


def has_title(title: Column | str) -> Column:
    """Check whether ``title_key`` would be non-empty, without the cost of computing it."""
    return rlike(title, lit(r"\S"))


def spelling_key(name: Column | str) -> Column:
    """Lowercase a name and remove all non-alphanumeric characters."""
    return regexp_replace(lower(name), r"[^\p{L}\p{N}]+", "")


def title_words(title: Column | str) -> Column:
    """Tokenize the full title into lowercase words. A null title yields an empty array."""
    return coalesce(regexp_extract_all(lower(title), lit(WORD), 0), array())


def word_ngrams(words: Column | str, length: int) -> Column:
    """Extract all n-grams of ``length`` words from text delimited by single spaces."""
    return regexp_extract_all(
        words, lit(rf"(?:^| )(?=((?:[^ ]+ ){{{length - 1}}}[^ ]+))"), 1
    )
