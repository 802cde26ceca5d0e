"""Column expressions for detecting PII and generating format-preserving surrogates.

A *mention* is the matched text. Its *value* is its normalized form: the digits of a number, a
lowercased address or the stem of a surname. Mentions with the same kind and value refer to the same
entity. A surrogate is generated per value and then formatted to match each mention.
"""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_min,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    repeat,
    reverse,
    right,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from jobgauge.llm.documents import bind_once, matches
from jobgauge.llm.names import SCRIPTS, Script

_LOCAL_PART_CHAR = r"[\p{LC}\d._%+-]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL = rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++@(?:[\p{{LC}}\d-]++\.){{1,16}}\p{{LC}}{{2,}}+"
_NUMBERS = {
    "ip_address": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "card": r"(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w*\d)",
    "national_id": r"\d{3}-\d{2}-\d{4}(?!\d)",
    "phone": (
        r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12})(?!\d)"
    ),
}
# Matches the one- to three-digit country code at the start of an international phone number.
_COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Entity kinds used for given names.
_GENDERS = ("female", "male", "unknown")
# Stem length of a synthetic given name, and the number of letters that a widened format adds.
_EXTRA_LETTERS = 6


def _pick_by_hash(choices: Column, *hash_inputs: Column) -> Column:
    return choices[pmod(xxhash64(*hash_inputs), size(choices))]


def _split_characters(text: Column) -> Column:
    return matches(text, "(?s).")


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, r"\D", "")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(_split_characters(reverse(digits)), weight_digit)
    return aggregate(terms, lit(0), lambda acc, x: acc + x)


def _with_case_of(mention: Column, letters: Column) -> Column:
    def match_case(original: Column, letter: Column) -> Column:
        return when(original != lower(original), upper(letter)).otherwise(letter)

    return array_join(
        zip_with(_split_characters(mention), _split_characters(letters), match_case), ""
    )


def _with_layout_of(mention: Column, digits: Column) -> Column:
    trailing_digits = right(digits, length(_extract_digits(mention)))
    return interleave(split(mention, r"\d"), _split_characters(trailing_digits))


def interleave(separators: Column, values: Column) -> Column:
    """Concatenate alternating elements of two string arrays, starting with ``separators``."""
    return array_join(
        zip_with(separators, values, lambda a, b: concat_ws("", a, b)), ""
    )


class Entities:
    """PII rules for emails, IPs, phone, card and national id numbers, and names in ``scripts``."""

    def __init__(self, scripts: Sequence[Script] = SCRIPTS):
        self.scripts = scripts
        suffixes = [
            suffix for script in scripts for suffix in script.surname_endings.split()
        ]
        self._ending = rf"(?<=..)(?:{'|'.join(suffixes) or '(?!)'})$"

    def pattern(self, text: Column) -> Column:
        """Return the regex for detecting addresses and numbers in ``text``."""
        number_pattern = rf"(?=[\d+(])(?<!\w)(?:{'|'.join(_NUMBERS.values())})"
        return when(text.contains("@"), f"{_EMAIL}|{number_pattern}").otherwise(
            number_pattern
        )

    def kind(self, mention: Column) -> Column:
        """Classify a match of ``pattern`` by entity kind."""
        kind = when(mention.contains("@"), "email")
        for name, pattern in _NUMBERS.items():
            kind = kind.when(mention.rlike(f"^{pattern}$"), name)
        return kind

    def value(self, kind: Column, mention: Column) -> Column:
        """Normalize a mention. Phone numbers without a country code are assumed North American."""
        digits = _extract_digits(mention)
        return (
            when((kind == "phone") & ~mention.startswith("+"), lpad(digits, 11, "1"))
            .when(kind.isin("phone", "card", "national_id"), digits)
            .when(kind == "surname", regexp_replace(lower(mention), self._ending, ""))
            .otherwise(lower(mention))
        )

    def _by_script(self, text: Column, selector: Callable[[Script], Column]) -> Column:
        """Apply ``selector`` to the leading character's script, defaulting to the first script."""
        cases = (
            when(text.rlike(rf"^\p{{Is{s.name}}}"), selector(s))
            for s in self.scripts[1:]
        )
        return coalesce(*cases, selector(self.scripts[0]))

    def _letters(self, text: Column) -> Column:
        """Return each character's replacements: digits, or pronounceable letters in its script."""

        def get_alphabet(char: Column, position: Column) -> Column:
            letters = self._by_script(
                char,
                lambda s: when(position % 2 == 0, s.consonants).otherwise(s.vowels),
            )
            non_letters = when(char.rlike(r"\d"), string.digits).otherwise(char)
            return _split_characters(
                when(char.rlike(r"\p{L}"), letters).otherwise(non_letters)
            )

        return transform(_split_characters(text), get_alphabet)

    def format(self, kind: Column, value: Column, is_widened: Column) -> Column:
        """Return the allowed choices for each part of a surrogate. Numbers have no widened format.

        Preserves a phone number's country code, a card's network and an email's top-level domain.
        """
        prefix_re = (
            when(kind == "phone", _COUNTRY_CODE)
            .when(kind == "card", "^.")
            .otherwise("^")
        )
        suffix_re = (
            when(kind == "email", r"\.[^.]+$").when(kind == "card", ".$").otherwise("$")
        )
        prefix, suffix = (
            concat_ws("", regexp_substr(value, p)) for p in (prefix_re, suffix_re)
        )
        middle = regexp_replace(value, concat_ws("|", prefix_re, suffix_re), lit(""))
        padding = repeat(left(value, lit(1)), _EXTRA_LETTERS)
        template = (
            when(kind.isin(*_GENDERS), repeat(padding, 1 + is_widened.cast("int")))
            .when(is_widened & kind.isin("email", "surname"), concat(padding, middle))
            .otherwise(middle)
        )
        # A card's check digit is computed from the other digits.
        suffix = when(kind == "card", "").otherwise(suffix)
        choices = array_prepend(self._letters(template), array(prefix))

        def get_octet_choices(octet: Column) -> Column:
            magnitude = length(octet) - 1
            same_width = sequence(
                lit([1, 10, 100])[magnitude], lit([9, 99, 254])[magnitude]
            )
            numbers = when(is_widened, sequence(lit(1), lit(254))).otherwise(same_width)
            return numbers.cast("array<string>")

        ip_choices = when(
            kind == "ip_address", transform(split(value, r"\."), get_octet_choices)
        )
        return ip_choices.otherwise(array_append(choices, array(suffix)))

    def fits(self, kind: Column, value: Column, choices: Column) -> Column:
        """Check whether a real value is also a possible surrogate for a ``format``."""

        def consume_part(rest: Column, allowed: Column) -> Column:
            width = length(allowed[0])
            return when(
                array_contains(allowed, left(rest, width)), substr(rest, width + 1)
            )

        octet_matches = zip_with(
            choices, split(value, r"\."), lambda allowed, n: array_contains(allowed, n)
        )
        num_check_digits = (kind == "card").cast("int")
        is_match = length(aggregate(choices, value, consume_part)).eqNullSafe(
            num_check_digits
        )
        return when(kind == "ip_address", array_min(octet_matches)).otherwise(is_match)

    def _given_name(
        self, kind: Column, value: Column, offset: Column, attempt: Column, stem: Column
    ):
        """Try each predefined name for the script and gender from ``offset``, then synthetic ones."""

        def select_name_config(script: Script) -> Column:
            is_female = (kind == "female") | ((kind == "unknown") & (offset % 2 == 0))
            female, male = (
                struct(lit(names.stand_ins.lower().split()), lit(names.ending))
                for names in (script.female, script.male)
            )
            return when(is_female, female).otherwise(male)

        def pick_name(name_config: Column) -> Column:
            pool = name_config["col1"]
            suffix = name_config["col2"]
            surrogate = pool[pmod(shiftright(offset, 1) + attempt, size(pool))]
            return when(attempt < size(pool), surrogate).otherwise(concat(stem, suffix))

        return bind_once(self._by_script(value, select_name_config), pick_name)

    def candidate(
        self,
        kind: Column,
        value: Column,
        choices: Column,
        attempt: Column,
        seed: Column,
    ) -> Column:
        """Generate a candidate surrogate from a ``format`` and ``seed``, or null if it is invalid."""

        def build_surrogate(parts: Column) -> Column:
            generated = array_join(parts, "")
            # A surrogate card number passes the Luhn check if and only if the original does.
            check_digit = pmod(
                _luhn_sum(value) - _luhn_sum(concat(generated, lit("0"))), lit(10)
            )
            given_name = self._given_name(
                kind, value, xxhash64(seed), attempt, generated
            )
            return (
                when(kind == "ip_address", array_join(parts, "."))
                .when(kind == "card", concat(generated, check_digit.cast("string")))
                .when(kind.isin(*_GENDERS), given_name)
                .when((kind != "surname") | ~generated.rlike(self._ending), generated)
            )

        return bind_once(
            transform(
                choices, lambda allowed, i: _pick_by_hash(allowed, seed, attempt, i)
            ),
            build_surrogate,
        )

    def written_like(self, kind: Column, mention: Column, surrogate: Column) -> Column:
        """Apply the mention's case, separators, country code or gendered suffix to a surrogate."""
        suffix = when(kind == "surname", regexp_extract(mention, self._ending, 0))
        return (
            when(kind == "email", _with_case_of(mention, surrogate))
            .when(
                kind.isin("phone", "card", "national_id"),
                _with_layout_of(mention, surrogate),
            )
            .otherwise(concat_ws("", surrogate, suffix))
        )
