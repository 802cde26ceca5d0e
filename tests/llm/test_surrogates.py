"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

import re
from collections import Counter

import pytest

from jobgauge.llm.names import SCRIPTS, GivenNames
from jobgauge.llm.surrogates import replace_personal_data
from tests.llm.corpus import BLANK_ROWS, assert_passed_through, documents

LATIN, CYRILLIC, GREEK = SCRIPTS
CLEAN = "Version 1.2.3.4.5 of 2024-03-05 costs 1,234.50 @ 300.1.1.1. Smith and Marianne agree."
TEXTS = {
    "mail": "Write to Zoë.K7@mail.example.org, or zoë.k7@MAIL.example.org, or иван@example.org.",
    "phone": "+1 (202) 555-0143 is 202.555.0143, unlike +44 20 7946 0958 10.20.130.4",
    "card": "4111 1111 1111 1111 or 4111111111111111 or 5111111111111112 or 078-05-1120",
    "names": "Maria O'Neil met Dr. John Smith. Smith greeted Ms. O'Neil, and Maria left.",
    "scripts": "Иван Петров и Анна Петрова; Ελένη Παπαδοπούλου",
    "titled": "Mrs. Olivia Wilson and Mr. Kevin Brown arrived, all brown, brown and brown.",
    "untitled": "Kevin Brown met Priya Sharma and Mohammed Ali and Olivia Wilson in Hong Kong.",
    "capitals": "Mary Smith wrote. MARY SMITH signed.",
    "ordinary": "Thanks John The meeting is over. The end. Hi Anna Come, come and come.",
    "five words": "Juan Ignacio Gómez de la Torre Blanco came with Dr. J. R. Okafor-Lee.",
    "countries": "+44 20 7946 0958 or +49 20 7946 0958 or +1 207 946 0958",
    "long": "word " * 200_000 + "zoë.k7@mail.example.org",
    "clean": CLEAN,
    # These formats have small value spaces, which forces collisions between first candidates.
    "addresses": " ".join(
        f"1.{a}.{b}.{c}" for a in range(9) for b in range(9) for c in range(9)
    ),
    "short": ", ".join(
        f"Mr. {first}{second}" for first in "KLNPV" for second in "aeiouyhjkqvwxz"
    ),
    "women": ", ".join(LATIN.female.known.split()),
}


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def has_gender(name: str, given_names: GivenNames) -> bool:
    return name in given_names.stand_ins.split() or name.endswith(given_names.ending)


def unchanged_words(replaced: dict[str, str], case_name: str) -> str:
    pairs = zip(TEXTS[case_name].split(), replaced[case_name].split(), strict=True)
    return " ".join(old for old, new in pairs if old == new)


def shape(text: str) -> str:
    char_classes = {"9": str.isdigit, "A": str.isupper, "a": str.islower}
    return "".join(
        next((symbol for symbol, predicate in char_classes.items() if predicate(c)), c)
        for c in text
    )


@pytest.fixture(scope="module")
def result(spark):
    rows = [(1, text, None, name) for name, text in TEXTS.items()]
    return replace_personal_data(
        documents(spark, [*rows, rows[0], *BLANK_ROWS]), "one secret"
    )


@pytest.fixture(scope="module")
def rows(result):
    return result.collect()


@pytest.fixture(scope="module")
def replaced(rows) -> dict[str, str]:
    return {row.source: row.text for row in rows}


def test_preserves_texts_without_pii_and_other_columns(result, rows):
    unchanged = [(row.doc_id, row.text) for row in rows if row.n_replaced == 0]
    assert Counter(unchanged) == Counter([(1, CLEAN), *BLANK_ROWS])
    email_row, duplicate_row = (row for row in rows if row.source == "mail")
    assert email_row == duplicate_row and email_row.n_replaced == 3
    assert_passed_through(result, "n_replaced")


@pytest.mark.parametrize("name", ["mail", "phone", "card", "addresses"])
def test_surrogates_preserve_format(replaced, name):
    assert shape(replaced[name]) == shape(TEXTS[name])


def test_email_surrogate_is_consistent_across_mentions(replaced):
    first, second, cyrillic = re.findall(r"\S+@\S+\.org", replaced["mail"])
    assert first.lower() == second.lower() == replaced["long"].split()[-1]
    assert "example" not in replaced["mail"] and re.match("(?!иван)[а-я]{4}@", cyrillic)


def test_number_surrogates_match_across_formats_and_preserve_checksum(replaced):
    numbers = re.split("is|unlike", replaced["phone"])
    national, dotted, foreign = (re.sub(r"\D", "", number) for number in numbers)
    assert national == "1" + dotted != "12025550143"
    assert foreign.startswith("44") and "7946 0958" not in replaced["phone"]
    spaced, plain, invalid, national_id = replaced["card"].replace(" ", "").split("or")
    assert spaced == plain != "4111111111111111" and national_id != "078-05-1120"
    assert (
        plain[0] + invalid[0] == "45"
        and passes_luhn(plain)
        and not passes_luhn(invalid)
    )


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    pattern = r"(\w+) (\w'\w+) met Dr\. (\w+) (\w+)\. \4 greeted Ms\. \2, and \1 left\."
    female_name, female_surname, male_name, male_surname = re.fullmatch(
        pattern, replaced["names"]
    ).groups()
    assert (
        female_name in LATIN.female.stand_ins.split()
        and male_name in LATIN.male.stand_ins.split()
    )
    assert female_surname != "O'Neil" and male_surname != "Smith"

    pattern = r"(\w+) (?!Петр)([А-Я][а-я]{3})ов и (\w+) \2ова; (\w+) (?!Παπαδ)[Α-Ω][α-ω]{4}οπούλου"
    male_name, _, female_name, greek_name = re.fullmatch(
        pattern, replaced["scripts"]
    ).groups()
    assert (
        male_name in CYRILLIC.male.stand_ins
        and female_name in CYRILLIC.female.stand_ins
    )
    assert greek_name in GREEK.female.stand_ins


@pytest.mark.parametrize("name", ["addresses", "women"])
def test_surrogates_are_unique_and_disjoint_from_originals(replaced, name):
    originals = set(TEXTS[name].split())
    surrogates = set(replaced[name].split())
    assert len(surrogates) == len(originals) and not surrogates & originals


def test_infers_names_from_titles_and_context(replaced):
    pattern = (
        r"Mrs\. ((\w+) \w+) and Mr\. ((\w+) \w+) arrived, all brown, brown and brown\."
    )
    female_full_name, female_name, male_full_name, male_name = re.fullmatch(
        pattern, replaced["titled"]
    ).groups()
    assert has_gender(female_name, LATIN.female) and has_gender(male_name, LATIN.male)
    pattern = rf"{male_full_name} met \w+ \w+ and \w+ \w+ and {female_full_name} in Hong Kong\."
    assert re.fullmatch(pattern, replaced["untitled"])
    assert unchanged_words(replaced, "untitled") == "met and and in Hong Kong."


def test_replaces_full_and_uppercase_names_but_not_common_words(replaced):
    title_case, upper_case = re.fullmatch(
        r"(.+) wrote\. (.+) signed\.", replaced["capitals"]
    ).groups()
    assert (
        title_case.istitle()
        and upper_case == title_case.upper()
        and "SMITH" not in upper_case
    )
    assert unchanged_words(replaced, "five words") == "de la came with Dr. J. R."
    expected = "Thanks The meeting is over. The end. Hi Come, come and come."
    assert unchanged_words(replaced, "ordinary") == expected


def test_phone_numbers_with_different_country_codes_are_distinct_entities(replaced):
    numbers = [
        re.sub(r"\D", "", number) for number in replaced["countries"].split("or")
    ]
    assert [number[:-10] for number in numbers] == ["44", "49", "1"]
    assert len({number[-10:] for number in numbers} - {"2079460958"}) == 3


def test_widens_format_only_when_value_space_is_too_small(replaced):
    assert {len(name) for name in re.findall(r"Mr\. (\w+)", replaced["short"])} == {8}
    assert len(set(replaced["short"].split(", "))) == 70


def test_surrogates_are_deterministic_per_secret(spark, replaced):
    docs = documents(spark, [(7, TEXTS["mail"])])
    assert replace_personal_data(docs, "one secret").first().text == replaced["mail"]
    assert replace_personal_data(docs, "another").first().text != replaced["mail"]


@pytest.mark.parametrize("filler", ["de la ", "J. "])
def test_handles_many_particles_or_initials_after_capitalised_word(spark, filler):
    gap = filler * 20_000
    docs = documents(spark, [(1, f"Refrain {gap}end"), (2, f"Maria {gap}Blanco")])
    plain_row, name_row = sorted(replace_personal_data(docs, "one secret").collect())
    assert (plain_row.text, plain_row.n_replaced) == (f"Refrain {gap}end", 0)
    given_name, surname = name_row.text.split(f" {gap}")
    assert (
        has_gender(given_name, LATIN.female)
        and surname != "Blanco"
        and name_row.n_replaced == 2
    )


def test_replaces_very_long_email_in_full(spark):
    email = "ba" * 5_000 + "@example.org"
    row = replace_personal_data(documents(spark, [(1, email)]), "one secret").first()
    assert row.n_replaced == 1 and row.text != email and shape(row.text) == shape(email)


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, []), "one secret").collect() == []
