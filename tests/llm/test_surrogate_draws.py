"""Test address and number surrogates against a Python reference. All test data is synthetic."""

import hashlib
import random
import re
import string

import xxhash

from jobgauge.llm.names import SCRIPTS
from jobgauge.llm.surrogates import replace_personal_data
from tests.llm.corpus import documents

SECRET = "a secret for this test"
Entity = tuple[str, str]


def random_entity_mentions(rng: random.Random) -> list[tuple[Entity, str]]:
    """Generate (entity, mention) pairs. The short IP addresses force surrogate collisions."""

    def random_digits(count: int) -> str:
        return "".join(rng.choices("123456789", k=count))

    addresses = [".".join(random_digits(4)) for _ in range(1500)] + [
        f"10.{n}.2.130" for n in range(120)
    ]
    mentions = [(("ip_address", address), address) for address in addresses]
    for _ in range(30):
        email = f"jo.k{random_digits(2)}@example.org"
        phone = f"1{random_digits(10)}"
        card = random_digits(16)
        national_id = random_digits(9)
        variants_by_entity = {
            ("email", email): (email, email.capitalize()),
            ("phone", phone): (
                format_like_mention("+0 (000) 000-0000", phone),
                format_like_mention("000.000.0000", phone),
            ),
            ("card", card): (card, format_like_mention("0000 0000 0000 0000", card)),
            ("national_id", national_id): (
                format_like_mention("000-00-0000", national_id),
            ),
        }
        mentions += [
            (entity, mention)
            for entity, variants in variants_by_entity.items()
            for mention in variants
        ]
    return mentions


def format_like_mention(mention: str, value: str) -> str:
    """Format ``value`` to match the letter case or digit layout of ``mention``."""
    if "." in value:
        return value.capitalize() if mention[0].isupper() else value
    digits = iter(value[-sum(map(str.isdigit, mention)) :])
    return re.sub(r"\d", lambda _: next(digits), mention)


def luhn_remainder(number: str) -> int:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number))
    )
    return sum(sum(divmod(term, 10)) for term in weighted_digits) % 10


def candidate(entity: Entity, attempt: int) -> str:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    seed = sha256_hex(
        sha256_hex(f"o:{SECRET}")
        + sha256_hex(sha256_hex(f"i:{SECRET}") + ":".join(entity))
    )

    def choose_by_hash(choices, position: int) -> str:
        digest = 42
        for field in (
            seed.encode(),
            attempt.to_bytes(4, "little"),
            position.to_bytes(4, "little"),
        ):
            digest = xxhash.xxh64_intdigest(field, digest)
        return str(choices[(digest - 2**64 * (digest >= 2**63)) % len(choices)])

    def substitute_chars(text: str) -> str:
        letters = (SCRIPTS[0].consonants, SCRIPTS[0].vowels)
        return "".join(
            (
                choose_by_hash(letters[n % 2] if c.isalpha() else string.digits, n + 1)
                if c.isalnum()
                else c
            )
            for n, c in enumerate(text)
        )

    entity_type, value = entity
    if entity_type == "ip_address":
        octets_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
        return ".".join(
            choose_by_hash(octets_by_width[len(octet)], n)
            for n, octet in enumerate(value.split("."))
        )
    if entity_type == "card":
        numbers = (
            value[0] + substitute_chars(value[1:-1]) + check_digit
            for check_digit in string.digits
        )
        return next(
            number
            for number in numbers
            if luhn_remainder(number) == luhn_remainder(value)
        )
    if entity_type == "email":
        return substitute_chars(value.removesuffix(".org")) + ".org"
    return (
        "1" + substitute_chars(value[1:])
        if entity_type == "phone"
        else substitute_chars(value)
    )


def assign_surrogates(entities: set[Entity]) -> dict[Entity, str]:
    """Assign each entity its first unused candidate; on a collision, prefer the entity that sorts first."""
    used_values, surrogates = {value for _, value in entities}, {}
    while pending := sorted(entities - surrogates.keys()):
        entity_by_surrogate = {}
        for entity in pending:
            candidates = (
                candidate(entity, attempt)
                for attempt in range(100 if surrogates else 1)
            )
            if first_unused := next(
                (value for value in candidates if value not in used_values), None
            ):
                entity_by_surrogate.setdefault(first_unused, entity)
        surrogates |= {
            entity: surrogate for surrogate, entity in entity_by_surrogate.items()
        }
        used_values |= entity_by_surrogate.keys()
    return surrogates


def test_pseudonymized_texts_match_python_reference(spark):
    rng = random.Random(0)
    mentions = random_entity_mentions(rng) * 2
    rng.shuffle(mentions)
    surrogates = assign_surrogates({entity for entity, _ in mentions})
    assert (
        sum(
            surrogate != candidate(entity, 0)
            for entity, surrogate in surrogates.items()
        )
        > 100
    )

    chunks = [mentions[start : start + 20] for start in range(0, len(mentions), 20)]
    texts = [" then ".join(mention for _, mention in chunk) for chunk in chunks]
    expected = [
        (
            " then ".join(
                format_like_mention(mention, surrogates[entity])
                for entity, mention in chunk
            ),
            len(chunk),
        )
        for chunk in chunks
    ]
    result = replace_personal_data(documents(spark, enumerate(texts)), SECRET).collect()
    assert [(row.text, row.n_replaced) for row in sorted(result)] == expected
