"""Generate synthetic PII values of the same type as an entity, and format them to match each mention."""

from __future__ import annotations

import hmac
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    initcap,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    str_to_map,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from feedmart.functions.lambdas import let
from feedmart.llm import person_names as names
from feedmart.llm.personal_data import (
    CARD,
    EMAIL,
    GIVEN_NAME,
    IP_ADDRESS,
    NUMERIC_PII_KINDS,
    SURNAME,
)

# Character pattern -> replacement alphabet for email addresses: digits, then vowels and consonants for each script.
_CHARACTER_CLASSES = {
    r"\d": "0123456789",
    r"[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghklmnprstvz",
    r"[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    r"[αάεέηήιίοόυύωώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδζκλμνπρτφ",
}


def generate_surrogate(
    kind: Column, entity: Column, seed: Column, extra_length: int, secret: str
) -> Column:
    """Generate a surrogate for an entity, deterministically from `seed` and in the entity's normalized form.

    With an `extra_length` of 0 the surrogate has the same format as the original. Each increment adds a digit or
    a syllable, which enlarges the value space once all values of that format are in use.
    """
    return (
        when(kind == GIVEN_NAME, _map_lookup(_build_given_name_mapping(secret), entity))
        .when(kind == SURNAME, _generate_surname(entity, seed, extra_length))
        .when(kind == EMAIL, _generate_email(entity, seed, extra_length))
        .when(kind == IP_ADDRESS, _generate_ip_address(entity, seed, extra_length))
        .when(kind == CARD, _generate_card_number(entity, seed, extra_length))
        .otherwise(
            concat(
                substring(entity, 1, 1),
                _random_digits(seed, length(entity) - 1 + extra_length),
            )
        )
    )


def match_mention_format(
    mention: Column, kind: Column, entity: Column, surrogate: Column
) -> Column:
    """Format a surrogate with the mention's capitalization, or with its country code, brackets and separators."""
    characters = split(mention, "")

    def replace_digit(character: Column, index: Column) -> Column:
        position = length(entity) - regexp_count(substr(mention, index + 2), lit(r"\d"))
        return when(
            character.rlike(r"\d") & (position > 0), substr(surrogate, position, lit(1))
        ).otherwise(character)

    def match_case(new: Column, old: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    number = concat(
        array_join(transform(characters, replace_digit), ""),
        substr(surrogate, length(entity) + 1),
    )
    return (
        when(kind.isin(*NUMERIC_PII_KINDS), number)
        .when(mention == upper(mention), upper(surrogate))
        .when(
            kind == EMAIL,
            array_join(zip_with(split(surrogate, ""), characters, match_case), ""),
        )
        .otherwise(initcap(surrogate))
    )


def _seeded_randint(
    seed: Column, salt: Column | int, upper_bound: Column | int
) -> Column:
    """Return a pseudorandom integer in [0, `upper_bound`), determined by `seed` and `salt`."""
    return pmod(xxhash64(seed, lit(salt)), lit(upper_bound)).cast("int")


def _seeded_choice(options: Column, seed: Column, salt: Column | int) -> Column:
    return get(options, _seeded_randint(seed, salt, size(options)))


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return try_element_at(
        str_to_map(lit(",".join(f"{name}:{value}" for name, value in mapping.items()))),
        key,
    )


def _random_digits(seed: Column, count: Column) -> Column:
    placeholders = array_repeat(lit(0), count)
    return array_join(
        transform(
            placeholders,
            lambda _, index: _seeded_randint(seed, -1 - index, 10).cast("string"),
        ),
        "",
    )


def _build_given_name_mapping(secret: str) -> dict[str, str]:
    """Map each given name to the next name of the same script and gender, in a cyclic order keyed by `secret`."""
    mapping = {}
    for pool in names.GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, pool),
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        mapping |= zip(shuffled, [*shuffled[1:], shuffled[0]], strict=True)
    return mapping


def _generate_surname(entity: Column, seed: Column, extra_length: int) -> Column:
    script = (
        when(entity.rlike(r"^\p{IsCyrillic}"), names.CYRILLIC)
        .when(entity.rlike(r"^\p{IsGreek}"), names.GREEK)
        .otherwise(names.LATIN)
    )
    gender = when(entity.rlike("[аяαάηήυύ]$"), names.FEMALE).otherwise(names.MALE)

    def choose_part(
        parts_by_key: Mapping[str, Sequence[str]], key: Column, salt: int
    ) -> Column:
        options = _map_lookup(
            {name: " ".join(parts) for name, parts in parts_by_key.items()}, key
        )
        return _seeded_choice(split(options, " "), seed, salt)

    endings = {" ".join(key): parts for key, parts in names.SURNAME_ENDINGS.items()}
    return concat(
        choose_part(names.SURNAME_STEMS, script, 0),
        *(
            choose_part(names.SURNAME_MIDDLES, script, 2 + index)
            for index in range(1 + extra_length)
        ),
        choose_part(endings, concat_ws(" ", script, gender), 1),
    )


def _generate_email(entity: Column, seed: Column, extra_length: int) -> Column:
    """Generate an email address that preserves the original's punctuation and top-level domain."""

    def replace_character(character: Column, index: Column) -> Column:
        alphabets = (
            when(character.rlike(pattern), letters)
            for pattern, letters in _CHARACTER_CLASSES.items()
        )
        return let(
            split(coalesce(*alphabets, character), ""),
            lambda options: _seeded_choice(options, seed, index),
        )

    padded = replace(entity, lit("@"), lit("0" * extra_length + "@"))
    characters = split(regexp_replace(padded, r"[^.]+$", ""), "")
    return concat(
        array_join(transform(characters, replace_character), ""),
        substring_index(entity, ".", -1),
    )


def _generate_ip_address(entity: Column, seed: Column, extra_length: int) -> Column:
    """Generate an IP address. Each octet keeps its number of digits unless `extra_length` is nonzero."""

    def generate_octet(original: Column, index: Column) -> Column:
        if extra_length:
            return _seeded_randint(seed, index, 256)
        min_value, range_size = (
            element_at(lit(by_width), length(original))
            for by_width in ([1, 10, 100], [9, 90, 155])
        )
        return min_value + _seeded_randint(seed, index, range_size)

    return array_join(
        transform(split(entity, r"\."), generate_octet).cast("array<string>"), "."
    )


def _generate_card_number(entity: Column, seed: Column, extra_length: int) -> Column:
    """Generate a card number that preserves the original's first digit (the card network) and Luhn validity."""

    def with_check_digit(payload: Column) -> Column:
        return concat(
            payload,
            pmod(_luhn_sum(entity) - _luhn_sum(concat(payload, lit("0"))), 10).cast(
                "string"
            ),
        )

    return let(
        concat(
            substring(entity, 1, 1),
            _random_digits(seed, length(entity) - 2 + extra_length),
        ),
        with_check_digit,
    )


def _luhn_sum(number: Column) -> Column:
    reversed_digits = split(reverse(number), "").cast("array<int>")
    weighted = transform(reversed_digits, lambda digit, index: digit * (1 + index % 2))
    return aggregate(
        weighted,
        lit(0),
        lambda acc, value: acc + when(value > 9, value - 9).otherwise(value),
    )
