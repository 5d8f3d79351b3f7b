"""Detect PII mentions in text and normalise each one to an entity key."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    upper,
    when,
)

from feedmart.functions.lambdas import let
from feedmart.llm.person_names import GIVEN_NAMES, PARTICLES, TITLES

EMAIL = "email"
IP_ADDRESS = "ip_address"
CARD = "card"
NATIONAL_ID = "national_id"
PHONE = "phone"
GIVEN_NAME, SURNAME = "given_name", "surname"
NUMERIC_PII_KINDS = (CARD, NATIONAL_ID, PHONE)

# Latin, Greek and Cyrillic letters.
_LETTERS = r"A-Za-zÀ-ÖØ-öø-ɏΆ-ӿ"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_EMAIL_LOCAL_CHAR_PATTERN = rf"[{_LETTERS}0-9._%+-]"
_EMAIL_PATTERN = rf"(?<!{_EMAIL_LOCAL_CHAR_PATTERN}){_EMAIL_LOCAL_CHAR_PATTERN}++@(?:[{_LETTERS}0-9-]++\.){{1,20}}[{_LETTERS}]{{2,}}"
_NUMBER_PATTERNS_BY_KIND = {
    IP_ADDRESS: rf"(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}",
    CARD: r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    NATIONAL_ID: r"\d{3}-\d{2}-\d{4}",
    PHONE: r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:\)?[ -]?\(?\d){7,14}",
}
# The lookarounds exclude digits that are part of a word or a decimal number.
_NUMBER_PATTERN = rf"(?=[0-9+(])(?<![0-9A-Za-z]|\d\.)(?:{'|'.join(_NUMBER_PATTERNS_BY_KIND.values())})(?![0-9A-Za-z]|\.\d)"
_IDENTIFIER_PATTERN = f"{_EMAIL_PATTERN}|{_NUMBER_PATTERN}"
_COUNTRY_CODE_PATTERN = r"^(?:\+[17]|1(?=[ .(-])|\+\d{1,3}(?=[ (-])|\+\d\d)"

_ALL_GIVEN_NAMES = list(chain.from_iterable(GIVEN_NAMES.values()))
_GIVEN_NAME_PATTERN = f"(?:{'|'.join(_ALL_GIVEN_NAMES)})"
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.?"
_CAPITALISED_WORD_PATTERN = (
    rf"(?=[{_LETTERS}])\p{{Lu}}(?:['’]\p{{Lu}})?\p{{Ll}}++(?:-?\p{{Lu}}\p{{Ll}}++)?"
)
_PARTICLE_PATTERN = f"(?:{'|'.join(PARTICLES)})"
_INITIALS_AND_PARTICLES_PATTERN = (
    rf"(?:\p{{Lu}}\. ){{0,3}}(?:{_PARTICLE_PATTERN} ){{0,2}}"
)
_NAME_WORD_PATTERN = (
    rf"{_INITIALS_AND_PARTICLES_PATTERN}{_CAPITALISED_WORD_PATTERN}(?!\p{{L}})"
)
# Trying every name is slow, so prefilter for a short word with a plausible initial, followed by a capital or particle.
_NAME_START_LOOKAHEAD = (
    rf"(?=[A-ZΆ-ΩА-Ягκ][^ ]{{1,11}}+ (?:\p{{Lu}}|{_PARTICLE_PATTERN} ))(?<!\p{{L}})"
)
_NAME_PREFIX_PATTERN = f"(?:{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN}) "
# A following word extends the current name unless it starts a new one.
_NAME_CONTINUATION_PATTERN = f" (?!{_INITIALS_AND_PARTICLES_PATTERN}{_NAME_PREFIX_PATTERN}{_NAME_WORD_PATTERN}){_NAME_WORD_PATTERN}"
_FULL_NAME_PATTERN = f"{_NAME_START_LOOKAHEAD}(?:{_NAME_PREFIX_PATTERN}){{1,4}}{_NAME_WORD_PATTERN}(?:{_NAME_CONTINUATION_PATTERN}){{0,2}}"


def contains_pii(text: Column) -> Column:
    """Return whether `split_on_pii` finds any mention in the text, or false if the text is null."""
    has_email = text.contains("@") & text.rlike(_EMAIL_PATTERN)
    return coalesce(
        text.rlike(_NUMBER_PATTERN) | has_email | text.rlike(_FULL_NAME_PATTERN),
        lit(False),
    )


def split_on_pii(text: Column) -> Column:
    """Split a text into a struct of its PII `mentions`, in order, and the `gaps` before, between and after them.

    Mentions are email and IPv4 addresses, card, social security and phone numbers, and the individual words of names.
    A name is up to three capitalised words after a title or a known given name. Initials and particles such as
    "van" may appear between them but are not mentions. Once a name is detected this way, its words are also
    matched on their own and in uppercase anywhere in the same text.
    """
    full_names = array_join(regexp_extract_all(text, lit(_FULL_NAME_PATTERN), 0), " ")
    non_name_pattern = rf"^(?:{_TITLE_PATTERN}|{_PARTICLE_PATTERN}|.\.|)$"
    name_words = F.filter(
        array_distinct(split(full_names, " ")),
        lambda word: ~word.rlike(non_name_pattern),
    )

    def build_pattern(names: Column) -> Column:
        prefix = lit(rf"{_IDENTIFIER_PATTERN}|(?=\p{{Lu}})(?<!\p{{L}})(?:")
        pattern_with_names = concat(
            prefix, names, lit("|"), upper(names), lit(r")(?!\p{L})")
        )
        return when(names == "", lit(_IDENTIFIER_PATTERN)).otherwise(pattern_with_names)

    def split_text(pattern: Column) -> Column:
        return struct(
            regexp_extract_all(text, pattern, 0).alias("mentions"),
            split(text, pattern).alias("gaps"),
        )

    return let(let(array_join(name_words, "|"), build_pattern), split_text)


def classify_pii(mention: Column) -> Column:
    """Classify a mention as one of the PII kinds defined in this module."""
    kind = when(mention.contains("@"), EMAIL)
    for name, pattern in _NUMBER_PATTERNS_BY_KIND.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
    return kind.when(
        lower(mention).isin([name.lower() for name in _ALL_GIVEN_NAMES]), GIVEN_NAME
    ).otherwise(SURNAME)


def to_entity_key(mention: Column, kind: Column) -> Column:
    """Normalise a mention to its entity key: digits without a country code for numeric kinds, otherwise lowercase."""
    digits = regexp_replace(mention, rf"{_COUNTRY_CODE_PATTERN}|\D", "")
    return when(kind.isin(*NUMERIC_PII_KINDS), digits).otherwise(lower(mention))
