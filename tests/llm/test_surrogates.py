"""Tests that surrogates preserve type, format, uniqueness and coreference. All personal data is synthetic."""

import re
import unicodedata

import pytest

from feedmart.llm.person_names import (
    CYRILLIC,
    FEMALE,
    GIVEN_NAMES,
    GREEK,
    LATIN,
    MALE,
    TITLES,
)
from feedmart.llm.queries import pseudonymised_documents
from feedmart.llm.surrogates import assign_surrogates, with_surrogates
from tests.llm.support import (
    assert_clashing_columns_survive,
    collect_column_by_id,
    documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import large_data_paths, read_records, sorted_tuples, collect_tuples

# Dummy value for tests only.
SECRET = "not a real secret"


def pseudonymise_texts(spark, texts, secret=SECRET):
    return [
        text
        for _, text in sorted_tuples(
            with_surrogates(documents(spark, texts), secret), "doc_id", "text"
        )
    ]


def shape(text):
    return [
        (unicodedata.category(c), unicodedata.name(c).split()[0]) if c.isalnum() else c
        for c in text
    ]


def luhn_remainder(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def test_identifiers_preserve_format_and_variants_map_consistently(spark):
    variant_groups = [
        [
            "Jo.Doe_42@mail.example.com",
            "jo.doe_42@MAIL.example.com",
            "JO.DOE_42@MAIL.EXAMPLE.COM",
        ],
        ["+1 (415) 555-0134", "415.555.0134", "+14155550134", "1-415-555-0134"],
        ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"],
        ["почта@пример.рф"],
        ["+44 20 7946 0958"],
        ["9807915762804491"],
        ["078-05-1120"],
        ["192.0.2.17"],
    ]
    originals = [text for group in variant_groups for text in group]
    results = pseudonymise_texts(spark, [f"({text})." for text in originals])
    surrogates = {
        original: result[1:-2]
        for original, result in zip(originals, results, strict=True)
    }
    assert all(
        surrogates[original] != original
        and shape(surrogates[original]) == shape(original)
        for original in originals
    )
    assert all(
        len(
            {
                re.sub(r"\W", "", surrogates[original].lower())[-10:]
                for original in group
            }
        )
        == 1
        for group in variant_groups
    )
    assert surrogates["+44 20 7946 0958"].startswith("+44 ") and surrogates[
        "почта@пример.рф"
    ].endswith(".рф")
    for card in ("4111111111111111", "9807915762804491"):
        assert (surrogates[card][0], luhn_remainder(surrogates[card])) == (
            card[0],
            luhn_remainder(card),
        )


def test_names_preserve_gender_script_and_coreference(spark):
    latin, cyrillic, greek, other_doc = pseudonymise_texts(
        spark,
        [
            "Maria Quillfeather met John Quillfeather and Dr. O'Brogan . QUILLFEATHER thanked Maria",
            "Анна Выдумкина и Иван Выдумкин",
            "Νίκος Φανταστικός",
            "Ms. Quillfeather",
        ],
    )
    (
        female_name,
        surname,
        _,
        male_name,
        male_surname,
        _,
        title,
        doctor_surname,
        _,
        upper_surname,
        _,
        repeated_name,
    ) = latin.split()
    assert (
        female_name in GIVEN_NAMES[LATIN, FEMALE]
        and male_name in GIVEN_NAMES[LATIN, MALE]
    )
    assert (repeated_name, male_surname, upper_surname, title, other_doc) == (
        female_name,
        surname,
        surname.upper(),
        "Dr.",
        f"Ms. {surname}",
    )
    assert (
        len(
            {
                female_name,
                male_name,
                surname,
                doctor_surname,
                "Maria",
                "John",
                "Quillfeather",
                "O'Brogan",
            }
        )
        == 8
    )

    female_name, female_surname, _, male_name, male_surname = cyrillic.split()
    assert female_name in GIVEN_NAMES[CYRILLIC, FEMALE] and re.fullmatch(
        "[А-Я][а-я]+[ая]", female_surname
    )
    assert male_name in GIVEN_NAMES[CYRILLIC, MALE] and re.fullmatch(
        "[А-Я][а-я]+[внй]", male_surname
    )
    assert (
        greek.split()[0] in GIVEN_NAMES[GREEK, MALE]
        and greek.endswith("ς")
        and "Φανταστικός" not in greek
    )


def test_multiword_names_are_fully_replaced(spark):
    expected = {
        "Dr. Zanwele Dlamquist spoke, and Dlamquist left": r"Dr\. \w+ (\w+) spoke, and \1 left",
        "Maria Garzquel Lopendo": r"\w+ \w+ \w+",
        "Anna van der Quillberg": r"\w+ van der \w+",
        "Prof. J. R. Inkwright": r"Prof\. J\. R\. \w+",
        "Mr. Inkwright Mrs. Pennyquill John Blotter": r"Mr\. \w+ Mrs\. \w+ \w+ \w+",
        "Herr Federkiel von Frau Tintenfass": r"Herr \w+ von Frau \w+",
    }
    for (original, pattern), result in zip(
        expected.items(), pseudonymise_texts(spark, list(expected)), strict=True
    ):
        assert re.fullmatch(pattern, result)
        assert set(re.findall(r"[A-Z]\w+", original)) & set(
            re.findall(r"\w+", result)
        ) <= set(TITLES)


def test_surrogates_avoid_collisions_in_small_value_spaces_regardless_of_partitioning(
    spark,
):
    entities = [("email", f"{a}@{b}.io") for a in "aeiou" for b in "aeio"]
    entities += [
        ("ip_address", f"{a}.{b}.{c}.1")
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    entities_df = spark.createDataFrame(entities, "kind string, entity string")
    surrogates = dict(
        collect_tuples(assign_surrogates(entities_df, SECRET), "entity", "surrogate")
    )
    assert len({*surrogates, *surrogates.values()}) == 2 * len(entities)
    with large_data_paths(spark):
        assert (
            dict(
                collect_tuples(
                    assign_surrogates(entities_df.repartition(3), SECRET),
                    "entity",
                    "surrogate",
                )
            )
            == surrogates
        )


def test_surrogates_depend_on_secret_and_empty_secret_is_rejected(spark):
    text = "write to someone@example.org"
    assert pseudonymise_texts(spark, [text]) != pseudonymise_texts(
        spark, [text], "another secret"
    )
    with pytest.raises(ValueError):
        pseudonymise_texts(spark, [text], "")


def test_handles_edge_case_rows_clean_texts_and_very_long_texts(spark):
    clean_texts = [
        None,
        "",
        "Version 1.2.3.4.5, pi 3.14159265358979323, on 2024-01-15, a12345678901234b. Maria sings.",
    ]
    filler = generate_random_text(1, 200_000) + " " + "a." * 100_000
    texts = [*clean_texts, *[f"{filler} a@example.org"] * 2, "a@example.org"]
    result = with_surrogates(
        with_clashing_columns(documents(spark, texts, [0, 1, 2, 3, 3, None])), SECRET
    )
    *rows, (_, surrogate_email, surrogate_kinds) = sorted_tuples(
        result, "doc_id", "text", "surrogates.kind"
    )
    assert surrogate_email != "a@example.org" and surrogate_kinds == ["email"]
    assert rows == [
        *((doc_id, text, []) for doc_id, text in enumerate(clean_texts)),
        *[(3, f"{filler} {surrogate_email}", ["email"])] * 2,
    ]
    assert_clashing_columns_survive(result)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_replaces_all_identifiers_in_sample_documents(spark, data_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    originals = {
        row["doc_id"]: row["text"] for row in read_records(data_dir, "documents")
    }
    results = collect_column_by_id(pseudonymised_documents(spark, data_dir), "text")
    pairs = {
        pair
        for doc_id in originals
        for pair in zip(
            pii_pattern.findall(originals[doc_id]),
            pii_pattern.findall(results[doc_id]),
            strict=True,
        )
    }
    assert len({value for pair in pairs for value in pair}) == 2 * len(pairs) > 0
    assert all(
        pii_pattern.split(originals[doc_id]) == pii_pattern.split(results[doc_id])
        for doc_id in originals
    )
