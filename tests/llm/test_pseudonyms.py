"""All PII and keys in this module are synthetic test data."""

from __future__ import annotations

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    make_documents_df,
)
from tidemill.llm.feistel import FeistelCipher
from tidemill.llm.pseudonyms import pseudonymize


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def passes_mod_97(iban: str) -> bool:
    normalized = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
        % 97
        == 1
    )


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


DATES = {
    "2024-02-29": "%Y-%m-%d",
    "02/29/2024": "%m/%d/%Y",
    "29.02.2024": "%d.%m.%Y",
    "February 29, 2024": "%B %d, %Y",
}
DATES |= {
    "29/2/2024": "%d/%m/%Y",
    "Feb 29, 2024": "%b %d, %Y",
    "29 Feb 2024": "%d %b %Y",
}
PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "3782 822463 10005",
    ]
    + [
        number
        for number in map(str, range(5 * 10**15, 5 * 10**15 + 600))
        if passes_luhn(number)
    ],
    "iban": [
        "GB82WEST12345698765432",
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
        "BE68 5390 0754 7034",
    ],
    "ssn": [
        "001-01-0001",
        "899-99-9999",
        *[f"{area}-45-6789" for area in range(600, 700) if area != 666],
    ],
    "phone": ["+1 (212) 555-0142", "212.555.0142", "+44 20 7946 0958"],
    "ipv4": ["0.0.0.0", "255.255.255.255", *[f"192.0.2.{host}" for host in range(60)]],
    "date": [*DATES, *[str(date(1999, 12, 1) + timedelta(days)) for days in range(60)]],
    "email": ["Jo.Doe+7@Example.org", "jo.doe+7@example.org", "andré@bücher.example"],
}
NON_PII_TEXTS = [
    *EDGE_CASE_TEXTS,
    "4111111111111112, x4111111111111111 and GB83WEST12345698765432",
    "666-12-3456 000-12-3456 123-00-4567 256.1.1.1 1.2.3.4.5 2023-02-29 13/13/2020",
    "Version 2.0 costs 1,234.56 @ 7% in 1999; see 12345678.",
    "2001 2002 2003 2004 2005",
]
# PII values adjacent to text that could be mistaken for part of a match.
PII_IN_CONTEXT = {
    "{} BIC ABCDBEBB": ["BE68 5390 0754 7034"],
    "{} 250 EUR": ["BE68 5390 0754 7034"],
    "in 2024 {} was used": ["4111 1111 1111 1111"],
    "ref AB12 {} 1225": ["4111 1111 1111 1111"],
    "room AB12 2024 2025 {}": ["212.555.0142"],
    "2024 {} {} {}": ["4111 1111 1111 1111", "4111 1111 1111 1111", "2024-02-29"],
    "{} {}": ["4111 1111 1111 1111", "3782 822463 10005"],
    "{} {}.": ["4111 1111 1111 1111", "4111111111111111"],
    "2001 " * 20_000 + "{}": ["4111 1111 1111 1111"],
}
PII_SENTENCE = "Mail <jo.doe+7@example.org>,\n+1 (212) 555-0142 4111111111111111 at 2024-02-29T10:00 from 192.0.2.1."


@pytest.fixture(scope="module")
def hidden(spark) -> dict:
    """Map each input text above to its pseudonymized text and the PII kinds that were replaced."""
    texts = [*NON_PII_TEXTS, PII_SENTENCE, "filler " * 200_000 + PII_SENTENCE]
    texts += [template.format(*values) for template, values in PII_IN_CONTEXT.items()]
    texts += [value for kind_values in PII_VALUES.values() for value in kind_values]
    result_df = pseudonymize(make_documents_df(spark, enumerate(texts)), "key one")
    return {
        texts[doc_id]: (text, kinds)
        for doc_id, text, kinds in collect_and_check_passthrough(
            result_df, "doc_id", "text", "replaced"
        )
    }


@pytest.mark.parametrize("kind", PII_VALUES)
def test_pseudonyms_are_unique_and_preserve_format(hidden, kind):
    pseudonyms = [hidden[value][0] for value in PII_VALUES[kind]]
    assert all(
        hidden[value][1] == [kind] and hidden[value][0] != value
        for value in PII_VALUES[kind]
    )
    assert len(set(pseudonyms)) == len(pseudonyms)
    validators = {
        "card": passes_luhn,
        "iban": passes_mod_97,
        "ssn": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
        "ipv4": ipaddress.IPv4Address,
    }
    assert all(map(validators.get(kind, bool), pseudonyms))
    if kind not in ("ipv4", "date"):
        assert list(map(shape, pseudonyms)) == list(map(shape, PII_VALUES[kind]))


def test_pseudonyms_are_consistent_across_formats(hidden):
    for kind in ("card", "iban", "phone", "email"):
        first, second = (
            re.sub(r"\W", "", hidden[value][0].lower())
            for value in PII_VALUES[kind][:2]
        )
        assert first.endswith(second)
    assert (
        len(
            {
                datetime.strptime(hidden[value][0], date_format)
                for value, date_format in DATES.items()
            }
        )
        == 1
    )
    assert all(
        date.fromisoformat(hidden[day][0]).year // 100 == int(day[:2])
        for day in PII_VALUES["date"][len(DATES) :]
    )


def test_replaces_pii_in_place_in_short_and_long_texts(hidden):
    expected = PII_SENTENCE
    for value in (
        "jo.doe+7@example.org",
        "+1 (212) 555-0142",
        "4111111111111111",
        "2024-02-29",
        "192.0.2.1",
    ):
        expected = expected.replace(value, hidden[value][0])
    assert hidden[PII_SENTENCE] == (
        expected,
        ["email", "phone", "card", "date", "ipv4"],
    )
    assert (
        hidden["filler " * 200_000 + PII_SENTENCE][0] == "filler " * 200_000 + expected
    )


def test_detects_pii_next_to_similar_text(hidden):
    for template, values in PII_IN_CONTEXT.items():
        assert hidden[template.format(*values)][0] == template.format(
            *[hidden[value][0] for value in values]
        )


def test_non_pii_text_is_unchanged(hidden):
    assert [hidden[text] for text in NON_PII_TEXTS] == [
        (text, []) for text in NON_PII_TEXTS
    ]


def test_handles_different_key_kind_filter_duplicates_and_empty_input(spark, hidden):
    df = make_documents_df(spark, [(None, "192.0.2.1 2024-02-29")] * 2)
    first, second = collect_and_check_passthrough(
        pseudonymize(df, "key two", kinds=["ipv4"]), "doc_id", "text", "replaced"
    )
    assert first == second and first[1].endswith(" 2024-02-29")
    assert first[1].split()[0] not in ("192.0.2.1", hidden["192.0.2.1"][0])
    assert (
        pseudonymize(make_documents_df(spark, []), "key two", kinds=["ssn"]).collect()
        == []
    )


def test_number_and_symbol_feistel_networks_are_permutations(spark):
    cipher = FeistelCipher("key")
    text_col = F.expr("concat(id % 10, '-', char(97 + id DIV 10))")
    permuted_cols = cipher.permute_number(
        F.col("id"), 20, 13, F.lit("t")
    ), cipher.permute_symbols(text_col, F.lit("t"))
    texts, numbers, symbols = zip(
        *spark.range(260).select(text_col, *permuted_cols).collect()
    )
    assert sorted(numbers) == list(range(260)) != list(numbers)
    assert sorted(symbols) == sorted(texts) and symbols != texts


def test_physical_plan_has_no_python_udf_or_shuffle(spark):
    result_df = pseudonymize(spark.range(9).selectExpr("string(id) AS text"), "key")
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
