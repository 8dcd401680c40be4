"""Tests that pseudonyms are valid, one-to-one, consistent and reversible. All PII here is synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from repovitals.llm import queries
from repovitals.llm.feistel import FeistelCipher
from repovitals.llm.pseudonyms import pseudonymise, restore
from tests.llm import plain_pseudonyms
from tests.llm.support import (
    clashes_are_kept,
    make_corpus,
    records,
    add_conflicting_columns,
)
from tests.support import get_data_folder, get_executed_plan, collect_rows

TEST_KEY = "a key that is made up for the test"


def extract_digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


def is_card(text):
    weighted_digits = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0


def is_iban(text):
    rearranged = (text[4:] + text[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1


def make_date_validator(date_format):
    return lambda text: 1900 <= datetime.strptime(text, date_format).year < 2100


VALID_PII_CASES = [
    ("card", "4111111111111111", is_card),
    ("card", "4111 1111 1111 1111", is_card),
    ("card", "3782-822463-10005", is_card),
    ("phone", "+1 (202) 555-0143", re.compile(r"\+1").match),
    ("phone", "202.555.0143", bool),
    ("phone", "+44 20 7946 0958", re.compile(r"\+44").match),
    ("phone", "+442079460958", re.compile(r"\+44").match),
    (
        "email",
        "Zoé.o_neil+7@mail.example.org",
        re.compile(".*@mail.example.org").fullmatch,
    ),
    ("email", "ZOÉ.O_NEIL+7@MAIL.EXAMPLE.ORG", bool),
    ("date", "2020-02-29", make_date_validator("%Y-%m-%d")),
    ("date", "29.02.2020", make_date_validator("%d.%m.%Y")),
    ("date", "02/29/2020", make_date_validator("%m/%d/%Y")),
    ("date", "February 29, 2020", make_date_validator("%B %d, %Y")),
    ("date", "1 May 1900", make_date_validator("%d %B %Y")),
    ("iban", "GB82 WEST 1234 5698 7654 32", is_iban),
    ("iban", "DE89370400440532013000", is_iban),
    ("ssn", "078-05-1120", re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match),
    ("ipv4", "192.0.2.17", IPv4Address),
]
PII_LOOKALIKES = """4111111111111112 GB83WEST12345698765432 2021-02-29 1899-12-31 666-05-1120 300.1.2.3
    1.2.3.4.5 0.4111111111111111 x4111111111111111 +1234567 me@localhost version 2.0"""


def apply_pii_operator(spark, texts, key=TEST_KEY, operator=pseudonymise, kinds=None):
    return [
        row["text"]
        for row in records(operator(make_corpus(spark, enumerate(texts)), key, kinds))
    ]


def test_feistel_cipher_is_reversible_permutation_of_domain(spark):
    plaintext = F.expr("array(id % 2, id DIV 2 % 7, id DIV 14)")
    encrypted = FeistelCipher(TEST_KEY).permute(
        plaintext, F.lit([2, 7, 10]), F.lit("tweak")
    )
    decrypted = FeistelCipher(TEST_KEY, reverse=True).permute(
        encrypted, F.lit([2, 7, 10]), F.lit("tweak")
    )
    original, permuted, restored = zip(
        *collect_rows(spark.range(140).select(plaintext, encrypted, decrypted))
    )
    assert sorted(permuted) == sorted(original) and restored == original
    assert sum(a == b for a, b in zip(original, permuted)) < 10


def test_pseudonyms_are_format_preserving_valid_and_consistent_for_each_kind(spark):
    text = "Write to " + "; ".join(value for _, value, _ in VALID_PII_CASES) + "."
    (row,) = records(pseudonymise(make_corpus(spark, [(1, text)]), TEST_KEY))
    detected = [
        (finding["kind"], text[finding["start"] : finding["end"]])
        for finding in row["findings"]
    ]
    assert detected == [(kind, value) for kind, value, _ in VALID_PII_CASES]

    pseudonyms = row["text"].removeprefix("Write to ").removesuffix(".").split("; ")
    for (_, value, is_valid), pseudonym in zip(
        VALID_PII_CASES, pseudonyms, strict=True
    ):
        assert pseudonym != value and is_valid(pseudonym)
        assert shape(pseudonym) == shape(value) or re.search("February|May", value)
    assert extract_digits(pseudonyms[1]) == pseudonyms[0] and extract_digits(
        pseudonyms[3]
    ) == "1" + extract_digits(pseudonyms[4])
    assert (
        extract_digits(pseudonyms[5]) == extract_digits(pseudonyms[6])
        and pseudonyms[7].upper() == pseudonyms[8]
    )
    assert pseudonyms[10] == f"{date.fromisoformat(pseudonyms[9]):%d.%m.%Y}"

    assert (
        apply_pii_operator(spark, [value for _, value, _ in VALID_PII_CASES])
        == pseudonyms
    )
    assert apply_pii_operator(spark, [row["text"]], operator=restore) == [text]
    assert (
        apply_pii_operator(
            spark, [VALID_PII_CASES[0][1]], "another made-up key", kinds=["card"]
        )
        != pseudonyms[:1]
    )


def test_distinct_values_get_distinct_pseudonyms(spark):
    dates = [str(date(1999, 1, 1) + timedelta(n)) for n in range(1000)]
    ip_addresses = [f"1.2.{a}.{b}" for a in range(4) for b in range(256)]
    ssns = [f"{area:03}-01-0001" for area in range(1, 900) if area != 666]
    text = " ".join(dates + ip_addresses + ssns)
    kinds = ["date", "ipv4", "ssn"]
    (pseudonymised,) = apply_pii_operator(spark, [text], kinds=kinds)
    assert len(set(pseudonymised.split())) == len(text.split())
    assert apply_pii_operator(
        spark, [pseudonymised], operator=restore, kinds=kinds
    ) == [text]


def test_adjacent_numbers_do_not_affect_detection_or_pseudonyms(spark):
    card = "4111 1111 1111 1111"
    other_card = "5500-0000-0000-0004"
    cases = [
        ("{} 100 EUR", "BE68 5390 0754 7034"),
        ("{} 2024", "ES9121000418450200051332"),
        ("2024 {}", card),
        ("7001 {} 1226 123", card),
        ("4025 {}", card),
        ("{} {}", card, other_card),
        ("{} {}", card, "2020-02-29"),
        ("300 200 {}", card),
        ("{} 24 hours", "+44 20 7946 0958"),
        ("{} 24 hours", "+49 30 9018 2000"),
        ("call {} now", "202 555 0143"),
        ("born {}", "3/7/1985"),
        ("to {}", "田中@example.org"),
        ("to {}", "ნინო@example.org"),
    ]
    values = [value for _, *args in cases for value in args]
    pseudonymised = apply_pii_operator(
        spark, values + [template.format(*args) for template, *args in cases]
    )
    pseudonym_by_value = dict(zip(values, pseudonymised))
    assert all(value != pseudonym for value, pseudonym in pseudonym_by_value.items())
    assert pseudonymised[len(values) :] == [
        template.format(*map(pseudonym_by_value.get, args)) for template, *args in cases
    ]
    assert re.fullmatch(
        "[一-龥]{2}@example.org", pseudonym_by_value["田中@example.org"]
    )
    # Here the first four groups also pass the Luhn check, so only the card's last group stays exposed.
    assert (
        "4111 1111"
        not in apply_pii_operator(spark, [f"4024 {card}"], kinds=["card"])[0]
    )


@pytest.mark.parametrize("notation", ["%d/%m/%Y", "%m/%d/%Y"])
def test_slash_dates_stay_valid_and_distinct_in_day_first_and_month_first_formats(
    spark, notation
):
    text = " ".join(
        format(date(1950, 1, 1) + timedelta(n), notation) for n in range(18_262)
    )
    (pseudonymised,) = apply_pii_operator(spark, [text], kinds=["date"])
    assert len(set(pseudonymised.split())) == 18_262 and all(
        map(make_date_validator(notation), pseudonymised.split())
    )
    assert apply_pii_operator(
        spark, [pseudonymised], operator=restore, kinds=["date"]
    ) == [text]


def test_handles_edge_case_rows(spark):
    long_text = "a" * 300_000 + " " + "1" * 300_000 + " filler" * 50_000 + " 192.0.2.17"
    rows = [
        (1, None),
        (2, ""),
        (3, PII_LOOKALIKES),
        (None, "192.0.2.17"),
        (None, "192.0.2.17"),
    ]
    docs = add_conflicting_columns(
        make_corpus(spark, [*rows, (4, long_text)]), "findings"
    )
    result_df = pseudonymise(docs, TEST_KEY)
    result_rows = records(result_df)
    assert [row["n_findings"] for row in result_rows] == [0, 0, 0, 1, 1, 1]
    *unchanged, first_ip, second_ip, long_output = [row["text"] for row in result_rows]
    assert (
        unchanged == [None, "", PII_LOOKALIKES]
        and first_ip == second_ip != "192.0.2.17"
    )
    assert long_output == long_text.replace("192.0.2.17", first_ip) and all(
        map(clashes_are_kept, result_rows)
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(result_df))


def test_handles_empty_corpus_and_rejects_invalid_arguments(spark):
    assert apply_pii_operator(spark, [], kinds=["ipv4"]) == []
    for key, kinds in (("", None), (TEST_KEY, ["name"]), (TEST_KEY, [])):
        with pytest.raises(ValueError, match="must"):
            apply_pii_operator(spark, [], key, kinds=kinds)


def test_query_replaces_only_pii(spark):
    folder = get_data_folder("sf0.01")
    texts = dict(
        collect_rows(
            queries.read_table(spark, folder, "documents").select("doc_id", "text")
        )
    )
    pii_pattern = re.compile(
        r"[\w.]+@|\d+\.\d+\.\d+\.\d+|\+1 \(\d+\) \d+-\d+|\b\d{16}\b"
    )
    for row in records(queries.pseudonymised_documents(spark, folder)):
        original = texts.pop(row["doc_id"])
        pii_values = [
            value
            for value in pii_pattern.findall(original)
            if not value.isdigit() or is_card(value)
        ]
        assert row["n_findings"] == len(pii_values) and not any(
            v in row["text"] for v in pii_values
        )
        assert pii_pattern.sub("", row["text"]) == pii_pattern.sub("", original)
        assert row["text"] == plain_pseudonyms.pseudonymise_text(
            original, queries.DEMO_SECRET
        )
    assert not texts
