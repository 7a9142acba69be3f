"""Tests for PII pseudonymization. All names, numbers and credentials are synthetic."""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import re
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from crewbalance.llm.feistel import ROUNDS, permute
from crewbalance.llm.pseudonyms import pseudonymize
from crewbalance.llm.queries import (
    SECRET_CONFIG_KEY,
    load_documents,
    pseudonymized_documents,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

PII_SAMPLES = {
    "email": ["ada.lovelace+7@mail3.example.com", "éloïse_88@Example.org"],
    "secret": [
        "password=e3b3ed3cc8548923d6",
        'token = "0641917ea4e9feb9cda83477"',
        "AKIA" + "MADEUP0FOR0TESTS",
    ],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "social_security": ["078-05-1120", "667-01-0001"],
    "date": [
        "1984-02-29",
        "29.02.1984",
        "29/02/1984",
        "02/29/1984",
        "1900-01-01",
        "2099-12-31",
    ],
    "ip_address": ["192.0.2.17", "0.0.0.0", "255.255.10.9"],
    "phone": [
        "+1 (415) 555-0134",
        "415-555-0134",
        "(415) 555-0134",
        "+14155550134",
        "+44 20 7946 0958",
    ],
}
NON_PII_SAMPLES = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00",
    "666-12-3456",
    "078-00-1120",
    "1985-02-29",
    "13/13/2001",
    "256.1.1.1",
    "version 1.2.3.4.5",
    "0.4111111111111111",
    "the token = something",
    "a@b",
    "+1 2",
    "in 1984, 12345",
    "31/4/1985",
    "0.1.1990",
    "1985/13/7",
    "29-2-1900",
    "1.1.2.1990",
    "3/7-1985",
    "12:30:45",
    "00:1a:2b:3c:4d:5e",
    "1:2:3:4:5:6:7:8:9",
    "2001:db8::1::2",
    "2001:db8::12345",
    "Face::add",
    "std::abc",
    "x[::2]",
    "x[1::2]",
    "a :: b",
]


def is_luhn_valid(number: str) -> bool:
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def run_pseudonymization(spark, texts: list[str], secret: str = "one") -> dict:
    rows = pseudonymize(
        documents(spark, make_document_rows(texts, 0)), secret
    ).collect()
    return {texts[row.doc_id]: row for row in rows}


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    results = run_pseudonymization(
        spark, [value for values in PII_SAMPLES.values() for value in values]
    )
    for kind, values in PII_SAMPLES.items():
        for row in map(results.get, values):
            assert list(map(tuple, row.pii)) == [(kind, row.text.removesuffix('"'))]
    return {value: row.text for value, row in results.items()}


def test_feistel_network_is_a_permutation_and_matches_reference(spark):
    def reference_permute(digits: list[int]) -> list[int]:
        for round_number in range(1, ROUNDS + 1):
            seed = hashlib.sha256(
                f"k|{round_number}|[7, 10, 3]|{digits[1 - round_number % 2 :: 2]}".encode()
            ).hexdigest()
            for position in range(round_number % 2, 3, 2):
                shift = int(
                    hashlib.sha256(f"{seed}|{position}".encode()).hexdigest()[:15], 16
                )
                digits[position] = (digits[position] + shift) % (7, 10, 3)[position]
        return digits

    domain = [list(digits) for digits in product(range(7), range(10), range(3))]
    pairs = (
        create_df(spark, "d array<int>", zip(domain))
        .select("d", permute(col("d"), lit([7, 10, 3]), "k"))
        .collect()
    )
    assert sorted(permuted for _, permuted in pairs) == domain
    assert all(permuted == reference_permute(digits) for digits, permuted in pairs)


def test_pseudonyms_differ_from_originals_and_preserve_format(pseudonyms):
    assert all(
        pseudonym != original and shape(pseudonym) == shape(original)
        for original, pseudonym in pseudonyms.items()
    )
    assert re.fullmatch('token = "[0-9a-f]+"', pseudonyms[PII_SAMPLES["secret"][1]])


def test_pseudonyms_pass_validation(spark, pseudonyms):
    assert all(is_luhn_valid(pseudonyms[card]) for card in PII_SAMPLES["card"])
    assert all(
        ipaddress.ip_address(pseudonyms[address]).version == 4
        for address in PII_SAMPLES["ip_address"]
    )
    for iban in (pseudonyms[value].replace(" ", "") for value in PII_SAMPLES["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(
        len(row.pii) == 1
        for row in run_pseudonymization(spark, list(pseudonyms.values())).values()
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    dates_with_formats = zip(
        PII_SAMPLES["date"], ("%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y", "%m/%d/%Y")
    )
    assert (
        len(
            {
                dt.datetime.strptime(pseudonyms[value], date_format)
                for value, date_format in dates_with_formats
            }
        )
        == 1
    )
    assert (
        len({re.sub(r"\D", "", pseudonyms[value]) for value in PII_SAMPLES["card"][:2]})
        == 1
    )
    assert (
        len(
            {
                re.sub(r"\D", "", pseudonyms[value])[-10:]
                for value in PII_SAMPLES["phone"][:4]
            }
        )
        == 1
    )


def test_detects_dates_with_any_separator_and_optional_zero_padding(spark):
    date_formats = (
        "{0.year} {0.month} {0.day}",
        "{0:%Y %m %d}",
        "{0.day} {0.month} {0.year}",
        "{0:%d %m %Y}",
    )

    def format_date_variants(date: dt.date) -> str:
        month_first = (
            ("{0.month} {0.day} {0.year}", "{0:%m %d %Y}") if date.day > 12 else ()
        )
        variants = (
            date_format.format(date).replace(" ", separator)
            for date_format in (*date_formats, *month_first)
            for separator in "-./"
        )
        return ", ".join([str(date), *variants])

    texts = [
        format_date_variants(dt.date(1984, 1, 1) + dt.timedelta(days))
        for days in range(366)
    ]
    for original, row in run_pseudonymization(spark, texts).items():
        assert row.text == format_date_variants(dt.date.fromisoformat(row.text[:10]))
        assert shape(row.text) == shape(original) and len(row.pii) == len(
            original.split()
        )
    results = run_pseudonymization(
        spark, ["3/7/1985", "1.2.1990", "1985/03/07", "07-03-1985"]
    )
    assert all(row.text != original for original, row in results.items())


def test_detects_ipv6_addresses_in_any_notation(spark, pseudonyms):
    equivalent_addresses = [
        "2001:db8::8a2e:370:7334",
        "2001:0DB8:0000:0000:0000:8A2E:0370:7334",
        "2001:db8:0:0:0:8a2e:370:7334",
    ]
    addresses = [
        *equivalent_addresses,
        "2001:db8::",
        "fe80::1",
        "::ffff:192.0.2.17",
        "1:2:3:4:5:6:7::",
        "::2:3:4:5:6:7:8",
    ]
    templates = ("From {}.", "host[{}]:443", "IPv6:{}", "{}/64")
    phone_record = "12::415-555-0134"
    results = run_pseudonymization(
        spark,
        [
            phone_record,
            *addresses,
            *(
                template.format(original)
                for template in templates
                for original in addresses
            ),
        ],
    )
    for original in addresses:
        pseudonym = results[original].text
        assert (
            pseudonym != original
            and shape(pseudonym) == shape(original)
            and ipaddress.ip_address(pseudonym).version == 6
        )
        assert list(map(tuple, results[original].pii)) == [("ip_address", pseudonym)]
        assert [results[template.format(original)].text for template in templates] == [
            template.format(pseudonym) for template in templates
        ]
    assert (
        len(
            {
                ipaddress.ip_address(results[original].text)
                for original in equivalent_addresses
            }
        )
        == 1
    )
    assert results["::ffff:192.0.2.17"].text.endswith(pseudonyms["192.0.2.17"])
    assert results[phone_record].text == "12::" + pseudonyms["415-555-0134"]


def test_pseudonyms_are_consistent_across_documents_and_preserve_surrounding_text(
    spark, pseudonyms
):
    templates = ["{}.", "See ({}), or\n{}!", "{} {}", generate_text(1, 20_000) + " {}"]
    expected = {
        template.replace("{}", original): template.replace("{}", pseudonym)
        for template in templates
        for original, pseudonym in pseudonyms.items()
    }
    assert {
        text: row.text
        for text, row in run_pseudonymization(spark, list(expected)).items()
    } == expected


def test_different_secret_produces_different_pseudonyms(spark, pseudonyms):
    assert all(
        row.text != pseudonyms[value]
        for value, row in run_pseudonymization(spark, list(pseudonyms), "two").items()
    )


def test_pseudonyms_do_not_collide(spark):
    values = [str(dt.date(2000, 1, 1) + dt.timedelta(days)) for days in range(1500)]
    values += [f"{a}.{b}.{c}.1" for a, b, c in product(range(10), repeat=3)]
    assert len(
        {row.text for row in run_pseudonymization(spark, values).values()}
    ) == len(values)


def test_edge_case_rows_and_non_pii_are_unchanged(spark):
    rows = make_edge_case_rows() + make_document_rows(
        [*NON_PII_SAMPLES, "a." * 50_000, "1" * 100_000, "token=" * 20_000]
    )
    results = pseudonymize(
        with_conflicting_columns(documents(spark, rows), "pii", "findings"), "one"
    ).collect()
    assert_same_rows((row[:3] for row in results), rows)
    assert all(row.pii == [] for row in results)
    assert_conflicting_columns_preserved(results)


def test_query_replaces_all_emails_phone_numbers_and_ip_addresses(
    spark, sample, set_conf
):
    set_conf(SECRET_CONFIG_KEY, "one")
    texts = {doc.doc_id: doc.text for doc in load_documents(spark, sample).collect()}
    for row in pseudonymized_documents(spark, sample).collect():
        pii_values = re.findall(
            r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+", texts[row.doc_id]
        )
        assert not any(
            value in row.text for value in pii_values
        ) and row.n_replaced >= len(pii_values)
        assert (row.text == texts[row.doc_id]) == (row.n_replaced == 0)


def test_handles_empty_input(spark):
    assert pseudonymize(documents(spark, []), "one").collect() == []
