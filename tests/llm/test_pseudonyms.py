"""Tests for pseudonymization. All PII values and secrets are synthetic."""

import ipaddress
import re
from datetime import date, datetime
from functools import partial

import pytest

from creditloom.llm.feistel import FeistelCipher
from creditloom.llm.personal_formats import PII_FORMATS
from creditloom.llm.pseudonyms import derive_corpus_secret, pseudonymize, depseudonymize
from tests.llm.corpora import LONG_TEXT, assert_rows_preserved
from tests.support import get_physical_plan, collect_sorted_rows

SECRET = "made-up secret"
PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "ssn": ["219-09-9999"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958"],
    "ipv4": ["192.0.2.17"],
    "date": [
        "2000-02-29",
        "02/29/2000",
        "29.02.2000",
        "29/02/2000",
        "29 Feb 2000",
        "3/7/1985",
        "MARCH 7, 1985",
    ],
    "email": [
        "Jo.Doe+7@mail.example.com",
        "jo.doe+7@mail.example.com",
        "zoë.9@example.org",
    ],
}
PII_NEAR_MISSES = (
    "4111111111111112 GB83WEST12345698765432 666-09-9999 192.0.2.256 1.2.3.4.5 2001-02-29 "
    "0.4111111111111111 x4111111111111111 Version 2.0. @home February 30, 2000; 3th May 2000; Maybe 3, 2000"
)


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def digits(value):
    return re.sub(r"\D", "", value)


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_cipher_is_reversible_permutation(size):
    cipher = FeistelCipher(SECRET)
    ciphertexts = [cipher.permute(plaintext, size, "t") for plaintext in range(size)]
    assert (
        sorted(ciphertexts)
        == [
            cipher.permute(ciphertext, size, "t", backward=True)
            for ciphertext in ciphertexts
        ]
        == list(range(size))
    )


def test_cipher_output_depends_on_secret_and_tweak():
    assert (
        len(
            {
                FeistelCipher(secret).permute(5, 10**9, tweak)
                for secret in "ab"
                for tweak in "xy"
            }
        )
        == 4
    )
    with pytest.raises(ValueError):
        FeistelCipher("")


def test_pseudonyms_are_valid_format_preserving_and_consistent(documents):
    originals = [
        (kind, value) for kind, values in PII_VALUES.items() for value in values
    ]
    docs = documents(*(f"𝔘 {value}, again ({value})." for _, value in originals))
    pseudonymized_df = pseudonymize(docs, SECRET)
    pseudonyms = {kind: [] for kind in PII_VALUES}
    for (kind, value), row in zip(
        originals, pseudonymized_df.orderBy("doc_id").collect(), strict=True
    ):
        first, second = (
            row.text[span.start : span.end]
            for span in row.pseudonyms
            if span.kind == kind
        )
        assert (
            row.text == f"𝔘 {first}, again ({first})."
            and first == second != value
            and shape(first) == shape(value)
        )
        pseudonyms[kind].append(first)

    for card_number in map(digits, pseudonyms["card"]):
        assert (
            sum(
                sum(divmod(int(d) * (1 + i % 2), 10))
                for i, d in enumerate(reversed(card_number))
            )
            % 10
            == 0
        )
    for iban in pseudonyms["iban"]:
        assert (
            int(
                "".join(
                    str(int(char, 36)) for char in iban[4:].replace(" ", "") + iban[:4]
                )
            )
            % 97
            == 1
        )
    ipaddress.ip_address(pseudonyms["ipv4"][0])
    assert pseudonyms["date"][1:3] == [
        date.fromisoformat(pseudonyms["date"][0]).strftime(fmt)
        for fmt in ("%m/%d/%Y", "%d.%m.%Y")
    ]
    assert pseudonyms["date"][4] == date.fromisoformat(pseudonyms["date"][0]).strftime(
        "%d %b %Y"
    )
    assert digits(pseudonyms["card"][0]) == digits(pseudonyms["card"][1]) and digits(
        pseudonyms["phone"][0]
    ) == "1" + digits(pseudonyms["phone"][1])
    assert pseudonyms["email"][0].lower() == pseudonyms["email"][1]
    assert (
        collect_sorted_rows(depseudonymize(pseudonymized_df, SECRET))
        == collect_sorted_rows(docs)
        != collect_sorted_rows(depseudonymize(pseudonymized_df, "another"))
    )


@pytest.mark.parametrize(
    "layout",
    ["%-m/%-d/%Y", "%-d.%-m.%Y", "%B %-d, %Y", "%b. %-d %Y", "%d-%b-%Y", "%-d %B %Y"],
)
def test_every_day_of_year_maps_to_valid_date_in_same_format(layout):
    permute = FeistelCipher(SECRET).permute_fields
    rewrite = PII_FORMATS["date"][1]
    for day_offset in range(366):
        value = date.fromordinal(date(2000, 1, 1).toordinal() + day_offset).strftime(
            layout
        )
        pseudonym = rewrite(value, permute)
        assert re.fullmatch(PII_FORMATS["date"][0], value) and shape(
            pseudonym
        ) == shape(value)
        parse_format = layout.replace("%B", "%b") if "May" in value else layout
        assert (
            1900
            <= datetime.strptime(pseudonym, parse_format.replace("%-", "%")).year
            < 2100
        )
        assert rewrite(pseudonym, partial(permute, backward=True)) == value


def test_date_pseudonyms_use_correct_ordinal_suffix():
    ordinal_date_pattern = (
        r"([23]?1st|2?2nd|2?3rd|(2?[4-9]|1\d|[23]0)th) of [A-Z][a-z]{3} \d{4}"
    )
    for value in (
        f"{day} of June {year}"
        for day in ("1st", "12th", "23rd")
        for year in range(1950, 1990)
    ):
        assert re.fullmatch(
            ordinal_date_pattern,
            PII_FORMATS["date"][1](value, FeistelCipher(SECRET).permute_fields),
        )


def test_detects_adjacent_pii_values_at_end_of_long_text(documents):
    values = "192.0.2.17 4111111111111111 +1 (202) 555-0143 4111111111111111 2000-02-29T10:00"
    docs = documents(f"{LONG_TEXT} {'1' * 50_000} {'a.' * 50_000} {values}")
    assert [
        span.kind for span in pseudonymize(docs, SECRET).first().pseudonyms
    ] == "ipv4 card phone card date".split()
    assert [
        span.kind for span in pseudonymize(docs, SECRET, ["date"]).first().pseudonyms
    ] == ["date"]


def test_near_misses_invalid_utf8_and_edge_case_rows_are_unchanged(
    spark, documents, odd_documents
):
    assert collect_sorted_rows(
        pseudonymize(documents(PII_NEAR_MISSES), SECRET).select("text", "pseudonyms")
    ) == [(PII_NEAR_MISSES, [])]
    invalid_utf8_df = spark.sql("SELECT string(X'FF2031') AS text")
    assert (
        pseudonymize(invalid_utf8_df, SECRET).selectExpr("hex(text)").first()[0]
        == "FF2031"
    )
    pseudonymized_df = pseudonymize(odd_documents, SECRET)
    assert "Exchange" not in get_physical_plan(pseudonymized_df)
    assert_rows_preserved(pseudonymized_df, odd_documents, "pseudonyms")
    assert pseudonymize(documents(), derive_corpus_secret(documents())).count() == 0


def test_derived_secret_depends_only_on_text_content(documents):
    original, reordered, changed = (
        derive_corpus_secret(documents(*texts)) for texts in ("ab", "ba", "ac")
    )
    assert original == reordered != changed
