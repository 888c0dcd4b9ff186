"""Tests for format-preserving pseudonymization. All keys, numbers and addresses are synthetic."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, floor, lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support import assert_rows, collect_rows
from wattmix.llm import queries
from wattmix.llm.corpus import read_documents
from wattmix.llm.feistel import FeistelCipher
from wattmix.llm.pseudonyms import pseudonymize, depseudonymize
from wattmix.sources.scratch import materialize

KEY = "a made-up key"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+12025550143": "phone",
    "+44 20 7946 0958": "phone",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "899-99-9999": "ssn",
    "192.0.2.44": "ip",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "2099-12-31": "date",
    "Ana.Lima+7@mail.example.com": "email",
    "josé@example.org": "email",
}
NON_PII_SAMPLES = """
    4111111111111112 41111111111111110000 a4111111111111111 0.4111111111111111 666-45-6789
    123-00-6789 256.1.1.1 1.2.3.4.5 1983-02-29 1899-12-31 13/13/1984 0000-00-00 +1-23 user@host
    GB83WEST12345698765432 2.0 12345""".split()


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(text):
    return re.sub(r"\d", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


@pytest.fixture(scope="module")
def notes(spark):
    values = [*PII_SAMPLES, *NON_PII_SAMPLES]
    return documents(
        spark, [(n, f"See ({v}), or {v}.", v, "web") for n, v in enumerate(values)]
    )


@pytest.fixture(scope="module")
def rewritten(notes):
    return materialize(pseudonymize(notes, KEY), "test")


@pytest.fixture(scope="module")
def pseudonym_of(rewritten):
    return {
        row.lang: row.pseudonyms[0].value
        for row in rewritten.collect()
        if row.pseudonyms
    }


def test_feistel_cipher_is_an_invertible_permutation(spark):
    symbols = array(col("id") % 3, floor(col("id") / 3) % 7, floor(col("id") / 21))
    radices, tweak = lit([3, 7, 10]), lit("t")
    df = spark.range(210).select(symbols.alias("old"))
    df = df.withColumn("new", FeistelCipher(KEY).permute(col("old"), radices, tweak))
    df = df.withColumn(
        "back", FeistelCipher(KEY, inverse=True).permute(col("new"), radices, tweak)
    )
    original, encrypted, decrypted = zip(*df.collect())
    assert sorted(encrypted) == sorted(original) and decrypted == original
    assert sum(before == after for before, after in zip(original, encrypted)) < 8


def test_replaces_pii_in_place_and_preserves_non_pii(rewritten, pseudonym_of):
    assert pseudonym_of.keys() == PII_SAMPLES.keys()
    assert all(
        new != old and shape(new) == shape(old) for old, new in pseudonym_of.items()
    )
    for row in rewritten.collect():
        value = pseudonym_of.get(row.lang, row.lang)
        assert row.text == f"See ({value}), or {value}."
        assert all(
            pseudonym.kind == PII_SAMPLES[row.lang] for pseudonym in row.pseudonyms
        )


def test_pseudonyms_are_valid_and_consistent_across_formats(pseudonym_of):
    def pseudonym_digits(value):
        return re.sub(r"\D", "", pseudonym_of[value])

    assert all(
        passes_luhn(pseudonym_of[v])
        for v, kind in PII_SAMPLES.items()
        if kind == "card"
    )
    assert pseudonym_digits("4111111111111111") == pseudonym_digits(
        "4111 1111 1111 1111"
    )
    assert (
        pseudonym_digits("+1 (202) 555-0143")
        == pseudonym_digits("+12025550143")
        == "1" + pseudonym_digits("202.555.0143")
    )
    iban = pseudonym_of["GB82WEST12345698765432"]
    assert iban == pseudonym_of["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    day = date.fromisoformat(pseudonym_of["1984-02-29"])
    assert datetime.strptime(pseudonym_of["29.02.1984"], "%d.%m.%Y").date() == day
    assert datetime.strptime(pseudonym_of["02/29/1984"], "%m/%d/%Y").date() == day


def test_depseudonymize_restores_text_only_with_correct_key(notes, rewritten):
    assert_rows(depseudonymize(rewritten, KEY), collect_rows(notes))
    wrong_key_rows = set(collect_rows(depseudonymize(rewritten, "another key")))
    assert len(wrong_key_rows & set(collect_rows(notes))) == len(NON_PII_SAMPLES)


def test_preserves_edge_case_rows_and_replaces_pii_at_end_of_long_text(spark):
    long_text = generate_text(9, 100_000) + " 13/01/2001 2001-01-13T10:00"
    actual = pseudonymize(
        documents(spark, [*EDGE_CASE_ROWS, (77, long_text)]), KEY, day_first=True
    ).collect()
    assert sorted(
        (row[:5] for row in actual if row.pseudonyms == []), key=repr
    ) == sorted(make_document_rows(EDGE_CASE_ROWS), key=repr)
    (changed_row,) = [row for row in actual if row.pseudonyms]
    day = date.fromisoformat(changed_row.pseudonyms[1].value)
    assert changed_row.text == f"{generate_text(9, 100_000)} {day:%d/%m/%Y} {day}T10:00"


def test_replaces_all_pii_in_sample_corpus(spark, medium_dir):
    pii_pattern = re.compile(
        r"\S+@\w\S+|\b4\d{15}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+"
    )
    before = dict(read_documents(spark, medium_dir).select("doc_id", "text").collect())
    after = queries.pseudonymized_documents(spark, medium_dir).collect()
    assert len(after) == len(before) and sum(row.n_replaced for row in after) > 50
    for row in after:
        pii_values = pii_pattern.findall(before[row.doc_id])
        assert not any(value in row.text for value in pii_values)
        assert shape(row.text) == shape(before[row.doc_id])
        assert (row.text == before[row.doc_id]) == (row.n_replaced == 0)
