"""Tests for replacing PII with surrogates. All names, addresses, numbers and keys are fictitious."""

from __future__ import annotations

import hmac
import ipaddress
import re

import pytest
from pyspark.sql.functions import lit

from skyledger.llm.names import SCRIPTS
from skyledger.llm.personal_data import replace_personal_data
from skyledger.llm.queries import read, surrogate_documents
from skyledger.llm.surrogates import hmac_sha256
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_random_text,
    with_conflicting_columns,
)

PII_SAMPLES = {
    "email": "Zed.Quill-7@post.example.org",
    "cyrillic email": "почта@пример.example",
    "ipv4": "203.0.113.42",
    "ipv6": "2001:db8:85a3::8a2e:370:7334",
    "card": "4111 1111 1111 1111",
    "ssn": "219-09-9999",
    "phone": "+1 (212) 555-0147",
    "foreign phone": "+41 22 555 01 47",
    "iban": "GB82 WEST 1234 5698 7654 32",
    "key": "ghp_madeUpForTheTest0123456789",
}


def replaced(spark, texts, key="one key"):
    result_df = replace_personal_data(documents(spark, enumerate(texts)), key)
    assert_no_python_udfs(result_df)
    return [row.text for row in result_df.orderBy("doc_id").collect()]


def shape(text: str) -> str:
    return re.sub(
        "[a-z]",
        "a",
        re.sub("[A-Z]", "A", re.sub("[а-я]", "я", re.sub(r"\d", "9", text))),
    )


def test_surrogates_preserve_format_and_depend_on_key(spark):
    texts = [f"see {entity}, then" for entity in PII_SAMPLES.values()]
    actual = replaced(spark, texts)
    assert list(map(shape, actual)) == list(map(shape, texts))
    assert all(
        len({*versions}) == 3
        for versions in zip(texts, actual, replaced(spark, texts, "other"), strict=True)
    )
    assert replaced(spark, texts[::-1]) == actual[::-1]

    surrogates = {
        kind: text.removeprefix("see ").removesuffix(", then")
        for kind, text in zip(PII_SAMPLES, actual, strict=True)
    }
    assert [
        ipaddress.ip_address(surrogates[kind]).version for kind in ("ipv4", "ipv6")
    ] == [4, 6]
    assert [surrogates[kind][:3] for kind in ("phone", "foreign phone", "key")] == [
        "+1 ",
        "+41",
        "ghp",
    ]
    card_digits = [int(digit) for digit in surrogates["card"].replace(" ", "")]
    assert (
        sum(card_digits[1::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[::2])
    ) % 10 == 0
    iban = surrogates["iban"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_format_variants_of_an_entity_map_to_same_surrogate(spark):
    texts = [
        "zed@post.example",
        "ZED@POST.EXAMPLE",
        "+1 (212) 555-0147",
        "212.555.0147",
    ]
    texts += ["4111-1111-1111-1111", "4111111111111111"]
    email, uppercase_email, phone, dotted_phone, card, plain_card = replaced(
        spark, texts
    )
    assert (uppercase_email, plain_card) == (email.upper(), card.replace("-", ""))
    assert dotted_phone == ".".join(re.findall(r"\d+", phone)[1:])


def test_names_preserve_gender_script_and_coreference(spark):
    texts = ["Anna Quillfeather met Dr. Peter Zumwald. Then Quillfeather left."]
    texts += ["Mrs Quillfeather", "Ms. Zelda Zumwald"]
    passage, titled_name, unlisted_name, russian_name, greek_name = replaced(
        spark, [*texts, "Ольга Выдумкина", "Νίκος Φανταστικός"]
    )
    female_name, female_surname, male_name, male_surname = re.fullmatch(
        r"(\w+) (\w+) met Dr\. (\w+) (\w+)\. Then \2 left\.", passage
    ).groups()
    assert (
        female_name in SCRIPTS["Latin"].female.split()
        and male_name in SCRIPTS["Latin"].male.split()
    )
    assert (
        len(
            {
                female_name,
                female_surname,
                male_name,
                male_surname,
                "Anna",
                "Quillfeather",
                "Peter",
                "Zumwald",
            }
        )
        == 8
    )
    assert titled_name == f"Mrs {female_surname}" and re.fullmatch(
        rf"Ms\. [A-Z][a-z]+ina {male_surname}", unlisted_name
    )
    assert russian_name.split()[0] in SCRIPTS[
        "Cyrillic"
    ].female.split() and re.fullmatch(r"\w+ [А-Я][а-я]+ова", russian_name)
    assert greek_name.split()[0] in SCRIPTS[
        "Greek"
    ].male.split() and greek_name.endswith("ίδης")


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_value_space(spark):
    original_ips = [".".join(f"{number:04d}") for number in range(1111, 5111)]
    surrogate_ips = replaced(spark, original_ips)
    assert len(set(surrogate_ips) - set(original_ips)) == len(original_ips)
    assert all(map(ipaddress.ip_address, surrogate_ips))


def test_handles_edge_case_rows_and_texts_without_pii(spark):
    clean_texts = [
        None,
        "",
        "Version 1.2.3.4.5 of 2026-12-01 has 300.1.1.1 items.",
        "The Public License, Anna said.",
    ]
    clean_texts += ["key = short"]
    long_text = (
        f"{make_random_text(1, 200_000)} token = 'madeup0123456789abcdef' "
        + "zed@post.example " * 3000
    )
    rows = [*((None, text) for text in clean_texts), (1, long_text), (1, long_text)]
    result = (
        replace_personal_data(with_conflicting_columns(documents(spark, rows)), "key")
        .orderBy("doc_id")
        .collect()
    )
    assert {(row.text, row.n_replaced) for row in result[:-2]} == {
        (text, 0) for text in clean_texts
    }
    assert result[-1] == result[-2] and result[-1].n_replaced == 3001
    assert shape(result[-1].text) == shape(long_text) and not re.search(
        "madeup0123|zed@post", result[-1].text
    )
    assert_conflicting_columns_preserved(result)
    assert replace_personal_data(documents(spark, []), "key").count() == 0


@pytest.mark.parametrize("key", ["short", "long " * 30])
def test_hmac_sha256_matches_stdlib(spark, key):
    actual = spark.range(1).select(hmac_sha256(key, lit("é"))).first()[0]
    assert actual == hmac.digest(key.encode(), "é".encode(), "sha256").hex()


def test_replaces_pii_in_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\d{16}|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|[0-9a-fA-F]{40}"
    )
    pseudonymized_texts = dict(
        surrogate_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    for row in read(spark, data_dir, "documents").collect():
        entities = re.findall(pii_pattern, row.text)
        assert (pseudonymized_texts[row.doc_id] == row.text) == (not entities)
        assert not any(entity in pseudonymized_texts[row.doc_id] for entity in entities)
