"""Tests for PII pseudonymization. All names, addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import ipaddress
import re

import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.entities import GIVEN_NAMES
from ledgerlake.llm.pii import pseudonymize_pii
from tests.llm.corpora import (
    make_documents,
    preserves_clashing_columns,
    uses_python_udf,
    with_clashing_columns,
)

MENTIONS = {
    "Jo.Doe7@mail.example.com": "email",
    "+1 (555) 555-0123": "phone",
    "+44 20 7946 0958": "phone",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "123-45-6789": "ssn",
    "192.0.2.44": "ipv4",
    "2001:db8::8a2e:370": "ipv6",
    "GB82 WEST 1234 5698 7654 32": "iban",
}
PII_FREE_TEXTS = [
    "Order 4111111111111112 of 2024-01-15 costs 1,234.50 in version 1.2.3.4.5 or 300.1.1.1.",
    "The token is spent. Mary had a lamb. See std::vector at 12:30:45.",
    "\x01 $1 \\ ${lead}",
    "",
    None,
]
PERSON_NAMES_TEXT = (
    "Mary Smithers met Mr. John Jones. Later Smithers thanked JONES, and Mary left."
)
NON_LATIN_TEXT = "Анна Петрова и Иван Петров: иван@пример.example"
SECRETS_TEXT = 'api_key = "0123abcd4567ef89" and Bearer abcDEF123456xyz'
LONG_TEXT = "some words 192.0.2.44, " * 20_000


def shape(text):
    return re.sub(r"\d", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


@pytest.fixture(scope="module")
def replaced(spark):
    texts = [
        *(f"at {mention}, ok" for mention in MENTIONS),
        *PII_FREE_TEXTS,
        PERSON_NAMES_TEXT,
        NON_LATIN_TEXT,
        SECRETS_TEXT,
        LONG_TEXT,
    ]
    texts += ["JO.DOE7@MAIL.EXAMPLE.COM", PERSON_NAMES_TEXT]
    docs = with_clashing_columns(
        make_documents(
            spark, texts, [None] * 3 + [7] * (len(texts) - 3), original=texts
        )
    )
    rows = pseudonymize_pii(docs, "key").collect()
    assert len(rows) == len(texts) and preserves_clashing_columns(rows)
    return {row.original: row for row in rows}


def get_surrogate(replaced, mention):
    return replaced[f"at {mention}, ok"].entities[0].surrogate


@pytest.mark.parametrize("mention", MENTIONS)
def test_surrogate_preserves_mention_format(replaced, mention):
    row = replaced[f"at {mention}, ok"]
    ((start, length, kind, surrogate),) = row.entities
    assert (start, length, kind) == (4, len(mention), MENTIONS[mention])
    assert (
        row.text == f"at {surrogate}, ok"
        and surrogate != mention
        and shape(surrogate) == shape(mention)
    )


def test_surrogates_are_valid(replaced):
    card = get_surrogate(replaced, "4111111111111111")
    assert (
        sum(
            sum(divmod(int(digit) * (2 - pos % 2), 10))
            for pos, digit in enumerate(card)
        )
        % 10
        == 0
    )
    iban = get_surrogate(replaced, "GB82 WEST 1234 5698 7654 32").replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert ipaddress.ip_address(get_surrogate(replaced, "192.0.2.44")).version == 4
    assert (
        ipaddress.ip_address(get_surrogate(replaced, "2001:db8::8a2e:370")).version == 6
    )
    assert get_surrogate(replaced, "+44 20 7946 0958").startswith("+44")


def test_entity_variants_map_to_same_surrogate(replaced):
    assert get_surrogate(replaced, "4111 1111 1111 1111").replace(
        " ", ""
    ) == get_surrogate(replaced, "4111111111111111")
    assert (
        replaced["JO.DOE7@MAIL.EXAMPLE.COM"].text
        == get_surrogate(replaced, "Jo.Doe7@mail.example.com").upper()
    )
    assert replaced[LONG_TEXT].text == LONG_TEXT.replace(
        "192.0.2.44", get_surrogate(replaced, "192.0.2.44")
    )


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    female_name, female_surname, male_name, male_surname = (
        entity.surrogate for entity in replaced[PERSON_NAMES_TEXT].entities[:4]
    )
    assert replaced[PERSON_NAMES_TEXT].text == (
        f"{female_name} {female_surname} met Mr. {male_name} {male_surname}. Later {female_surname} thanked {male_surname.upper()}, and {female_name} left."
    )
    assert (
        female_name in GIVEN_NAMES["latin", "female"]
        and male_name in GIVEN_NAMES["latin", "male"]
    )
    assert not {female_name, female_surname, male_name, male_surname} & {
        "Mary",
        "Smithers",
        "John",
        "Jones",
    }

    female_name, female_surname, male_name, male_surname, email = (
        entity.surrogate for entity in replaced[NON_LATIN_TEXT].entities
    )
    assert (
        female_name in GIVEN_NAMES["cyrillic", "female"]
        and male_name in GIVEN_NAMES["cyrillic", "male"]
    )
    assert re.fullmatch("[А-ЯЁ][а-яё]+ова", female_surname) and re.fullmatch(
        "[А-ЯЁ][а-яё]+ов", male_surname
    )
    assert re.fullmatch(r"[а-яё]{4}@[а-яё]{6}\.example", email)


def test_replaces_credentials_and_preserves_prefixes(replaced):
    text = replaced[SECRETS_TEXT].text
    assert re.fullmatch(r'api_key = "[0-9a-f]{16}" and Bearer \w{15}', text)
    assert "0123abcd4567ef89" not in text and "abcDEF123456xyz" not in text


@pytest.mark.parametrize("text", PII_FREE_TEXTS)
def test_text_without_pii_is_unchanged(replaced, text):
    assert (replaced[text].text, replaced[text].entities) == (text, [])


def test_surrogates_are_unique_and_deterministic_per_key_despite_collisions(spark):
    emails = [f"{name}@{host}.org" for name in "aeiouy" for host in "aeiou"]
    docs = make_documents(spark, emails)

    def collect_surrogates(df, key):
        return [row.text for row in sorted(pseudonymize_pii(df, key).collect())]

    baseline = collect_surrogates(docs, "key")
    assert len(set(baseline)) == len(emails) and not set(baseline) & set(emails)
    assert sum(len(email) == len("a@a.org") for email in baseline) == 6
    assert collect_surrogates(docs.repartition(3), "key") == baseline
    assert collect_surrogates(docs, "other key") != baseline


def test_empty_table(spark):
    assert pseudonymize_pii(make_documents(spark, []), "key").collect() == []


def test_query_replaces_all_emails_without_python_udfs(spark, larger_dir):
    result_df = queries.surrogate_texts(spark, larger_dir)
    email_pattern = re.compile(r"[\w.]+@[\w.]+\w")
    originals = dict(
        spark.read.parquet(f"{larger_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = result_df.collect()
    assert (
        not uses_python_udf(result_df)
        and len(rows) == len(originals)
        and any("email" in row.entity_kinds for row in rows)
    )
    for row in rows:
        assert (row.text == originals[row.doc_id]) == (row.n_entities == 0)
        assert not any(
            email in row.text for email in email_pattern.findall(originals[row.doc_id])
        )
