"""All PII in this file is synthetic test data."""

import re
import unicodedata
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from reelsift.llm import jobs, pii
from reelsift.llm.feistel import FeistelCipher
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    documents,
    make_edge_case_docs,
    generate_text,
)

KEY = b"made-up key"
FORWARD = FeistelCipher(KEY)
BACKWARD = FeistelCipher(KEY, inverse=True)

PII_SAMPLES = {
    "email": [
        "Jo.Doe81@mail7.example.com",
        "zoé+x@example.org",
        "Иван@почта.com",
        "用户@例子.公司",
    ],
    "iban": [
        "DE89370400440532013000",
        "GB82 WEST 1234 5698 7654 32",
        "FR14 2004 1010 0505 0001 3M02 606",
    ],
    "card": ["4111111111111111", "5555-5555-5555-4444", "3782 822463 10005"],
    "ssn": ["219-09-9999"],
    "phone": [
        "+1 (136) 555-0179",
        "202.555.0143",
        "+44 20 7946 0958",
        "+44 (0)20 7946 0958",
    ],
    "ipv4": ["192.0.2.17"],
    "date": [
        "1959-03-07",
        "3/7/1959",
        "25/12/1999",
        "07.03.1959",
        "07-Mar-1959",
        "7 MAR 1959",
    ],
}


def shape(text: str) -> str:
    """Replace each letter and digit with its script and Unicode category, such as uppercase or lowercase."""
    return re.sub(
        r"\w",
        lambda match: unicodedata.name(match[0]).split()[0]
        + unicodedata.category(match[0]),
        text,
    )


@pytest.mark.parametrize("size", [1, 2, 10, 257, 1000])
def test_feistel_is_an_invertible_permutation(size):
    permuted = [FORWARD.permute("test", value, size) for value in range(size)]
    assert (
        sorted(permuted)
        == [BACKWARD.permute("test", value, size) for value in permuted]
        == list(range(size))
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [(kind, value) for kind, values in PII_SAMPLES.items() for value in values],
)
def test_pseudonyms_are_valid_format_preserving_and_reversible(kind, value):
    text = f"é {value}, and so on"
    pseudonymized, spans = pii.pseudonymize_text(text, FORWARD)
    assert spans == [(kind, 2, 2 + len(value))]
    assert value not in pseudonymized and shape(pseudonymized) == shape(text)
    assert pii.pseudonymize_text(pseudonymized, BACKWARD) == (text, spans)
    assert (
        pii.pseudonymize_text(text, FeistelCipher(b"another key"))[0] != pseudonymized
    )


def test_invalid_values_and_non_pii_numbers_are_unchanged():
    text = "4111111111111112 DE00370400440532013000 666-12-3456 300.1.2.3 1.2.3.4.5 2023-02-30 v2.0, 1999 a@b 12345678"
    assert pii.pseudonymize_text(text, FORWARD) == (text, [])


def test_adjacent_values_are_detected_separately():
    text = "+1 (136) 555-0179 4111111111111111 192.0.2.17 +1 (202) 555-0143%%% 192.0.2.1. a.1@example.com!!"
    assert [
        span[0] for span in pii.pseudonymize_text(text, FORWARD)[1]
    ] == "phone card ipv4 phone ipv4 email".split()


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(text):
        return re.sub(r"\D", "", pii.pseudonymize_text(text, FORWARD)[0])

    assert get_pseudonym_digits("4111 1111 1111 1111") == get_pseudonym_digits(
        "4111111111111111"
    )
    assert get_pseudonym_digits("+1 (202) 555-0143") == "1" + get_pseudonym_digits(
        "202-555-0143"
    )
    assert (
        get_pseudonym_digits("1959-03-07")[:4] == get_pseudonym_digits("07.03.1959")[4:]
    )
    dates = [str(date(2000, 1, 1) + timedelta(offset)) for offset in range(300)]
    assert len(set(map(get_pseudonym_digits, dates))) == len(dates)


@pytest.mark.parametrize(
    ("template", "values"),
    [
        ("1234 {}", ["4111 1111 1111 1111"]),
        ("{} 50 EUR", ["ES91 2100 0418 4502 0005 1332"]),
        ("{}-{}", ["10.0.0.1", "10.0.0.9"]),
        ("{} 12 people", ["+44 20 7946 0958"]),
        (
            "born {} or {}, at {}",
            ["March 7, 1959", "22nd September 1959", "192.0.2.17"],
        ),
    ],
)
def test_pseudonyms_are_independent_of_surrounding_text(template, values):
    pseudonyms = [pii.pseudonymize_text(value, FORWARD)[0] for value in values]
    pseudonymized, spans = pii.pseudonymize_text(template.format(*values), FORWARD)
    assert not set(pseudonyms) & set(values) and pseudonymized == template.format(
        *pseudonyms
    )
    assert [pseudonymized[start:end] for _, start, end in spans] == pseudonyms


def test_date_pseudonyms_are_consistent_and_reversible_across_formats():
    def render_date_formats(day: date) -> str:
        numeric_formats = f"{day}; {day.month}/{day.day}/{day.year}; {day:%m/%d/%Y}; {day.day}.{day.month}.{day.year}"
        return f"{numeric_formats}; {day:%d-%b-%Y}; {day:%B} {day.day}, {day.year}; {day.day} {day:%B %Y}"

    for day in (date(1985, 1, 1) + timedelta(offset) for offset in range(365)):
        pseudonymized, _ = pii.pseudonymize_text(render_date_formats(day), FORWARD)
        assert pseudonymized == render_date_formats(
            date.fromisoformat(pseudonymized[:10])
        )
        assert pii.pseudonymize_text(pseudonymized, BACKWARD)[0] == render_date_formats(
            day
        )


def test_session_key_is_generated_when_unset(spark):
    original_key = pii.get_session_key(spark)
    spark.conf.unset(pii.SECRET_CONFIG_KEY)
    assert original_key != pii.get_session_key(spark) == pii.get_session_key(spark)


def test_job_replaces_regex_matches_with_consistent_pseudonyms(spark, medium_data):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{1,3}(?:\.\d{1,3}){3}\b"
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    }
    replacements = set()
    for row in jobs.pseudonymized_documents(spark, medium_data).collect():
        old, new = texts.pop(row["doc_id"]), row["text"]
        replacements |= {
            (match[0], new[match.start() : match.end()])
            for match in pii_pattern.finditer(old)
        }
        assert re.sub(r"\d", "9", pii_pattern.sub("", old)) == re.sub(
            r"\d", "9", pii_pattern.sub("", new)
        )
    values, pseudonyms = map(set, zip(*replacements))
    assert (
        not texts
        and len(values) == len(pseudonyms) == len(replacements) > 20
        and all(old != new for old, new in replacements)
    )


def test_pseudonymize_round_trips_and_preserves_text_without_pii(spark):
    pii_docs = [
        (1, "Write to a.1@example.com."),
        (2, generate_text(2, 30_000) + " a.1@example.com"),
    ]
    pseudonymized_df = pii.pseudonymize(
        documents(spark, make_edge_case_docs() + pii_docs), KEY
    )
    rows = pseudonymized_df.collect()
    assert to_multiset(row[:2] for row in rows if not row["pii"]) == to_multiset(
        (doc_id, text or "") for doc_id, text in make_edge_case_docs()
    )
    assert [name for name in CONFLICTING_COLUMN_NAMES if rows[0][name] != "own"] == [
        "pii"
    ]
    pseudonyms = [
        row["text"][span["start"] : span["end"]] for row in rows for span in row["pii"]
    ]
    assert pseudonyms[0] == pseudonyms[1] != "a.1@example.com"
    assert to_multiset(
        pii.restore(pseudonymized_df, KEY)
        .filter("doc_id IN (1, 2)")
        .select("doc_id", "text")
        .collect()
    ) == to_multiset(pii_docs)
    assert pii.pseudonymize(documents(spark, []), KEY).collect() == []
