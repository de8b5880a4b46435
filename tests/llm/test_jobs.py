import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from reelsift.llm import jobs, jobs_sql
from tests.llm.samples import to_multiset, find_repeated_positions, words
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def texts(small_data) -> dict[int, str]:
    return read_texts(small_data)


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicate_classes, jobs_sql.NEAR_DUPLICATE_CLASSES),
        (jobs.repeated_word_report, jobs_sql.REPEATED_WORDS),
    ],
    ids=["near_duplicates", "repeated_words"],
)
def test_job_matches_reference_sql(spark, small_data, job, sql):
    assert_matches_sql(job(spark, small_data), sql, small_data)


def test_token_digests_and_packing_checksums(spark, small_data, texts, tokenizer):
    ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(texts[doc_id]))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert to_multiset(
        jobs.token_round_trip(spark, small_data).collect()
    ) == to_multiset(expected)
    chunks = jobs.packing_plan(spark, small_data).collect()
    assert sum(chunk["length"] for chunk in chunks) == sum(
        len(ids) + 1 for ids in ids_by_doc.values()
    )
    for doc_id, _, start, length, checksum, *_ in chunks:
        assert checksum == zlib.crc32(
            np.array([*ids_by_doc[doc_id], 2][start : start + length], "<u4").tobytes()
        )


def test_repeated_byte_report(spark, small_data, texts):
    encoded_texts = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, data, repeated in zip(
        texts, encoded_texts, find_repeated_positions(encoded_texts, 400)
    ):
        deduped_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in repeated
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(repeated),
                sum(offset - 1 not in repeated for offset in repeated),
                digest(deduped_bytes),
            )
        )
    assert to_multiset(
        jobs.repeated_byte_report(spark, small_data).collect()
    ) == to_multiset(expected)


def test_secret_report(spark, medium_data):
    rows = jobs.secret_report(spark, medium_data).collect()
    texts = read_texts(medium_data)
    assert len(rows) == len(texts) and any(row["n_assign"] for row in rows)
    rules = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    for row in rows:
        findings = []
        for kind, pattern, min_length in rules:
            match_spans = [
                match.span()
                for match in re.finditer(pattern, texts[row["doc_id"]])
                if len(match[1]) >= min_length
            ]
            assert row[f"n_{kind}"] == len(match_spans)
            findings += [(start, f"{kind}:{start}:{end}") for start, end in match_spans]
        spans = [span for _, span in sorted(findings, key=lambda finding: finding[0])]
        assert row["base_sha256"] == digest(",".join(spans)) and set(spans) <= set(
            row["spans"].split(",")
        )


def test_quality_verdicts(spark, small_data, texts):
    rows = jobs.quality_verdicts(spark, small_data).collect()
    expected = []
    for doc_id, text in texts.items():
        doc_words = tuple(words(text))
        lines = [line for line in text.split("\n") if words(line)]
        n_repeated, n_symbols = len(find_repeated_positions([doc_words], 5)[0]), sum(
            map(text.count, "#*$%&|<>")
        )
        counts = (
            len(doc_words),
            sum(map(len, doc_words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeated,
        )
        expected.append(
            (doc_id, *counts, len(doc_words) < 10 or 5 * n_repeated > len(doc_words))
        )
    assert to_multiset(row[:7] for row in rows) == to_multiset(expected)
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, small_data, tmp_path):
    labels = pq.read_table(f"{small_data}/labels.parquet")
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 3 == 1
        for doc_id in labels["doc_id"].to_pylist()
    ]
    flipped_labels = pc.if_else(
        held_out_mask, pc.subtract(1, labels["toxic"]), labels["toxic"]
    )
    pq.write_table(
        labels.drop_columns("toxic").append_column("toxic", flipped_labels),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{small_data}/documents.parquet"), tmp_path / "documents.parquet"
    )
    rows = jobs.toxicity_scores(spark, small_data).collect()
    assert to_multiset(rows) == to_multiset(
        jobs.toxicity_scores(spark, str(tmp_path)).collect()
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
