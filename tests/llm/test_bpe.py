import os
import random
from pathlib import Path

import pytest

from reelsift.llm import bpe
from reelsift.llm.bpe_trie import MergeTable, WordTrie
from tests.llm.samples import documents, make_edge_case_docs

_TEXT_FRAGMENTS = [
    *"aaeht  \n\n\t\r.,'!019=-<|>",
    *[
        "'s",
        "'ll",
        "the",
        " the",
        "<|endoftext|>",
        "é",
        " ",
        " ",
        "\x85",
        "\x1c",
        "\x00",
        "中",
        "\U0001f600",
    ],
    *["²", "՘", "Ᲊ", "\U00011de0", "́"],
]


def test_encode_matches_tokenizers_library_and_round_trips(
    spark, vocabulary, tokenizer
):
    rng = random.Random(1)
    docs = make_edge_case_docs() + [
        (doc_id, "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(40))))
        for doc_id in range(3000)
    ]
    encoded_df = bpe.encode(
        documents(spark, docs), vocabulary, keep=["doc_id", "text", "key", "ids"]
    )
    rows = bpe.decode(encoded_df, vocabulary).toArrow().to_pylist()
    assert len(rows) == len(docs)
    for row in rows:
        assert (
            row["ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        ), repr(row["text"])
        assert (row["decoded"], row["key"]) == (row["text"] or "", "own")


def test_decode_handles_invalid_and_unknown_ids(spark, vocabulary, tokenizer):
    id_lists = [[127], [447, 15496], [50256, 99_999, 13], [], None, [15496, None, -1]]
    rows = bpe.decode(
        spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>"),
        vocabulary,
    ).collect()
    filtered_id_lists = [
        [token_id for token_id in ids or [] if token_id is not None and token_id >= 0]
        for ids in id_lists
    ]
    assert [row["decoded"] for row in rows] == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in filtered_id_lists
    ]


def test_handles_empty_table_and_null_text(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
    assert bpe.encode(documents(spark, [(1, None)]), vocabulary).first()["ids"] == []


def test_passthrough_columns_allow_arbitrary_names(spark, vocabulary):
    docs_df = documents(spark, [(1, "")]).withColumnRenamed("key", "a.b")
    assert bpe.encode(docs_df, vocabulary, keep=docs_df.columns).first()["a.b"] == "own"


def test_trie_shares_prefixes_and_respects_merge_order():
    merges = [(b"b", b"c"), (b"a", b"b"), (b"ab", b"c"), (b"a", b"a")]
    tokens = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in merges
    ]
    trie = WordTrie([b"aaa", b"ab", b"abc", b"b"])
    ids, counts = trie.encode(MergeTable.of(tokens, merges))
    assert trie.forks == [0, 1, 2, 0]
    assert [tokens[token_id] for token_id in ids] == [
        b"aa",
        b"a",
        b"ab",
        b"a",
        b"bc",
        b"b",
    ]
    assert counts.tolist() == [2, 1, 2, 1]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
