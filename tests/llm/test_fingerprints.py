from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelsift.llm import fingerprints
from tests.llm.samples import documents, make_edge_case_docs, generate_text, words

K = fingerprints.KMER_WORDS
S = fingerprints.SMER_WORDS


def test_anchors_are_closed_syncmers(spark):
    text = generate_text(1, 600) + " la" * 20 + " 春夏秋冬"
    tokens = [*words(text)[:-1], *"春夏秋冬"]
    smers_df = spark.createDataFrame(
        [(tokens[start : start + S],) for start in range(len(tokens) - S + 1)],
        "smer array<string>",
    )
    hashes = [row[0] for row in smers_df.select(F.hash("smer")).collect()]
    hash_windows = [
        hashes[start : start + K - S + 1] for start in range(len(tokens) - K + 1)
    ]
    expected = [
        start
        for start, window in enumerate(hash_windows)
        if min(window) in (window[0], window[-1])
    ]
    anchors = fingerprints.add_fingerprints(documents(spark, [(1, text)])).first()[
        "anchors"
    ]
    assert [anchor["position"] for anchor in anchors] == expected


def test_detects_shared_passage_at_correct_offset(spark):
    passage = generate_text(1, 200)
    prefix = generate_text(2, 200) + " "
    other_texts = (passage, prefix + passage, prefix)
    texts_df = spark.createDataFrame(
        [(passage, other) for other in other_texts], "a string, b string"
    )
    anchors_df = texts_df.select(
        *(fingerprints.extract_anchors(col(name)).alias(name) for name in "ab")
    )
    identical, shifted, unrelated = anchors_df.select(
        fingerprints.anchor_similarity(col("a"), col("b")),
        fingerprints.matching_positions(col("a"), col("b")),
    ).collect()
    assert identical[0] == 1 and 0.4 < shifted[0] < 0.6 and tuple(unrelated) == (0, [])
    assert shifted[1] == [(left, left + 200) for left, _ in identical[1]] != []


def test_handles_edge_cases_without_python_udfs(spark):
    result_df = fingerprints.add_fingerprints(
        documents(spark, make_edge_case_docs()).repartition(2)
    )
    pairs = [
        (tuple(words(row["text"])), row["fingerprint"])
        for row in result_df.select("text", "fingerprint").collect()
    ]
    texts, doc_fingerprints = zip(*pairs)
    assert len(pairs) == len(make_edge_case_docs()) and all(doc_fingerprints)
    assert len(set(texts)) == len(set(doc_fingerprints)) == len(set(pairs))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert fingerprints.add_fingerprints(documents(spark, [])).collect() == []
