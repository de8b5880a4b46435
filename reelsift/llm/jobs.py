"""Jobs that run each operator on a data directory and report one compact row per document, piece or search hit.

Large outputs such as token ids and deduplicated texts are hashed so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    transform,
    trim,
    try_sum,
)

from reelsift.llm import (
    bpe,
    lexical_search,
    packing,
    pii,
    quality,
    secret_scan,
    sharding,
)
from reelsift.llm.clustering import KMeans
from reelsift.llm.corpus import (
    read_documents,
    read_labels,
    text_hash_key,
    text_or_empty,
)
from reelsift.llm.jaccard_join import similarity_classes
from reelsift.llm.substring_dedup import remove_repeated_words
from reelsift.llm.suffix_array_dedup import remove_repeated_bytes
from reelsift.llm.toxicity import ToxicityModel
from reelsift.sources.tables import read_table


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and hashes of the token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer_file)
    return bpe.encode(
        read_documents(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets per kind in `secret_scan.PATTERNS`, and list all findings as `kind:start:end`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return secret_scan.scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text using the session key, and report the replacement spans."""
    pseudonymized = pii.pseudonymize(
        read_documents(spark, data_dir), pii.get_session_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("pii").cast("long").alias("n_replaced"), "pii"
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in packed 1024-token sequences, with a checksum of its token ids."""
    pieces = packing.tokenize_into_pieces(
        read_documents(spark, data_dir), bpe.Vocabulary.load(tokenizer_file)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter decision, using a line model trained on the quality labels."""
    docs = read_documents(spark, data_dir)
    assessed = quality.assess_quality(
        docs, quality.fit_line_model(docs, read_labels(spark, data_dir, "quality"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assessed.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return similarity_classes(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def repeated_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a repeated 35-word sequence, and hash the remaining words."""
    deduplicated = remove_repeated_words(read_documents(spark, data_dir), min_words=35)
    normalized_text = regexp_replace(
        "kept_text", r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<! ))", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A third of the ids are marked `held_out` and excluded from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_documents(spark, data_dir)
    model = ToxicityModel.fit(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by any occurrence of a repeated 400-byte substring, and hash the rest."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_bytes(
        read_documents(spark, data_dir), min_bytes=400, keep_first=False
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shard_plan(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and keeping identical texts adjacent.

    `law` names the balancing metric. `grown_shard` is null because adding a shard would move every boundary.
    """
    size = sharding.row_size().alias("size")
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id", size, checksum, text_hash_key().alias("key")
    )
    sharded = sharding.assign_shards(doc_stats, n_shards, col("size"), col("key"))
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 for each `benchmark` item, as candidates for contamination checks."""
    queries = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    return lexical_search.search(
        read_documents(spark, data_dir), queries, k=10
    ).withColumnRenamed("query_id", "item_id")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign `embeddings` to eight k-means clusters, with per-cluster and total inertia and a centroid hash."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    clustering = KMeans(n_clusters=8, dimensions=64, rounds=10, scale=1024, seed=3).fit(
        vectors
    )
    clusters = clustering.summary().select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        clustering.members.select(try_sum("distance")).scalar().alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    members = clustering.members.join(broadcast(clusters), "cluster")
    return members.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
