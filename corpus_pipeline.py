"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All but
the last return only the columns of `documents`, with `n_chars` recomputed where the text changed.
IDs may be null or duplicated, null text is treated as empty, long text is never truncated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size

from reelsift.llm import packing, pii, quality
from reelsift.llm.bpe import Vocabulary
from reelsift.llm.corpus import (
    DOCUMENT_COLUMNS,
    WORD_REGEX,
    read_documents,
    read_labels,
)
from reelsift.llm.jaccard_join import drop_near_duplicates
from reelsift.llm.substring_dedup import remove_repeated_words
from reelsift.sources.workspace import materialize, working_tables


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, empty, very short, repetitive or mostly boilerplate."""
    model = quality.fit_line_model(
        read_documents(spark, data_dir), read_labels(spark, data_dir, "quality")
    )
    return (
        quality.assess_quality(docs.select(*DOCUMENT_COLUMNS), model)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates (0.8 Jaccard similarity on five-word shingles), keeping the lowest ID."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every 35-word span that occurs more than once, and drop documents that lose all their words."""
    deduped_df = remove_repeated_words(docs.select(*DOCUMENT_COLUMNS), min_words=35)
    remaining_df = deduped_df.filter(
        (size("spans") == 0) | col("kept_text").rlike(WORD_REGEX)
    )
    return _recompute_n_chars(remaining_df.withColumn("text", col("kept_text")))


def pseudonymize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials and pseudonymize PII using the key in `spark.reelsift.pii.secret`. No rows are dropped."""
    return _recompute_n_chars(
        pii.pseudonymize(
            docs.select(*DOCUMENT_COLUMNS),
            pii.get_session_key(spark),
            mask_secrets=True,
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its tokens and its offset in a sequence of at most 1024 tokens."""
    pieces_df = packing.tokenize_into_pieces(docs, Vocabulary.load()).withColumn(
        "ids_crc32", crc32("tokens")
    )
    columns = [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "tokens",
    ]
    return packing.pack_pieces(pieces_df).select(*columns)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("pii", pseudonymize),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, data_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with working_tables(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, data_dir))
        return materialize(final_stage(spark, docs, data_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
