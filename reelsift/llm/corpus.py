"""Corpus table readers and column helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from reelsift.operators.joins import prefilter
from reelsift.operators.sizing import estimate_size_bytes
from reelsift.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

WORD_REGEX = r"[^\x20\x09-\x0D]+"

_SMALL_TABLE_BYTES = 64 << 20
_MIN_TASK_BYTES = 256 << 10


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is small and has too few files to use every core."""
    docs = read_table(spark, data_dir, "documents")
    size_bytes = estimate_size_bytes(docs)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        docs.repartition(n_partitions)
        if size_bytes <= _SMALL_TABLE_BYTES and len(docs.inputFiles()) < n_partitions
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one 0/1 column of the `labels` table as `doc_id` and `label`."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).cast("int").alias("label")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return the `text` and `label` of at most `max_documents` labelled documents, sampled by id hash.

    Labels with a null id or value are ignored, as are ids with conflicting labels.
    If an id has several texts, the maximum is used. Duplicate (text, label) rows are removed.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("lowest"), F.max("label").alias("label"))
        .filter("lowest = label")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
        .distinct()
    )


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_hash_key() -> Column:
    """Return a 16-byte content hash of the text, for use as a deduplication key."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_REGEX), 0)


def join_texts(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join `text` onto `keys_df`, which has one row per `key`. Texts are deduplicated before the shuffle."""
    keyed_texts = docs.select(
        text_hash_key().alias("key"), text_or_empty().alias("text")
    )
    return (
        prefilter(keyed_texts, keys_df.select("key"))
        .dropDuplicates(["key"])
        .join(keys_df, "key")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    nested_df = df.withColumn(temp_col, struct)
    return nested_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in nested_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
