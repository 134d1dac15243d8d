"""Helpers for reading document columns and filtering full rows by decisions computed on narrow projections."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from musterbook.operators.joins import lookup_join, bloom_anti_join
from musterbook.operators.selection import top_per_group
from musterbook.session import enable_skew_join
from musterbook.sources.scratch import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from a corpus folder."""
    enable_skew_join(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, or an empty string if it is null."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def row_key() -> Column:
    """Build a join key from the id and a hash of the text. Handles null ids and different texts with the same id."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def exclude_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``keys``."""
    excluded_keys = materialize(keys.select("row_key").distinct(), "unwanted")
    return bloom_anti_join(_with_row_key(docs), excluded_keys, ["row_key"]).select(
        "document.*"
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, which must have a ``row_key`` for every document row.

    Kept rows are deduplicated by id and text.
    """
    per_key = decisions.groupBy("row_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    dropped_or_duplicate = materialize(
        per_key.filter(~col("kept") | (col("rows") > 1)), "exceptions"
    )
    unique_docs = exclude_by_row_key(docs, dropped_or_duplicate)
    duplicate_keys = dropped_or_duplicate.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = lookup_join(
        _with_row_key(docs), duplicate_keys, ["row_key"], "left_semi"
    )
    return unique_docs.union(
        top_per_group(duplicates, ["row_key"], [to_json("document")], 1).select(
            "document.*"
        )
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(struct("*").alias("document"), row_key())
