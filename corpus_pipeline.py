"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. Every stage except the last preserves its input columns. Null texts are treated as empty, long
texts are never truncated, a null id or source is treated as a regular value, and empty input produces empty
output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from musterbook.llm.documents import read_table
from musterbook.llm.exact_dedup import drop_exact_duplicates
from musterbook.llm.mixing import (
    mix_sources,
    assign_schedules_round_robin,
    build_training_order,
)
from musterbook.llm.packing import file_split_key, pack_documents
from musterbook.llm.quality import drop_low_quality
from musterbook.llm.queries import CURRICULUM, build_piece_report, read_training_labels
from musterbook.llm.simhash import drop_near_duplicates
from musterbook.session import build_session
from musterbook.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus labels. Without labels, keep all rows.

    Rows with the same text, including duplicate rows, are kept or dropped together. Ties at the threshold are kept.
    """
    return drop_low_quality(docs, read_training_labels(spark, sf_dir))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id (nulls last). Identical rows collapse to one."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Documents are linked when their word-trigram SimHashes are within Hamming distance 3. Ties on id are broken by
    text hash, and identical rows collapse to one. All texts without words form a single cluster.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times according to the curriculum and return the result in training order.

    Texts without words are never sampled. Duplicate rows are treated as separate documents, and copies that tie
    for a position are ordered by a hash of id and text.
    """
    return build_training_order(
        docs, mix_sources(docs, assign_schedules_round_robin(docs, CURRICULUM))
    ).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows in storage order, including duplicates, and return each piece's boundary record and ``ids``."""
    return build_piece_report(pack_documents(docs, section=file_split_key(docs)))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="corpus folder to read")
    parser.add_argument("target", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.source).write.parquet(options.target)
