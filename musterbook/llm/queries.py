"""Report queries that run each operator with production settings on a full table in a corpus directory.

A corpus directory holds Parquet tables: ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding, label). The reports replace large output values with digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    crc32,
    expr,
    format_string,
    get,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from musterbook.llm.documents import read_table
from musterbook.llm.embedding_dedup import embedding_duplicates
from musterbook.llm.exact_dedup import exact_duplicates
from musterbook.llm.host_rules import apply_host_rules
from musterbook.llm.mixing import mix_sources, assign_schedules_round_robin
from musterbook.llm.packing import file_split_key, pack_documents
from musterbook.llm.periodic_runs import find_periodic_runs, most_repeated_run
from musterbook.llm.quality import classify_quality
from musterbook.llm.simhash import find_near_duplicates
from musterbook.llm.spelling_variants import group_spellings, explode_words
from musterbook.llm.token_counts import (
    longest_prefix_within,
    prefix_token_counts,
    total_tokens,
)
from musterbook.llm.token_files import read_token_files, write_token_files
from musterbook.llm.url_filter import classify_urls, build_rules_table
from musterbook.sources.scratch import new_work_path

TOKEN_LIMIT = 512
COSINE_THRESHOLD = 0.93

# Source weights start equal and diverge, averaging 1, 2 and 3 over the training run.
CURRICULUM = ((1, 1), (1, 3), (1, 5))

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of documents reserved for measuring accuracy."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, corpus_dir, "labels").filter(~is_held_out())


def build_piece_report(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC-32 checksum of their token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def build_periodic_run_report(runs_df: DataFrame) -> DataFrame:
    """Summarise ``find_periodic_runs`` output as each document's most repeated run, with digests of the rest."""
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return runs_df.withColumn("best", most_repeated_run(col("runs"))).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's quality score, prediction, and whether its label was held out from training."""
    scored = classify_quality(
        read_table(spark, source, "documents"), read_training_labels(spark, source)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words the curriculum samples from each document, ordered by first training position."""
    docs = read_table(spark, source, "documents")
    mixed = mix_sources(
        docs, assign_schedules_round_robin(docs, CURRICULUM), columns=["doc_id"]
    )
    first_position = get("positions", 0).alias("first_position")
    report = mixed.select(
        "document.doc_id", "size", "source_size", "target", "taken", first_position
    )
    return report.orderBy(asc_nulls_last("first_position"), "doc_id")


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's exact-duplicate group: the retained document and the group size."""
    return exact_duplicates(read_table(spark, source, "documents")).drop("row_key")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and by which rule. Unmatched URLs are allowed."""
    return classify_urls(
        read_table(spark, source, "pages"), build_rules_table(spark, URL_RULES)
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return find_near_duplicates(read_table(spark, source, "documents")).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def embedding_groups(spark: SparkSession, source: str) -> DataFrame:
    """Report each vector's same-label matches (cosine similarity >= 0.93) and the vector retained from its group."""
    return embedding_duplicates(
        read_table(spark, source, "embeddings"), COSINE_THRESHOLD, within="label"
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Report each document piece's position in the packed 1,024-token sequences and the CRC-32 of its token ids."""
    docs = read_table(spark, source, "documents")
    return build_piece_report(pack_documents(docs, section=file_split_key(docs))).drop(
        "ids"
    )


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's byte and token counts, whether it exceeds 512 tokens, and how many characters fit."""
    return prefix_token_counts(
        read_table(spark, source, "documents"), keep_text=False
    ).select(
        "doc_id",
        "n_bytes",
        total_tokens().alias("n_tokens"),
        (total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within(TOKEN_LIMIT).cast("long").alias("chars_within_limit"),
    )


def token_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and report each document's position and CRC-32.

    Without a ``target``, the files are temporary and last only for the lifetime of the application.
    """
    output_dir = target or new_work_path(spark, "tokens")
    write_token_files(read_table(spark, source, "documents"), output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Map each vocabulary word to a much more frequent spelling at edit distance 1, if there is one."""
    return group_spellings(explode_words(read_table(spark, source, "documents")))


def host_rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document passes the document-level and host-level quality rules."""
    return apply_host_rules(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
        "domain",
        "host_rate",
        "host_failed_rules",
    )


def periodic_runs(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's number of periodic word runs, its most repeated run, and its collapsed text's digest."""
    return build_periodic_run_report(
        find_periodic_runs(read_table(spark, source, "documents"))
    )


REPORTS = (
    quality_scores,
    host_rule_verdicts,
    url_verdicts,
    periodic_runs,
    spelling_variants,
    exact_duplicate_groups,
    simhash_groups,
    embedding_groups,
    source_mix,
    token_counts,
    packed_pieces,
    token_files,
)
