"""Sequence packing: concatenate tokenized documents and split them into fixed-length training sequences.

The first pass tokenizes each partition without a shuffle and materializes the token ids with partition-local offsets.
Prefix sums over the partitions' token counts convert those to global offsets, and the second pass splits at every
multiple of the sequence length. Texts are tokenized once, and a retried task reads the same materialized offsets.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    left,
    lit,
    lpad,
    regexp_extract,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from musterbook.llm.documents import doc_id, text_or_empty
from musterbook.llm.prefix_sums import exclusive_prefix_sum
from musterbook.llm.tasks import (
    Batches,
    sizes_to_offsets,
    map_batches,
    rebatch_by_text_size,
    chunk_ranges_by_size,
)
from musterbook.llm.tokenizing import broadcast_tokenizer, encoder_for, ids_to_binary
from musterbook.operators.joins import lookup_join
from musterbook.sources.scratch import materialize

SEQUENCE_LENGTH = 1024

_IDS_PER_BATCH = 1 << 20
_ENCODED_SCHEMA = "doc_id long, partition int, section string, local_start long, doc_tokens long, ids binary"
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    section: Column | None = None,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences. Only the last can be partial.

    Returns one boundary record per document piece: ``doc_id``, ``start`` (token offset within the document),
    ``length``, ``doc_tokens``, ``sequence_id`` (zero-based), ``offset`` within that sequence, and the piece's ``ids``
    as little-endian unsigned 32-bit integers.

    Documents are packed in input order. The optional ``section`` is a sort key for large contiguous blocks of rows,
    such as ``file_split_key``; blocks are then packed in key order. A null or empty text yields only the end id, a
    long text spans several sequences, and duplicate rows are each packed. Null ids are preserved. Other columns
    are ignored, and empty input gives empty output.
    """
    if length < 1:
        raise ValueError("A sequence must hold at least one token.")
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer)
    width = 2 if max(encoder_for(definition.value).largest_id, end_id) < 1 << 16 else 4
    section_key = (
        lit("") if section is None else coalesce(section.cast("string"), lit(""))
    )
    texts = docs.select(
        doc_id(),
        spark_partition_id().alias("partition"),
        section_key.alias("section"),
        text_or_empty(),
    )
    encoded_df = materialize(
        map_batches(
            texts, partial(_encode_batches, definition, end_id, width), _ENCODED_SCHEMA
        ),
        "encoded",
    )

    group_keys = ["section", "partition"]
    totals = encoded_df.groupBy(*group_keys).agg(F.sum("doc_tokens").alias("tokens"))
    offsets = materialize(
        totals.select(
            *group_keys,
            exclusive_prefix_sum("tokens", Window.orderBy(*group_keys)).alias(
                "run_start"
            ),
        ),
        "offsets",
    )
    positioned_df = lookup_join(encoded_df, offsets, group_keys, "inner").select(
        "doc_id",
        (col("run_start") + col("local_start")).alias("position"),
        "doc_tokens",
        "ids",
    )
    return map_batches(
        positioned_df, partial(_split_batches, length, width), _PIECES_SCHEMA
    )


def file_split_key(docs: DataFrame) -> Column | None:
    """Return a sort key for each row's file and split offset, or None if ``docs`` is not read from files.

    Spark assigns file splits to partitions by size, so preserving the on-disk order requires packing by this key.
    Within a folder, files sort numerically by part number, and then by name.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return None
    path = metadata["file_path"]
    name = metadata["file_name"]
    folder = left(path, F.length(path) - F.length(name))
    part_number = regexp_extract(name, r"^part-(\d+)", 1)
    return concat(
        folder,
        lpad(part_number, 20, "0"),
        name,
        lpad(metadata["file_block_start"].cast("string"), 20, " "),
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, ``ids`` and the ``boundaries`` for attention masks.

    A short sequence is padded to ``length``, unless its own length is a power of two.
    """
    boundary_cols = ("offset", "length", "doc_id", "start")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(*boundary_cols, "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(length).cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, padded_length * 4, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )


def _encode_batches(
    definition: Broadcast, end_id: int, width: int, batches: Batches
) -> Batches:
    section_totals = Counter()
    for batch in rebatch_by_text_size(batches):
        ids, token_counts = encoder_for(definition.value).encode(batch["text"], end_id)
        starts = np.empty_like(token_counts)
        sections = batch["section"].dictionary_encode()
        for code, section in enumerate(sections.dictionary.to_pylist()):
            in_section = sections.indices.to_numpy() == code
            offsets = section_totals[section] + sizes_to_offsets(
                token_counts[in_section]
            )
            starts[in_section], section_totals[section] = offsets[:-1], offsets[-1]
        passthrough_cols = {
            name: batch[name] for name in ("doc_id", "partition", "section")
        }
        binary_ids = ids_to_binary(ids, token_counts, width)
        yield pa.record_batch(
            {
                **passthrough_cols,
                "local_start": starts,
                "doc_tokens": token_counts,
                "ids": binary_ids,
            }
        )


def _split_batches(length: int, width: int, batches: Batches) -> Batches:
    for batch in batches:
        for start, stop in chunk_ranges_by_size(
            batch["doc_tokens"].to_numpy(), _IDS_PER_BATCH
        ):
            yield _split_into_pieces(batch.slice(start, stop - start), length, width)


def _split_into_pieces(docs: pa.RecordBatch, length: int, width: int) -> pa.RecordBatch:
    doc_starts = docs["position"].to_numpy()
    token_counts = docs["doc_tokens"].to_numpy()
    first_sequence_ids = doc_starts // length
    piece_counts = (doc_starts + token_counts - 1) // length - first_sequence_ids + 1
    doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
    sequence_ids = (
        first_sequence_ids[doc_indices]
        + np.arange(len(doc_indices))
        - sizes_to_offsets(piece_counts)[doc_indices]
    )
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
    piece_ends = np.minimum(
        (doc_starts + token_counts)[doc_indices], (sequence_ids + 1) * length
    )
    ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), f"<u{width}")
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_ends - piece_starts,
            "doc_tokens": token_counts[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % length,
            "ids": ids_to_binary(ids, piece_ends - piece_starts),
        }
    )
