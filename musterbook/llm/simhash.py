"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from musterbook.llm.documents import (
    doc_id,
    filter_kept_documents,
    row_key,
    text_or_empty,
)
from musterbook.llm.linking import find_linked_components
from musterbook.llm.tasks import Batches, map_batches
from musterbook.llm.vantage_trees import build_hamming_edges
from musterbook.operators.joins import lookup_join, splittable_join
from musterbook.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text. A bit is 1 if it is set in more than half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A-Z lower-cased. Each shingle's words are joined by spaces, and shingles
    are weighted by frequency. A text shorter than ``shingle_words`` forms one shingle; a text with no words returns 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, start, None) for start in range(shingle_size)), strict=False
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while chunk := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        "big",
        signed=True,
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a long), ``component_id`` (the minimum id in the
    component), ``kept`` (true for the row with that id, with ties broken by the lowest text hash) and ``row_key``.

    The search is exact, so no matching pair is missed. Texts with no words have fingerprint 0 and are matched normally.
    Null ids sort last, duplicate rows get the same result, and long texts are not truncated. Extra columns are ignored,
    and empty input returns an empty result.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    texts = docs.select(
        doc_id(), row_key(), text_or_empty().cast("binary").alias("text")
    )
    schema = "doc_id long, row_key struct<doc_id: long, text_hash: long>, node long"
    fingerprints = materialize(
        map_batches(texts, partial(_fingerprint_batches, shingle_words), schema),
        "fingerprints",
    )

    # Deduplicate fingerprints so that each is searched once, however many documents share it.
    sort_key = struct(isnull("doc_id").alias("unnamed"), "row_key")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("least_id")),
        "distinct_fingerprints",
    )
    components = find_linked_components(nodes, build_hamming_edges(nodes, max_distance))
    representative_key = coalesce("component_id", "least_id")["row_key"]
    representatives = lookup_join(nodes, components, ["node"]).select(
        "node", representative_key.alias("leader")
    )
    return splittable_join(fingerprints, representatives, ["node"]).select(
        "doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        (col("leader") == col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, the one with the minimum id, from each ``find_near_duplicates`` component."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
            pa.int64(),
        )
        yield batch.drop_columns("text").append_column("node", fingerprints)
