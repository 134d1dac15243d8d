"""Exact deduplication using a sharded cuckoo filter index of text digests.

Only 64-bit digests are shuffled to the index. A filter miss means the text is definitely new, so it is neither stored
nor compared. A hit is only a candidate: those texts are bucketed by digest and compared in full, so neither a false
positive nor a hash collision can drop a document. Identical texts are aggregated map-side, and the results are joined
back on SHA-256, so a heavily duplicated text is not shuffled once per copy.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, sha2, xxhash64

from musterbook.llm.cuckoo import CuckooFilter, DigestShard
from musterbook.llm.documents import (
    doc_id,
    filter_kept_documents,
    row_key,
    text_or_empty,
    exclude_by_row_key,
)
from musterbook.llm.tasks import Batches, map_batches
from musterbook.operators.joins import lookup_join, splittable_join
from musterbook.sources.layout import to_ddl, create_empty_df
from musterbook.sources.scratch import materialize

KEYS_PER_SHARD = 500_000

# Index row types, in the order that a shard's task reads them.
_FILTER, _STORED_KEY, _REQUEST = range(3)
_INDEX_COLUMN_TYPES = {
    "shard": "int",
    "role": "int",
    "digest": "bigint",
    "copies": "bigint",
    "slots": "binary",
}
_INDEX_ARROW_SCHEMA = pa.schema(
    zip(
        _INDEX_COLUMN_TYPES,
        (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()),
        strict=True,
    )
)

_ShardOperation = Callable[[DigestShard, int, int], bool | None]


def text_digest() -> Column:
    """Return the 64-bit ``digest`` of a document's text, used as the index key."""
    return xxhash64(text_or_empty()).alias("digest")


@dataclass(frozen=True)
class DigestIndex:
    """Index of the digests currently in a corpus. Updates return a new index, materialized to survive task failures.

    The methods take a DataFrame with one ``digest`` per document, as computed by ``text_digest``.
    """

    rows: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession) -> "DigestIndex":
        """Create an empty index with one shard per shuffle partition."""
        return cls(
            create_empty_df(spark, _INDEX_COLUMN_TYPES),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DigestIndex":
        """Load a saved index from ``folder``."""
        index_df = spark.read.parquet(folder)
        first_row = index_df.select("shards").first()
        return (
            cls(index_df.drop("shards"), first_row.shards)
            if first_row
            else cls.empty(spark)
        )

    def save(self, folder: str) -> None:
        """Write the filters and stored keys to a new folder."""
        self.rows.withColumn("shards", lit(self.shards)).write.parquet(folder)

    def insert(self, digests: DataFrame) -> tuple["DigestIndex", DataFrame]:
        """Insert digests. Return the new index and the digests that hit an existing entry or repeat in the input."""
        index = self._with_room_for(digests.count())
        return index._apply(DigestShard.insert, _preaggregate_digests(digests))

    def delete(self, digests: DataFrame) -> "DigestIndex":
        """Return the index with these documents removed. A digest remains while another document references it."""
        return self._apply(DigestShard.delete, _preaggregate_digests(digests))[0]

    def probe(self, digests: DataFrame) -> DataFrame:
        """Return the digests that may be in the index. Reads only the filters, at about three bytes per digest."""
        filter_index = DigestIndex(
            self.rows.filter(col("role") == _FILTER), self.shards
        )
        return filter_index._apply(
            lambda shard, digest, copies: digest in shard.filter,
            _preaggregate_digests(digests),
        )[1]

    def _with_room_for(self, num_new_keys: int) -> "DigestIndex":
        """Reshard the stored keys, if needed, before a shard gets too large for one task. Filters resize automatically."""
        keys = self.rows.filter(col("role") == _STORED_KEY).select("digest", "copies")
        required_shards = -(-(keys.count() + num_new_keys) // KEYS_PER_SHARD)
        if required_shards <= self.shards:
            return self
        return DigestIndex(
            self.rows.limit(0), max(required_shards, 2 * self.shards)
        )._apply(DigestShard.insert, keys)[0]

    def _apply(
        self, operation: _ShardOperation, requests: DataFrame
    ) -> tuple["DigestIndex", DataFrame]:
        shard = pmod("digest", lit(self.shards)).cast("int")
        sharded_requests = requests.withColumns({"shard": shard, "role": lit(_REQUEST)})
        combined_df = self.rows.unionByName(sharded_requests, allowMissingColumns=True)
        partitioned_df = combined_df.repartitionById(
            self.shards, "shard"
        ).sortWithinPartitions("role")
        result = materialize(
            map_batches(
                partitioned_df,
                partial(_process_shard, operation),
                to_ddl(_INDEX_COLUMN_TYPES),
            ),
            "digest_index",
        )
        is_hit = col("role") == _REQUEST
        hits = materialize(result.filter(is_hit).select("digest"), "hits")
        return DigestIndex(result.filter(~is_hit), self.shards), hits


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with identical text, without normalization, and mark the largest ``doc_id`` as kept.

    Returns per row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key``. Null and
    empty texts form one group. A null id ranks below any other id. Duplicate rows all count and get the same result.
    Long texts are compared in full. Other columns are ignored, and empty input gives empty output.
    """
    sha256 = sha2("text", 256).alias("text_sha256")
    texts = docs.select(doc_id(), text_or_empty(), text_digest())
    digests = materialize(
        texts.select("doc_id", sha256, row_key(), "digest"), "digests"
    )
    _, hits = DigestIndex.empty(docs.sparkSession).insert(digests)

    candidates = lookup_join(texts, hits, ["digest"], "left_semi")
    groups = candidates.groupBy("digest", "text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    duplicate_groups = materialize(
        groups.filter("group_size > 1").select(
            "digest", sha256, "keep_id", "group_size"
        ),
        "copied",
    )
    resolved_df = lookup_join(
        digests, duplicate_groups, ["digest", "text_sha256"]
    ).withColumns(
        {
            "keep_id": coalesce("keep_id", "doc_id"),
            "group_size": coalesce("group_size", lit(1)),
        }
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return resolved_df.select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "row_key"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text: the row ``exact_duplicates`` keeps, or one copy if that row is duplicated."""
    return filter_kept_documents(docs, exact_duplicates(docs))


def drop_known_texts(
    docs: DataFrame, corpus: DataFrame, index: DigestIndex
) -> DataFrame:
    """Return the documents whose text is not in ``corpus``. ``index`` must be the index of that corpus."""
    hits = index.probe(docs.select(text_digest()))
    doc_candidates, corpus_candidates = (
        lookup_join(
            df.select(text_digest(), text_or_empty(), row_key()),
            hits,
            ["digest"],
            "left_semi",
        )
        for df in (docs, corpus)
    )
    corpus_texts = corpus_candidates.select("digest", "text").distinct()
    return exclude_by_row_key(
        docs,
        splittable_join(doc_candidates, corpus_texts, ["digest", "text"], "left_semi"),
    )


def _preaggregate_digests(digests: DataFrame) -> DataFrame:
    """Count the ``copies`` of each digest per batch, so that a heavily duplicated text does not skew its shard."""

    def count_digests(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                batch["digest"].value_counts().flatten(), ["digest", "copies"]
            )

    return map_batches(
        digests.select("digest").dropna(), count_digests, "digest long, copies long"
    )


def _process_shard(operation: _ShardOperation, batches: Batches) -> Batches:
    """Restore a shard, apply the requests, and yield its new state along with the requests that hit."""
    state, hits, shard = DigestShard(), set(), None
    for batch in batches:
        for shard, role, digest, copies, slots in zip(
            *batch.to_pydict().values(), strict=True
        ):
            if role == _FILTER:
                state.filter = CuckooFilter(slots)
            elif role == _STORED_KEY:
                state.copies[digest] = copies
            elif operation(state, digest, copies):
                hits.add(digest)
    if shard is not None:
        yield _build_index_batch(shard, _FILTER, slots=[bytes(state.filter)])
        yield _build_index_batch(
            shard,
            _STORED_KEY,
            digest=list(state.copies),
            copies=list(state.copies.values()),
        )
        yield _build_index_batch(shard, _REQUEST, digest=list(hits))


def _build_index_batch(shard: int, role: int, **values: list) -> pa.RecordBatch:
    num_rows = max(map(len, values.values()))
    columns = {
        **dict.fromkeys(_INDEX_COLUMN_TYPES, [None] * num_rows),
        "shard": [shard] * num_rows,
        "role": [role] * num_rows,
        **values,
    }
    return pa.record_batch(columns, schema=_INDEX_ARROW_SCHEMA)
