"""Tests for the cuckoo filter, the sharded digest index, and exact deduplication against a group-by reference."""

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql.functions import crc32, lit, nvl

from musterbook.llm import exact_dedup
from musterbook.llm.cuckoo import CuckooFilter, DigestShard
from musterbook.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    drop_known_texts,
    exact_duplicates,
)
from tests.llm.support import make_documents_df, make_edge_case_rows, prose
from tests.support import values

# A third of the rows are duplicates of a single text.
ROWS = [
    *make_edge_case_rows(),
    *((doc_id, prose(doc_id % 3 and doc_id % 250, 8)) for doc_id in range(600)),
    (600, "One"),
]


def reference_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    canonical_ids = {
        text: max((n for n in ids if n is not None), default=None)
        for text, ids in ids_by_text.items()
    }
    return canonical_ids, Counter(
        (
            doc_id,
            canonical_ids[text],
            len(ids),
            doc_id == canonical_ids[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_cuckoo_filter_resizes_on_overflow_and_removes_only_deleted_digests():
    rng, shard = random.Random(1), DigestShard()
    digests = [rng.getrandbits(64) - 2**63 for _ in range(30_000)]
    retained = digests[:10_000]
    deleted = digests[10_000:20_000]
    absent = digests[20_000:]
    assert sum(shard.insert(digest, 1) for digest in retained + deleted) < 10
    assert all(shard.insert(digest, 1) for digest in retained)
    assert (
        len(bytes(CuckooFilter()))
        < 2 * 20_000
        <= len(bytes(shard.filter))
        <= 5 * 20_000
    )

    for digest in digests:
        shard.delete(digest, 1)
    restored_filter = CuckooFilter(bytes(shard.filter))
    assert shard.copies == dict.fromkeys(retained, 1)
    assert all(digest in restored_filter for digest in retained)
    assert sum(digest in restored_filter for digest in deleted + absent) < 10


def test_duplicate_groups_match_reference(spark):
    assert (
        values(exact_duplicates(make_documents_df(spark, ROWS)).drop("row_key"))
        == reference_dedup(ROWS)[1]
    )


def test_digest_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "text_digest",
        lambda: (crc32(nvl("text", lit(""))) % 50).alias("digest"),
    )
    assert (
        values(exact_duplicates(make_documents_df(spark, ROWS)).drop("row_key"))
        == reference_dedup(ROWS)[1]
    )


def test_deduplication_keeps_one_complete_row_per_text(spark):
    docs = make_documents_df(spark, ROWS)
    deduplicated_docs = drop_exact_duplicates(docs)
    assert deduplicated_docs.dtypes == docs.dtypes
    assert Counter(
        (row.text or "", row.doc_id) for row in deduplicated_docs.collect()
    ) == Counter(reference_dedup(ROWS)[0].items())


def test_digest_index_tracks_inserts_and_deletes(spark, tmp_path, monkeypatch):
    def make_batch(doc_ids):
        return make_documents_df(
            spark, [(doc_id, f"text {doc_id % 1000}") for doc_id in doc_ids]
        )

    def make_digests(doc_ids):
        return make_batch(doc_ids).select(exact_dedup.text_digest())

    monkeypatch.setattr(exact_dedup, "KEYS_PER_SHARD", 20)
    initial_index, _ = DigestIndex.empty(spark).insert(make_digests(range(100)))
    resharded_index, hits = initial_index.insert(make_digests([*range(100, 200), 1001]))
    assert resharded_index.shards > initial_index.shards
    assert values(hits) == values(make_digests([1]))

    resharded_index.delete(make_digests([0, 1, 999])).save(f"{tmp_path}/index")
    index = DigestIndex.load(spark, f"{tmp_path}/index")
    corpus = make_batch([*range(2, 200), 1001])
    assert values(index.probe(make_digests([0, 1, 150, 999]))) == values(
        make_digests([1, 150])
    )
    assert values(
        drop_known_texts(make_batch([2000, 2001, 2150, 2500]), corpus, index), "doc_id"
    ) == {2000: 1, 2500: 1}
