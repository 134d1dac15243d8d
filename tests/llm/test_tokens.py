"""Test encoding, prefix counts, packing and token files against full-text encoding by the tokenizers library."""

import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from musterbook.llm import token_counts, tokenizing
from musterbook.llm.packing import assemble_sequences, file_split_key, pack_documents
from musterbook.llm.token_files import to_arrow_uri, read_token_files, write_token_files
from tests.llm.support import (
    make_documents_df,
    reference_token_ids,
    requires_tokenizer,
    make_edge_case_rows,
    prose,
    get_tokenizer_path,
    unpack_token_ids,
)
from tests.support import values

pytestmark = requires_tokenizer

ROWS = [
    *make_edge_case_rows(),
    *((doc_id, prose(doc_id, 5 * doc_id)) for doc_id in range(40)),
]
FRAGMENTS = [
    "a",
    "aa",
    "the",
    "ing",
    "'",
    "re",
    "'ll",
    "'ve",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    "\N{EM SPACE}",
    "\x1c",
    "\x85",
    "é",
    "😀",
    "漢",
    "<|endoftext|>",
    "<|",
    "!",
    ",",
    "...",
    "0",
    "00",
    "=",
    "-",
]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12
).map("".join)
deterministic_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def definition():
    with open(get_tokenizer_path(), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def prefix_steps(definition):
    return tokenizing.WordCache(token_counts.PrefixTokenCounter(definition).steps)


@deterministic_settings
@given(texts=st.lists(edge_case_texts, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(definition, texts):
    ids, counts = tokenizing.encoder_for(definition).encode(
        pa.array(["skipped", *texts])[1:], end_id=7
    )
    assert ids.tolist() == [
        token for text in texts for token in (*reference_token_ids(text), 7)
    ]
    assert counts.tolist() == [len(reference_token_ids(text)) + 1 for text in texts]


def test_encoding_is_correct_after_cache_eviction(definition, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 3000)
    for seed in (1, 2, 1, 3):
        ids, _ = tokenizing.encoder_for(definition).encode(
            pa.array([prose(seed, 100)]), end_id=0
        )
        assert ids[:-1].tolist() == reference_token_ids(prose(seed, 100))


@deterministic_settings
@given(text=edge_case_texts)
def test_prefix_counts_match_encoding_each_prefix(prefix_steps, text):
    (deltas,) = prefix_steps.apply(pa.array([text])).to_pylist()
    assert list(accumulate(deltas)) == [
        len(reference_token_ids(text[:end])) for end in range(1, len(text) + 1)
    ]


@pytest.mark.parametrize("unit", ["a", "-", " ", "ab", "ÃÂ", "\n"])
def test_prefix_counts_for_long_repeated_text(prefix_steps, unit):
    text = unit * 20_000
    counts = list(accumulate(prefix_steps.apply(pa.array([text]))[0].as_py()))
    for end in (*range(1, 140), len(text) - 1, len(text)):
        assert counts[end - 1] == len(reference_token_ids(text[:end]))


def test_prefix_counts_support_lookups_and_budget_truncation(spark):
    counts_df = token_counts.prefix_token_counts(make_documents_df(spark, ROWS))
    actual_df = counts_df.select(
        "doc_id", token_counts.total_tokens(), token_counts.tokens_in_prefix(25)
    )
    texts = [(doc_id, text or "") for doc_id, text in ROWS]
    assert values(actual_df) == Counter(
        (doc_id, len(reference_token_ids(text)), len(reference_token_ids(text[:25])))
        for doc_id, text in texts
    )

    def longest_prefix(text):
        return next(
            text[:end]
            for end in range(200, -1, -1)
            if len(reference_token_ids(text[:end])) <= 6
        )

    expected = Counter(
        (doc_id, longest_prefix(text), len(reference_token_ids(longest_prefix(text))))
        for doc_id, text in texts
    )
    assert values(token_counts.truncate_to_budget(counts_df, 6)) == expected


def test_keep_text_false_replaces_text_with_byte_count(spark):
    rows = [*ROWS, (77, "é 漢 😀")]
    counts_df = token_counts.prefix_token_counts(
        make_documents_df(spark, rows), keep_text=False
    )
    assert counts_df.columns == ["doc_id", "n_bytes", "prefix_tokens"]
    expected = Counter(
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text in rows
    )
    assert (
        values(counts_df.select("doc_id", "n_bytes", token_counts.total_tokens()))
        == expected
    )


def test_non_byte_level_tokenizer_supports_packing_but_not_prefix_counts(spark):
    docs_df = make_documents_df(spark, [(1, "Some  Words. More"), (2, None)], 1)
    tokenizer_name = "word_bpe_49k.json"
    segments = pack_documents(
        docs_df, get_tokenizer_path(tokenizer_name), end_id=70_000
    ).collect()
    assert [unpack_token_ids(segment.ids) for segment in segments] == [
        [*reference_token_ids("Some  Words. More", tokenizer_name), 70_000],
        [70_000],
    ]
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.prefix_token_counts(docs_df, get_tokenizer_path(tokenizer_name))


def test_packing_splits_concatenated_tokens_into_fixed_length_sequences(spark):
    segments_df = pack_documents(make_documents_df(spark, ROWS), length=100)
    expected, position = [], 0
    for doc_id, text in ROWS:
        ids, start = [*reference_token_ids(text), 0], 0
        while start < len(ids):
            chunk = ids[start : start + 100 - position % 100]
            expected.append(
                (doc_id, start, len(chunk), len(ids), *divmod(position, 100), chunk)
            )
            start = start + len(chunk)
            position = position + len(chunk)
    actual = sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )
    assert [
        (*segment[:-1], unpack_token_ids(segment.ids)) for segment in actual
    ] == expected

    sequences = (
        assemble_sequences(segments_df, length=100, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    stream = [token for *_, chunk in expected for token in chunk]
    assert [
        token for row in sequences for token in unpack_token_ids(row.ids)
    ] == stream + [9] * (-len(stream) % 100)
    assert [boundary.offset for row in sequences for boundary in row.boundaries] == [
        row[5] for row in expected
    ]


def test_last_sequence_with_power_of_two_length_is_not_padded(spark):
    (sequence,) = assemble_sequences(
        pack_documents(make_documents_df(spark, [(1, "one two three")]))
    ).collect()
    assert unpack_token_ids(sequence.ids) == [*reference_token_ids("one two three"), 0]


def test_packing_preserves_file_order_regardless_of_file_size(spark, tmp_path):
    rows = [
        (doc_id, prose(doc_id, random.Random(doc_id // 10).randrange(300)))
        for doc_id in range(120)
    ]
    sorted_df = (
        make_documents_df(spark, rows)
        .repartitionByRange(12, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    sorted_df.write.parquet(f"{tmp_path}/t")
    parquet_df = spark.read.parquet(f"{tmp_path}/t")
    segments_df = pack_documents(parquet_df, section=file_split_key(parquet_df)).filter(
        col("start") == 0
    )
    assert [
        segment.doc_id
        for segment in segments_df.orderBy("sequence_id", "offset").collect()
    ] == list(range(120))
    assert file_split_key(make_documents_df(spark, rows)) is None


def test_part_files_are_sorted_numerically(spark, tmp_path):
    parts = [9_999, 10_001, 99_999, 100_000, 100_001]
    for part in parts:
        pq.write_table(
            pa.table({"doc_id": [part], "text": ["one"]}),
            tmp_path / f"part-{part:05d}-c000.parquet",
        )
    parquet_df = spark.read.parquet(str(tmp_path))
    segments_df = pack_documents(parquet_df, section=file_split_key(parquet_df))
    assert [
        segment.doc_id for segment in segments_df.orderBy("offset").collect()
    ] == parts


def test_to_arrow_uri_maps_s3a_and_rejects_unsupported_schemes():
    assert to_arrow_uri("s3a://example/tokens") == "s3://example/tokens"
    with pytest.raises(ValueError, match="cannot be kept"):
        to_arrow_uri("ftp://example/tokens")


@pytest.mark.parametrize("plane_bits", [8, 1])
def test_token_files_round_trip(spark, tmp_path, plane_bits):
    folder = f"{tmp_path}/token files"
    write_token_files(
        make_documents_df(spark, ROWS), folder, plane_bits=plane_bits, block_ids=1001
    )
    rows = read_token_files(spark, folder).orderBy("start").collect()
    actual = Counter((row.doc_id, tuple(unpack_token_ids(row.ids))) for row in rows)
    assert actual == Counter(
        (doc_id, (*reference_token_ids(text), 0)) for doc_id, text in ROWS
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert (
        read_token_files(spark, folder, rows[20].start + 1, rows[23].start)
        .orderBy("start")
        .collect()
        == rows[20:23]
    )


def test_token_reader_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(doc_id, prose(1, 900) * 400) for doc_id in range(4)]
    )
    write_token_files(docs_df, str(tmp_path), file_ids=1)
    first_file, *other_files = sorted(tmp_path.glob("*.planes"))
    tokens_per_doc = len(reference_token_ids(prose(1, 900) * 400)) + 1
    assert (
        other_files
        and sum(file.stat().st_size for file in (first_file, *other_files))
        < tokens_per_doc
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path))

    # Simulate an orphan file from a lost task attempt, then corrupt a committed file.
    (tmp_path / "tokens-00000000-000000-lost.planes").write_bytes(
        first_file.read_bytes()[:50]
    )
    expected = {(doc_id, doc_id * tokens_per_doc): 1 for doc_id in range(4)}
    assert values(read_token_files(spark, str(tmp_path)), "doc_id", "start") == expected
    content = bytearray(first_file.read_bytes())
    content[500] ^= 1
    first_file.write_bytes(content)
    with pytest.raises(PythonException, match="ZstdError"):
        read_token_files(spark, str(tmp_path)).collect()
