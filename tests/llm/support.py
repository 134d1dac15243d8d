"""Small test corpora. All text is synthetic, and the edge cases are intentional."""

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

from musterbook.llm.tokenizing import DEFAULT_TOKENIZER

requires_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document",
    "row_key",
    "size",
    "slice",
    "draw",
    "target",
    "position",
    "score",
    "strength",
    "features",
    "quality",
    "digest",
    "kept",
    "place",
    "node",
    "block",
    "start",
    "ids",
    "section",
    "count",
    "host",
    "rule",
    "odd.name",
    "domain",
    "n_words",
    "failures",
    "runs",
    "collapsed",
    "head",
    "middle",
    "width",
    "form",
    "root",
)

_SYLLABLES = [
    "ba",
    "re",
    "the",
    "on",
    "ing",
    "é",
    "schü",
    "lo",
    "ti",
    "ka",
    "mu",
    "ven",
    "a",
    "os",
]


def prose(seed: int, words: int) -> str:
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)
    word_list = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = (
        " ".join(word_list[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).rstrip()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text: symbol-heavy, uppercase or repetitive, depending on the seed."""
    word_list = prose(seed, words).split()
    return [
        "### ".join(word_list),
        "!! ".join(word_list).upper(),
        " ".join(sorted(word_list[:3] * (words // 3))),
    ][seed % 3]


def reference_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate texts and rows, and two texts sharing an ID."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r "),
        (9004, "one"),
        (9005, "İstanbul ÀB 𝒳😀 漢字\N{NO-BREAK SPACE}x\x00y <|endoftext|> we'll"),
        (9006, prose(9006, 40_000)),
        (9007, prose(9007, 30)),
        (9007, prose(9007, 30)),
        (9008, prose(9007, 30)),
        (9009, prose(1_9009, 30)),
        (9009, prose(2_9009, 30)),
        (9010, prose(9010, 30)),
        (9010, prose(9010, 30)),
        (None, prose(9011, 30)),
        (-(2**63), prose(9012, 30)),
        (2**63 - 1, prose(9013, 30)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, plus extra columns with conflicting names."""
    padded_rows = [(*row, None)[:3] for row in rows]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in padded_rows], schema
    )
    return add_conflicting_columns(
        spark.createDataFrame(table).coalesce(num_partitions)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CONFLICTING_COLUMNS``, plus a map column, which cannot be sorted."""
    return df.withColumns(
        {
            **{name: lit(name) for name in CONFLICTING_COLUMNS},
            "tags": expr("map('a', 1)"),
        }
    )


def write_corpus(folder: Path, num_docs: int) -> str:
    """Write a corpus with duplicates, a skewed source and one low-quality document in seven, and return its folder."""
    texts = [(junk if i % 7 == 0 else prose)(i, 150 + i % 90) for i in range(num_docs)]
    for i in range(3, num_docs - 2, 21):
        texts[i + 1], texts[i + 2] = texts[i], texts[i].replace(" ", "  ", 1)
    hosts = ["example.org", "www.Example.org", "shop.example.com", "example.net"]
    paths = ["/en/1", "/en/23?x=1", "/es/", "/de/4#top", "/fr/5", "", "/"]
    vectors = np.random.default_rng(0).normal(size=(num_docs, 16)).astype(np.float32)
    vectors[1::10] = vectors[: num_docs - 1 : 10] * 2
    ids = pa.array(range(num_docs), pa.int64())
    sources = ["hot" if i % 3 == 0 else f"s{i % 5}" for i in range(num_docs)]
    urls = [f"https://{hosts[i % 4]}{paths[i % 7]}" for i in range(num_docs)]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": pa.array(texts, pa.string()),
            "source": pa.array(sources, pa.string()),
        },
        "labels": {
            "doc_id": ids,
            "quality": pa.array([int(i % 7 > 0) for i in range(num_docs)], pa.int32()),
        },
        "pages": {"page_id": ids, "url": pa.array(urls, pa.string())},
        "embeddings": {
            "vec_id": ids,
            "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
            "label": pa.array([i // 50 for i in range(num_docs)], pa.int32()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a public tokenizer in ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    """Encode the full text directly with the ``tokenizers`` library and return its token IDs."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Unpack token IDs from little-endian uint32 bytes."""
    return np.frombuffer(packed_ids, "<u4").tolist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
