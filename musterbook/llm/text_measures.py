"""Per-document text metrics used by quality rules."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from musterbook.llm.documents import text_or_empty
from musterbook.llm.tasks import Batches, map_batches, rebatch_by_text_size
from musterbook.llm.words import TextSegments, split_lines, factorize_pairs, split_words
from musterbook.sources.layout import to_ddl, columns_of_type

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
WINDOW_WORDS = 3

# Characters that are common in markup and spam, and rare in prose.
_SYMBOL_PATTERN = "[#*$%&|<>]"
_TEXT_BYTES_PER_BATCH = (
    1 << 18
)  # Small enough for the hash tables to fit in the CPU cache.


def compute_text_metrics(
    docs: DataFrame, passthrough_cols: Sequence[Column]
) -> DataFrame:
    """Return ``passthrough_cols`` and the ``METRIC_COLUMNS`` for each row's full text. Metrics are 0 for null text.

    - ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total length in code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and how many of them duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated n-gram of size ``WINDOW_WORDS``, including its first occurrence.
    """
    texts = docs.select(*passthrough_cols, text_or_empty())
    return map_batches(
        texts,
        _compute_batch_metrics,
        to_ddl(
            {
                **dict(texts.drop("text").dtypes),
                **columns_of_type("bigint", *METRIC_COLUMNS),
            }
        ),
    )


def _compute_batch_metrics(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        columns = dict(zip(batch.column_names, batch.columns, strict=True))
        texts = columns.pop("text")
        words = split_words(texts)
        lines = split_lines(texts)
        is_duplicate = np.ones(len(lines.text), bool)
        is_duplicate[np.unique(lines.symbols(), return_index=True)[1]] = False
        yield pa.record_batch(
            {
                **columns,
                "n_words": words.per_text(),
                "word_chars": words.per_text(pc.utf8_length(words.values).to_numpy()),
                "n_symbols": pc.count_substring_regex(texts, _SYMBOL_PATTERN).cast(
                    pa.int64()
                ),
                "n_lines": lines.per_text(),
                "n_dup_lines": lines.per_text(is_duplicate),
                "n_repeat_words": words.per_text(_repeated_ngram_mask(words)),
            }
        )


def _repeated_ngram_mask(words: TextSegments) -> np.ndarray:
    word_ids = words.symbols()
    last_offset = WINDOW_WORDS - 1
    starts = np.flatnonzero(words.text[:-last_offset] == words.text[last_offset:])
    ngram_ids = word_ids[starts]
    for offset in range(1, WINDOW_WORDS):
        ngram_ids = factorize_pairs(ngram_ids, word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(WINDOW_WORDS):
        is_covered[starts + offset] = True
    return is_covered
