"""Detect and collapse periodic runs (consecutively repeated phrases), as found in generated text and broken pages."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from musterbook.llm.documents import doc_id, text_or_empty
from musterbook.llm.suffix_arrays import find_all_runs
from musterbook.llm.tasks import (
    Batches,
    sizes_to_offsets,
    map_batches,
    rebatch_by_text_size,
)
from musterbook.llm.words import split_words

MIN_WORDS = 6
MIN_REPEATS = 4

_TEXT_BYTES_PER_BATCH = (
    1 << 18
)  # Small enough for a batch's arrays to fit in the CPU cache.
_RUN_FIELDS = ("start", "length", "period")
_RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Find all runs of at least ``min_words`` words and ``min_repeats`` periods, and collapse the repeats in each text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal span in which words one
    ``period`` apart are equal, where ``period`` is the smallest such distance. Runs may overlap or nest.

    Returns per row: ``doc_id``, ``n_words``, ``runs`` (``start``, ``length``, ``period``) sorted by start and then
    period, and ``collapsed``, the space-joined words left after removing all but the first period of each run.

    A null or blank text has no runs and collapses to an empty string. Long texts are searched in full, for periods of
    any length, using about 80 bytes of memory per word. Duplicate rows and rows with a null id each get a result. Other
    columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    if min_repeats < 2:
        raise ValueError("A run holds its period at least twice.")
    return map_batches(
        docs.select(doc_id(), text_or_empty()),
        partial(_find_runs_in_batches, min_words, min_repeats),
        _RUNS_SCHEMA,
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio, compared exactly, or null if there are no runs."""

    def keep_best(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), keep_best)


def _find_runs_in_batches(
    min_words: int, min_repeats: int, batches: Batches
) -> Batches:
    """Find and collapse runs with one suffix array per batch. Texts share no symbols, so a run never spans two texts."""
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        words = split_words(batch["text"])
        runs = find_all_runs(words.symbols())
        start, length, period = runs[
            runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])
        ].T

        word_counts = words.per_text()
        doc_indices = words.text[start]
        run_structs = pa.StructArray.from_arrays(
            [start - sizes_to_offsets(word_counts)[doc_indices], length, period],
            _RUN_FIELDS,
        )
        repeat_ends = np.zeros(len(words.text), np.int64)
        np.maximum.at(repeat_ends, start + period, start + length)
        is_kept = np.maximum.accumulate(repeat_ends) <= np.arange(len(repeat_ends))
        kept_words = pa.ListArray.from_arrays(
            sizes_to_offsets(words.per_text(is_kept)), words.values.filter(is_kept)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": word_counts,
                "runs": pa.ListArray.from_arrays(
                    sizes_to_offsets(np.bincount(doc_indices, minlength=len(batch))),
                    run_structs,
                ),
                "collapsed": pc.binary_join(
                    kept_words, pa.scalar(" ", words.values.type)
                ),
            }
        )
