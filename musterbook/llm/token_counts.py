"""Exact token counts for every prefix of a text, computed with dynamic programming.

Truncation changes the merges at the end of a text, so prefix counts cannot be derived from the full text's token ids;
the count can even decrease as the prefix grows. However, removing the last token of a BPE encoding leaves the encoding
of the remaining prefix. So ``count[i] = count[i - len(last[i])] + 1``, and each ``last[i]`` follows from earlier ones.
Once the counts are stored, truncation and token budget queries become array lookups.
"""

import json
import math
import re
from collections import defaultdict
from functools import lru_cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    element_at,
    get,
    greatest,
    least,
    lit,
    size,
    transform,
    when,
)

from musterbook.llm.documents import doc_id, text_or_empty
from musterbook.llm.tasks import (
    Batches,
    sizes_to_offsets,
    map_batches,
    rebatch_by_text_size,
)
from musterbook.llm.tokenizing import (
    WordCache,
    broadcast_tokenizer,
    supports_wordwise_encoding,
    load_tokenizer,
)

# Contractions that the byte-level pre-tokenizer keeps whole, but splits when truncated to two characters.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def prefix_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None, keep_text: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_tokens``, whose element i is the token count of the first i characters.

    Counts match the ``tokenizers`` library without added special tokens; a special token that appears in the text
    counts as one token. The tokenizer must be plain byte-level BPE. If ``keep_text`` is false, ``text`` is replaced by
    its UTF-8 length, ``n_bytes``, to avoid serializing the text back from the Python workers.

    Null or empty text yields ``[0]``, and long text is never truncated. Every input row produces a result, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    _get_word_cache(
        definition.value
    )  # Fail fast on the driver if the tokenizer is unsupported.
    text_field_ddl = "text string" if keep_text else "n_bytes long"
    schema = f"doc_id long, {text_field_ddl}, prefix_tokens array<int>"
    return map_batches(
        docs.select(doc_id(), text_or_empty()),
        partial(_count_prefix_tokens, definition, keep_text),
        schema,
    )


def total_tokens() -> Column:
    """Return the token count of the full text, for rows of ``prefix_token_counts``."""
    return element_at("prefix_tokens", -1).cast("long")


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, for rows of ``prefix_token_counts``."""
    index = least(greatest(lit(n_chars), lit(0)), size("prefix_tokens") - 1)
    return get("prefix_tokens", index.cast("int")).cast("long")


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the character length of the longest prefix within a token budget, for rows of ``prefix_token_counts``."""
    valid_lengths = transform(
        "prefix_tokens",
        lambda n_tokens, n_chars: when(n_tokens <= budget, n_chars).otherwise(0),
    )
    return when(total_tokens() <= budget, size("prefix_tokens") - 1).otherwise(
        array_max(valid_lengths)
    )


def truncate_to_budget(prefix_counts: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate ``prefix_token_counts`` rows to a token budget, returning ``doc_id``, ``text`` and ``n_tokens``."""
    with_cutoff = prefix_counts.withColumn("characters", longest_prefix_within(budget))
    text = F.left("text", "characters")
    n_tokens = tokens_in_prefix(col("characters"))
    return with_cutoff.select("doc_id", text.alias("text"), n_tokens.alias("n_tokens"))


class PrefixTokenCounter:
    """Computes prefix token counts for a tokenizer. Tokens are strings with one character per byte, as in its JSON."""

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        model = json.loads(definition)["model"]
        if not supports_wordwise_encoding(tokenizer) or model.get("ignore_merges"):
            raise ValueError("Prefix counts need a plain byte-level BPE tokenizer.")
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )

        # Maps right token -> left token -> (merge rank, merged token).
        self._merges: dict[str, dict[str, tuple[int, str]]] = defaultdict(dict)
        # Maps each token to the right spine of its merge tree, as (token, rank of the merge that consumed it) pairs.
        self._right_ends = {
            byte: ((byte, math.inf),) for byte in tokenizer.pre_tokenizer.alphabet()
        }
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merged = left + right
            if (
                merged in self._right_ends
                or left not in self._right_ends
                or right not in self._right_ends
            ):
                raise ValueError(
                    "Prefix counts need each token to come from one merge of earlier tokens."
                )
            self._merges[right][left] = rank, merged
            self._right_ends[merged] = (
                *self._right_ends[right][:-1],
                (right, rank),
                (merged, math.inf),
            )

    def counts(self, text: str) -> list[int]:
        """Return the token count of ``text[:i]`` for every i."""
        counts, start = [0], 0
        for match in self._added.finditer(text):
            self._extend(counts, text[start : match.end() - 1])
            counts.append(counts[match.start()] + 1)
            start = match.end()
        self._extend(counts, text[start:])
        return counts

    def steps(self, words: list[str]) -> pa.ListArray:
        """Return the per-character token count deltas for each word."""
        deltas = [
            [after - before for before, after in pairwise(self.counts(word))]
            for word in words
        ]
        return pa.array(deltas, pa.list_(pa.int16()))

    def _extend(self, counts: list[int], text: str) -> None:
        """Append prefix counts for text without added tokens, which is pre-tokenized into pieces before merging."""
        base_offset, prev_start = len(counts) - 1, 0
        base_count = prev_base_count = counts[-1]
        for piece, (start, stop) in self._split(text):
            counts_by_byte = self._count_bytes(piece, base_count)
            if len(piece) == stop - start:
                counts += counts_by_byte[1:]
            else:
                counts += (
                    counts_by_byte[end]
                    for end in accumulate(
                        len(char.encode()) for char in text[start:stop]
                    )
                )
            # A prefix ending here is pre-tokenized differently in two cases: whitespace is grouped with the
            # preceding whitespace, and an incomplete contraction is split.
            if start and text[start - 1 : start + 1].isspace():
                counts[base_offset + start + 1] = prev_base_count + self._total(
                    text[prev_start : start + 1]
                )
            elif piece in _LONG_CONTRACTIONS:
                counts[-2] = base_count + self._total(piece[:2])
            prev_start = start
            prev_base_count = base_count
            base_count = counts_by_byte[-1]

    def _total(self, text: str) -> int:
        return sum(self._count_bytes(piece, 0)[-1] for piece, _ in self._split(text))

    def _count_bytes(self, piece: str, base_count: int) -> list[int]:
        """Return the token count of every byte prefix of ``piece``, offset by ``base_count``.

        Each new byte starts as its own token. It merges with its left neighbour if that merge has a lower rank than
        the one that consumed the neighbour in the shorter prefix. This repeats leftwards until no merge applies.
        """
        merges = self._merges
        right_spines = self._right_ends
        counts, last_token_spines = [base_count], [()]
        for end, token in enumerate(piece, 1):
            start = end - 1
            while candidate_merges := merges.get(token):
                for neighbour, consumed_rank in last_token_spines[start]:
                    if (merge := candidate_merges.get(neighbour)) and merge[
                        0
                    ] < consumed_rank:
                        token = merge[1]
                        start = end - len(token)
                        break
                else:
                    break
            counts.append(counts[start] + 1)
            last_token_spines.append(right_spines[token])
        return counts


@lru_cache(maxsize=1)
def _get_word_cache(definition: str) -> WordCache:
    return WordCache(PrefixTokenCounter(definition).steps)


def _count_prefix_tokens(
    definition: Broadcast, keep_text: bool, batches: Batches
) -> Batches:
    for batch in rebatch_by_text_size(batches):
        deltas = _get_word_cache(definition.value).apply(batch["text"])
        starts = deltas.offsets.to_numpy()[:-1]
        lengths = deltas.value_lengths().to_numpy() + 1
        counts = np.cumsum(
            np.insert(deltas.values.to_numpy(), starts, 0), dtype=np.int32
        )
        offsets = sizes_to_offsets(lengths).astype(np.int32)
        counts -= np.repeat(counts[offsets[:-1]], lengths)
        output_batch = (
            batch
            if keep_text
            else batch.set_column(
                1, "n_bytes", pc.binary_length(batch["text"]).cast("int64")
            )
        )
        yield output_batch.append_column(
            "prefix_tokens", pa.ListArray.from_arrays(offsets, counts)
        )
