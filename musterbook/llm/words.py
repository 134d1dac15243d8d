"""Split batches of texts into flat arrays of words or lines for vectorized processing with NumPy."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word delimiters: space and the control characters from tab to carriage return.
WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class TextSegments:
    """Segment ``values`` in reading order, with the batch index of each segment's source text."""

    values: pa.Array
    text: np.ndarray
    batch_size: int

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum the segment weights for each text, or count its segments if no weights are given."""
        return np.bincount(self.text, weights, self.batch_size).astype(np.int64)

    def symbols(self) -> np.ndarray:
        """Return an integer ID per segment. Only identical segments of the same text share an ID."""
        return factorize_pairs(self.text, factorize(self.values))


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into non-empty words delimited by ``WHITE_SPACE``."""
    words = pc.ascii_split_whitespace(texts)
    return _non_empty_segments(words, words.flatten())


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts into non-blank lines, preserving whitespace. Only a line feed ends a line."""
    lines = pc.split_pattern(texts, "\n")
    return _non_empty_segments(lines, pc.ascii_ltrim(lines.flatten(), WHITE_SPACE))


def factorize(values: pa.Array) -> np.ndarray:
    """Encode values as zero-based integer IDs in order of first occurrence."""
    return values.dictionary_encode().indices.to_numpy()


def factorize_pairs(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Encode the element-wise pairs of two factorized arrays as integer IDs."""
    return factorize(pa.array(left_ids.astype(np.int64) << 32 | right_ids))


def _non_empty_segments(
    segments: pa.ListArray, trimmed_values: pa.Array
) -> TextSegments:
    is_non_empty = pc.binary_length(trimmed_values).to_numpy() > 0
    text_indices = np.repeat(
        np.arange(len(segments), dtype=np.int32), segments.value_lengths()
    )
    return TextSegments(
        segments.flatten().filter(is_non_empty),
        text_indices[is_non_empty],
        len(segments),
    )
