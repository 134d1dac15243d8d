"""Document-level surface features that distinguish prose from low-quality text in any space-delimited language."""

import math
import string
from collections.abc import Iterator

import numpy as np

# UTF-8 byte classes. Non-ASCII characters are counted by their leading byte.
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(0xC0, 0x100)),
    "digit": string.digits.encode(),
    "pause": b".,;:",
    "exclamation": b"!?",
    "symbol": string.punctuation.encode().translate(None, b".,;:!?'\"-()"),
    "control": bytes([*range(0x09), *range(0x0E, 0x20)]),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    np.float64,
)
_NGRAM_SIZES = (1, 2, 4, 8)
_HASH_MULTIPLIER = 1_000_003


def text_features(text: bytes) -> np.ndarray:
    """Return the features of a UTF-8 text: ratios in [0, 1], then their square roots to emphasize small values."""
    ratios = np.minimum(np.fromiter(_ratio_features(text), np.float32), 1)
    return np.concatenate([ratios, np.sqrt(ratios)])


def _ratio_features(text: bytes) -> Iterator[float]:
    """Yield ratio features, smoothing the denominators so that very short texts do not produce extreme values."""
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    class_counts = dict(
        zip(_BYTE_CLASSES, (_BYTE_CLASS_MATRIX @ byte_counts).tolist(), strict=True)
    )
    word_hashes = np.fromiter(map(hash, text.lower().split()), np.int64)
    lines = text.splitlines()
    n_letters = (
        class_counts["lower"] + class_counts["upper"] + class_counts["non_ascii"]
    )
    per_word = 1 / (len(word_hashes) + 2)

    yield class_counts["upper"] / (n_letters + 10)
    yield class_counts["digit"] / (n_letters + class_counts["digit"] + 10)
    yield n_letters * per_word / 20
    yield from (
        class_counts[byte_class] * per_word
        for byte_class in ("pause", "exclamation", "symbol", "control")
    )
    yield (class_counts["exclamation"] + class_counts["symbol"]) * per_word
    yield len(lines) * per_word
    yield (len(lines) - len(set(lines))) / (len(lines) + 2)
    yield math.log1p(len(word_hashes)) / 20
    yield np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) * per_word

    ngram_hashes = word_hashes
    for n in _NGRAM_SIZES:
        sorted_hashes = np.sort(ngram_hashes)
        yield np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1]) * per_word
        ngram_hashes = ngram_hashes[:-n] * (_HASH_MULTIPLIER + 2 * n) + ngram_hashes[n:]


FEATURE_COUNT = len(text_features(b""))
