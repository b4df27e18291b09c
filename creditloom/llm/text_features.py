"""Feature hashing for a document's vocabulary, typography and repetition."""

from __future__ import annotations

import string
import zlib

import numpy as np

PREFIX_BYTES = 5

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Character classes: `A` for uppercase, `0` for digits, `a` for lowercase and non-ASCII bytes.
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_hashed_features(text: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices (below `2 ** bits`) and values of a UTF-8 text; never empty.

    There are four feature families: lowercase words, word prefixes, character-class trigrams, and
    the distance to each word bigram's previous occurrence. Each value is the square root of the
    feature's relative frequency in its family, so the norm is independent of text length.
    """
    words = text.lower().translate(_PUNCTUATION_TO_SPACE).split() or [b""]
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    prefixes = np.array(words, "S8").view("<u8") & (2 ** (8 * PREFIX_BYTES) - 1)
    char_classes = np.frombuffer(
        b"\n%b\n\n" % text.translate(_CHAR_CLASS_TABLE), np.uint8
    ).astype(np.uint32)
    trigrams = (char_classes[:-2] << 16) | (char_classes[1:-1] << 8) | char_classes[2:]

    families = (word_hashes, prefixes, trigrams, _bigram_repeat_gaps(word_hashes))
    family_sizes = np.array([len(family) for family in families])
    family_ids = np.repeat(np.arange(4, dtype=np.uint64), family_sizes)
    features = np.concatenate(families, dtype=np.uint64, casting="unsafe")
    indices = (((features << 2) | family_ids) * _HASH_MULTIPLIER) >> (64 - bits)
    keys, counts = np.unique(
        ((indices << 2) | family_ids).astype(np.int32), return_counts=True
    )
    return keys >> 2, np.sqrt(counts / family_sizes[keys & 3], dtype=np.float32)


def _bigram_repeat_gaps(word_hashes: np.ndarray) -> np.ndarray:
    """Return the bit length of each bigram's distance to its previous occurrence, or 0 if none."""
    bigram_hashes = word_hashes.copy()
    bigram_hashes[1:] += word_hashes[:-1] * _HASH_MULTIPLIER
    # Pack the hash into the high bits, so a single sort orders by bigram and then by position.
    packed = np.sort(
        (bigram_hashes << 32) | np.arange(len(bigram_hashes), dtype=np.uint64)
    )
    gaps = np.zeros(len(bigram_hashes))
    gaps[1:] = (packed[1:] - packed[:-1]) * (packed[1:] >> 32 == packed[:-1] >> 32)
    return np.frexp(gaps)[1]
