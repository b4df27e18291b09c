"""Three randomness tests that distinguish generated keys from human-written or sequential strings.

Each token is decoded with the smallest alphabet that contains all its symbols. The tests are
chi-squared on symbol counts, runs up and down, and serial correlation (Knuth, TAOCP 2, 3.3.2).

Failing to reject randomness is weak evidence for a short token, since a long word passes too. Each
statistic is therefore also compared with a baseline for ordinary strings, and only the distance
from that baseline counts as evidence. All distances are z-scores under a normal approximation.
"""

from __future__ import annotations

from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS
from typing import NamedTuple

import numpy as np

from creditloom.llm import arrays


class Encoding(NamedTuple):
    """An `alphabet` and the minimum index of coincidence of ordinary strings that use it.

    Prose scores about 0.065. Mixed case, digits and separators lower it; zero padding raises it.
    """

    name: str
    alphabet: str
    ordinary_coincidence: float


# Sorted by ascending alphabet size. Ordinary decimal numbers, such as order and card numbers, are
# as uniform as random ones, so digit-only tokens provide no evidence.
ENCODINGS = (
    Encoding("decimal", DIGITS, 0.1),
    Encoding("lower_hex", DIGITS + "abcdef", 0.15),
    Encoding("upper_hex", DIGITS + "ABCDEF", 0.15),
    Encoding("lower_letters", LOWER, 0.06),
    Encoding("upper_letters", UPPER, 0.06),
    Encoding("base32", UPPER + "234567", 0.06),
    Encoding("lower_base36", DIGITS + LOWER, 0.055),
    Encoding("upper_base36", DIGITS + UPPER, 0.055),
    Encoding("letters", UPPER + LOWER, 0.045),
    Encoding("base62", DIGITS + UPPER + LOWER, 0.045),
    Encoding("base64", UPPER + LOWER + DIGITS + "+/", 0.045),
    Encoding("base64url", UPPER + LOWER + DIGITS + "-_", 0.045),
)

# Non-random baselines: the maximum turning point rate of sequential strings such as "abcdef", and
# the minimum absolute serial correlation of trending or alternating strings.
ORDINARY_TURN_RATE = 0.25
ORDINARY_CORRELATION = 0.8

# A token is rejected as non-random if its absolute z-score reaches this value in any test.
REJECTION_DISTANCE = 4.0

_ALPHABET_SIZES = np.array([len(encoding.alphabet) for encoding in ENCODINGS])
_COINCIDENCE_RATES = np.array([encoding.ordinary_coincidence for encoding in ENCODINGS])
_BYTE_TO_SYMBOL = np.array(
    [
        [encoding.alphabet.find(chr(byte)) for byte in range(256)]
        for encoding in ENCODINGS
    ]
)
_ENCODING_BITMASKS = ((_BYTE_TO_SYMBOL >= 0) << np.arange(len(ENCODINGS))[:, None]).sum(
    axis=0
)


class Distances(NamedTuple):
    """Per-token z-scores against both baselines; a higher `from_ordinary` means more random."""

    from_random: np.ndarray
    from_ordinary: np.ndarray


def score_randomness(
    data: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's index in `ENCODINGS` and its randomness z-score.

    `data` holds the concatenated bytes of tokens with the given `lengths`, each at least 4. A key
    must differ from ordinary strings in all three tests, so the minimum score is used (Berger,
    1982). Tokens that match no alphabet or are rejected by any test score negative infinity.
    """
    encoding_mask = np.bitwise_and.reduceat(
        _ENCODING_BITMASKS[data], arrays.sizes_to_offsets(lengths)[:-1]
    )
    encoding_idx = np.where(
        encoding_mask > 0, np.bitwise_count((encoding_mask & -encoding_mask) - 1), 0
    )
    token_idx = np.repeat(np.arange(len(lengths)), lengths)
    values = np.maximum(_BYTE_TO_SYMBOL[encoding_idx[token_idx], data], 0)
    alphabet_sizes = _ALPHABET_SIZES[encoding_idx]
    from_random, from_ordinary = zip(
        uniformity_test(
            values, token_idx, lengths, alphabet_sizes, _COINCIDENCE_RATES[encoding_idx]
        ),
        runs_test(values, token_idx, lengths, alphabet_sizes),
        serial_test(values, token_idx, lengths),
    )
    is_candidate = (encoding_mask > 0) & (
        np.max(np.abs(from_random), axis=0) < REJECTION_DISTANCE
    )
    return encoding_idx, np.where(is_candidate, np.min(from_ordinary, axis=0), -np.inf)


def uniformity_test(
    values: np.ndarray,
    token_idx: np.ndarray,
    lengths: np.ndarray,
    alphabet_sizes: np.ndarray,
    coincidence: np.ndarray,
) -> Distances:
    """Run Pearson's chi-squared test on symbol counts; the ordinary baseline is non-central."""
    cells, counts = np.unique(
        token_idx * _ALPHABET_SIZES.max() + values, return_counts=True
    )
    sum_squares = np.bincount(
        cells // _ALPHABET_SIZES.max(), counts.astype(float) ** 2, len(lengths)
    )
    chi2 = alphabet_sizes * sum_squares / lengths - lengths
    dof = alphabet_sizes - 1

    def z_score(noncentrality: np.ndarray | float) -> np.ndarray:
        """Apply the Wilson-Hilferty cube root approximation in Abdel-Aty's non-central form."""
        variance = 2 * (dof + 2 * noncentrality) / (9 * (dof + noncentrality) ** 2)
        return (np.cbrt(chi2 / (dof + noncentrality)) - 1 + variance) / np.sqrt(
            variance
        )

    return Distances(
        z_score(0.0), -z_score((lengths - 1) * (alphabet_sizes * coincidence - 1))
    )


def runs_test(
    values: np.ndarray,
    token_idx: np.ndarray,
    lengths: np.ndarray,
    alphabet_sizes: np.ndarray,
) -> Distances:
    """Test the number of runs up and down by counting turning points (peaks and troughs)."""
    slope = np.sign(np.diff(values))
    is_turn = (slope[:-1] * slope[1:] < 0) & (token_idx[:-2] == token_idx[2:])
    n_turns = np.bincount(token_idx[2:], is_turn, len(lengths))
    random_rate = (
        (alphabet_sizes - 1) * (2 * alphabet_sizes - 1) / (3 * alphabet_sizes**2)
    )
    # The second term corrects for adjacent ties, to within 5% for alphabets of ten or more symbols.
    std_dev = np.sqrt((16 * lengths - 29) / 90 + 1.2 * lengths / alphabet_sizes)
    rates = (random_rate, ORDINARY_TURN_RATE)
    return Distances(*((n_turns - rate * (lengths - 2)) / std_dev for rate in rates))


def serial_test(
    values: np.ndarray, token_idx: np.ndarray, lengths: np.ndarray
) -> Distances:
    """Test the lag-1 serial correlation of symbols using Fisher's z-transformation."""
    centred = (
        values - (np.bincount(token_idx, values, len(lengths)) / lengths)[token_idx]
    )
    products = centred[:-1] * centred[1:] * (token_idx[:-1] == token_idx[1:])
    sum_squares = np.maximum(np.bincount(token_idx, centred**2, len(lengths)), 1e-9)
    correlation = np.bincount(token_idx[1:], products, len(lengths)) / sum_squares
    fisher_z = np.arctanh(np.minimum(np.abs(correlation), 0.999999))
    scale = np.sqrt(lengths - 3)
    return Distances(
        fisher_z * scale, (np.arctanh(ORDINARY_CORRELATION) - fisher_z) * scale
    )
