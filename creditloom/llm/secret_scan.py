"""Detect credentials in text using known patterns and randomness tests.

A single pass matches `SECRET_PATTERNS` and scores every long token with the tests in `randomness`.
Among millions of long words, some will look random by chance, so score thresholds are calibrated
over the whole corpus by controlling the false discovery rate (Benjamini and Hochberg, 1995) within
each stratum of encoding and length class. Stratifying keeps the many short tokens from raising the
threshold for long ones, and long tokens from lowering it for short ones.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import ColumnOrName
from creditloom.llm import arrays, randomness
from creditloom.llm.corpus import null_to_empty
from creditloom.runtime import materialize


class SecretPattern(NamedTuple):
    """A regex whose last group captures a `kind` of secret of at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{12,})", 16),
    SecretPattern("hex", r"([0-9a-f]{32,})", 32),
)

# Kind assigned to secrets detected only by the randomness tests.
RANDOM_KIND = "random"
SECRET_KINDS = (*(pattern.kind for pattern in SECRET_PATTERNS), RANDOM_KIND)

# Minimum length for a randomness test. Length classes double from here; the last is unbounded.
MIN_TOKEN_CHARS = 16
NUM_LENGTH_CLASSES = 5
NUM_STRATA = len(randomness.ENCODINGS) * NUM_LENGTH_CLASSES

# Cap on the `evidence` score, which is measured in tenths of a standard deviation, rounded down.
MAX_SCORE = 100

# Bytes of text that a task scans per batch.
TEXT_BYTES_PER_BATCH = 2**21

_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_TOKEN_BYTE = _IS_ALPHANUMERIC | np.isin(np.arange(256), list(b"+/_-"))

_SCAN_SCHEMA = """
    doc_id bigint,
    matches array<struct<start: bigint, kind_no: bigint, end: bigint>>,
    tokens array<struct<
        start: bigint, end: bigint, stratum: bigint, evidence: bigint, is_matched: boolean,
        spelling: binary>>"""


def find_secrets(
    documents: DataFrame,
    false_discovery_rate: float = 0.05,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and `secrets` (`kind`, `start`, `end`), sorted by start and kind.

    Offsets are zero-based code point positions with exclusive ends. Matches of the same pattern are
    leftmost and non-overlapping; matches of different patterns may overlap. A token that passes the
    randomness tests and is not covered by a match is reported as `RANDOM_KIND`. Within each
    encoding and length class, the expected share of false positives among distinct passing tokens
    is at most `false_discovery_rate`, provided ordinary strings fit the model in `randomness`.

    The span of an assignment covers only its value, the part that needs redacting. With
    `whole_matches`, the span starts at the keyword instead.

    Null and empty texts have no secrets. Texts are scanned in full, using memory proportional to
    their length. Returns one row per input row, including duplicates and null ids, but calibration
    counts each distinct token once. Other columns are ignored. Empty input produces empty output.
    """
    _validate_fdr(false_discovery_rate)
    scanned = materialize(_scan_documents(documents, whole_matches), "secret-scan")
    thresholds = F.lit(_compute_stratum_thresholds(scanned, false_discovery_rate))

    def is_random_secret(token: Column) -> Column:
        return ~token.is_matched & (token.evidence >= thresholds[token.stratum])

    def to_match(token: Column) -> Column:
        kind_no = F.lit(SECRET_KINDS.index(RANDOM_KIND)).alias("kind_no")
        return F.struct(token.start.alias("start"), kind_no, token.end.alias("end"))

    def to_secret(match: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[match.kind_no].alias("kind")
        return F.struct(kind, match.start.alias("start"), match.end.alias("end"))

    all_matches = F.concat(
        "matches", F.transform(F.filter("tokens", is_random_secret), to_match)
    )
    return scanned.select(
        "doc_id", F.transform(F.sort_array(all_matches), to_secret).alias("secrets")
    )


def calibrate_thresholds(
    documents: DataFrame, false_discovery_rate: float = 0.05
) -> list[int]:
    """Return the per-stratum score thresholds that `find_secrets` would use for `documents`."""
    _validate_fdr(false_discovery_rate)
    return _compute_stratum_thresholds(_scan_documents(documents), false_discovery_rate)


def encode_with_newline(text: ColumnOrName) -> Column:
    """Encode text as bytes with a trailing newline, so tokens cannot span concatenated texts."""
    return F.concat(null_to_empty(text), F.lit("\n")).cast("binary")


def locate_candidates(
    texts: pa.Array, data: np.ndarray, offsets: np.ndarray, whole_matches: bool = False
) -> tuple[dict, dict]:
    """Return all pattern matches and all scored tokens, each as a dict of field arrays.

    `texts` must come from `encode_with_newline`, and `data` and `offsets` from `flatten_bytes`.
    """
    match_start, kind_no, match_end = _match_patterns(
        texts, data, offsets, whole_matches
    )
    start, end, encoding, score = _score_tokens(data)
    length_class = np.minimum(
        np.log2((end - start) // MIN_TOKEN_CHARS), NUM_LENGTH_CLASSES - 1
    )
    max_match_end = np.maximum.accumulate(np.concatenate([[0], match_end]))
    tokens = {
        "start": start,
        "end": end,
        "stratum": encoding.astype(np.int64) * NUM_LENGTH_CLASSES
        + length_class.astype(np.int64),
        "evidence": np.clip(10 * score, 0, MAX_SCORE).astype(np.int64),
        "is_matched": max_match_end[np.searchsorted(match_start, start, "right")]
        >= end,
    }
    return {"start": match_start, "kind_no": kind_no, "end": match_end}, tokens


def compute_fdr_threshold(score_counts: Mapping[int, int], rate: float) -> int:
    """Return the lowest score threshold whose estimated false discovery rate is at most `rate`."""
    n_tested = sum(score_counts.values())
    n_passing = 0
    threshold = MAX_SCORE + 1
    for score in range(MAX_SCORE, 0, -1):
        n_passing += score_counts.get(score, 0)
        expected_false_positives = n_tested * math.erfc(score / 10 / math.sqrt(2)) / 2
        if n_passing and expected_false_positives <= rate * n_passing:
            threshold = score
    return threshold


def _validate_fdr(rate: float) -> None:
    if not 0 < rate < 1:
        raise ValueError("false_discovery_rate must lie between 0 and 1")


def _scan_documents(documents: DataFrame, whole_matches: bool = False) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("bigint"), encode_with_newline("text").alias("text")
    )
    # Keep only each token's position and hash so plaintext secrets never reach shared storage.
    hashed_tokens = F.transform(
        "tokens", lambda token: token.withField("spelling", F.xxhash64(token.spelling))
    )
    scan = partial(_scan, whole_matches=whole_matches)
    return texts.mapInArrow(scan, _SCAN_SCHEMA).withColumn("tokens", hashed_tokens)


def _compute_stratum_thresholds(scanned: DataFrame, rate: float) -> list[int]:
    """Compute each stratum's threshold from a score histogram with a fixed number of bins."""
    distinct_tokens = (
        scanned.select(F.inline("tokens")).drop("start", "end", "is_matched").distinct()
    )
    histograms = defaultdict(dict)
    for stratum, score, count in (
        distinct_tokens.groupBy("stratum", "evidence").count().collect()
    ):
        histograms[stratum][score] = count
    return [
        compute_fdr_threshold(histograms[stratum], rate)
        for stratum in range(NUM_STRATA)
    ]


def _scan(
    batches: Iterator[pa.RecordBatch], whole_matches: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in arrays.iter_batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), TEXT_BYTES_PER_BATCH
        ):
            yield _scan_texts(
                batch["doc_id"][batch_slice], batch["text"][batch_slice], whole_matches
            )


def _scan_texts(
    doc_ids: pa.Array, texts: pa.Array, whole_matches: bool
) -> pa.RecordBatch:
    data, offsets = arrays.flatten_bytes(texts)
    continuation_positions = np.flatnonzero((data & 0xC0) == 0x80)

    def to_code_point_offsets(byte_positions: np.ndarray) -> np.ndarray:
        text_starts = offsets[np.searchsorted(offsets, byte_positions, "right") - 1]
        n_continuations = np.searchsorted(
            continuation_positions, [text_starts, byte_positions]
        )
        return byte_positions - text_starts - (n_continuations[1] - n_continuations[0])

    def group_by_document(**fields: np.ndarray | pa.Array) -> pa.ListArray:
        list_offsets = np.searchsorted(fields["start"], offsets)
        fields |= {
            name: to_code_point_offsets(fields[name]) for name in ("start", "end")
        }
        return arrays.to_list_array(
            pa.record_batch(fields).to_struct_array(), list_offsets
        )

    matches, tokens = locate_candidates(texts, data, offsets, whole_matches)
    sizes = tokens["end"] - tokens["start"]
    token_bytes = data[arrays.ranges(tokens["start"], sizes)]
    tokens = group_by_document(
        **tokens,
        spelling=arrays.to_binary_array(token_bytes, arrays.sizes_to_offsets(sizes)),
    )
    return pa.record_batch(
        {"doc_id": doc_ids, "matches": group_by_document(**matches), "tokens": tokens}
    )


def _match_patterns(
    texts: pa.Array, data: np.ndarray, offsets: np.ndarray, whole_matches: bool
) -> np.ndarray:
    """Return the starts, kinds and ends of all pattern matches in `data`, in sorted order.

    Arrow prefilters to the few texts with a match but cannot return every position, so `re` does.
    """
    matches = []
    for kind_no, secret_pattern in enumerate(SECRET_PATTERNS):
        regex = re.compile(secret_pattern.pattern.encode())
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, secret_pattern.pattern)
        ).to_pylist():
            for match in regex.finditer(
                data.data, offsets[text_idx], offsets[text_idx + 1]
            ):
                start, end = match.span(regex.groups)
                if end - start >= secret_pattern.min_length:
                    matches.append(
                        (match.start() if whole_matches else start, kind_no, end)
                    )
    return np.array(sorted(matches), np.int64).reshape(-1, 3).T


def _score_tokens(data: np.ndarray) -> list[np.ndarray]:
    """Return the starts, ends, encodings and scores of the tokens in `data`, sorted by start.

    Base64 symbols also act as separators in paths and prefixed keys. A span containing them is one
    token unless one of its parts scores at least as high, in which case it is split into its parts.
    """
    spans = _score_spans(data, *_find_candidate_spans(_IS_TOKEN_BYTE[data]))
    span_start, span_end, _, span_score = spans
    # Include each span's trailing delimiter to keep consecutive spans separate.
    positions = arrays.ranges(span_start, span_end - span_start + 1)
    start_idx, end_idx = _find_candidate_spans(_IS_ALPHANUMERIC[data[positions]])
    parts = part_start, _, _, part_score = _score_spans(
        data, positions[start_idx], positions[end_idx]
    )

    parent_span = np.searchsorted(span_start, part_start, "right") - 1
    is_split = np.zeros(len(span_start), bool)
    is_split[parent_span[part_score >= span_score[parent_span]]] = True
    token_fields = [
        np.concatenate([span_values[~is_split], part_values[is_split[parent_span]]])
        for span_values, part_values in zip(spans, parts)
    ]
    order = np.argsort(token_fields[0])
    return [values[order] for values in token_fields]


def _find_candidate_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of True that are at least `MIN_TOKEN_CHARS` long."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    start, end = boundaries[::2], boundaries[1::2]
    is_long = end - start >= MIN_TOKEN_CHARS
    return start[is_long], end[is_long]


def _score_spans(
    data: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    return (
        start,
        end,
        *randomness.score_randomness(
            data[arrays.ranges(start, end - start)], end - start
        ),
    )
