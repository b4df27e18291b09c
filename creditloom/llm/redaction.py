"""Redact the secrets detected by `secret_scan` from document text.

Joining the detected spans back to their documents would shuffle all of the text. Instead, one pass
calibrates corpus-wide thresholds, and a second detects the secrets again and redacts them map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays, secret_scan


def redact_secrets(
    documents: DataFrame,
    thresholds: Sequence[int] | None = None,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace secrets in each text with `placeholder` and count the replacements in `n_redacted`.

    Overlapping or adjacent secrets are merged into one placeholder; all other bytes are preserved.
    `thresholds` is the output of `secret_scan.calibrate_thresholds` and is computed from
    `documents` by default. Pass corpus-wide thresholds to redact a shard or a stream consistently
    with the full corpus.

    Null and empty texts are unchanged, and long texts are never truncated. Returns one row per
    input row, including duplicates and null ids. An existing `n_redacted` column is overwritten and
    all other columns pass through. Empty input produces empty output.
    """
    min_scores = np.array(
        secret_scan.calibrate_thresholds(documents)
        if thresholds is None
        else thresholds
    )
    if min_scores.shape != (secret_scan.NUM_STRATA,):
        raise ValueError(
            f"there must be a threshold for each of {secret_scan.NUM_STRATA} strata"
        )

    @F.arrow_udf("struct<text: binary, replaced: bigint>")
    def redact(texts: pa.Array) -> pa.Array:
        slices = arrays.iter_batch_slices(
            pc.binary_length(texts).to_numpy(), secret_scan.TEXT_BYTES_PER_BATCH
        )
        return pa.concat_arrays(
            [
                _redact(texts[batch_slice], min_scores, placeholder)
                for batch_slice in slices
            ]
        )

    # As in `periodic_runs`, reference the text column twice and mark the UDF nondeterministic so
    # Spark neither inlines an upstream expression into it nor re-evaluates it for a later filter.
    has_text = F.col("text").isNotNull()
    result = F.col("n_redacted")
    encoded_text = secret_scan.encode_with_newline(F.when(has_text, F.col("text")))
    return documents.withColumn(
        "n_redacted", redact.asNondeterministic()(encoded_text)
    ).withColumns(
        {
            "text": F.when(has_text, result.text.cast("string")),
            "n_redacted": result.replaced,
        }
    )


def _redact(
    texts: pa.Array, thresholds: np.ndarray, placeholder: str
) -> pa.StructArray:
    data, offsets = arrays.flatten_bytes(texts)
    matches, tokens = secret_scan.locate_candidates(texts, data, offsets)
    is_secret = tokens["evidence"] >= thresholds[tokens["stratum"]]
    spans = [
        np.append(matches[field], tokens[field][is_secret])
        for field in ("start", "end")
    ]
    start, end = _merge_spans(*spans)

    replacement = placeholder.encode()
    redacted_bytes = replacement.join(
        data[lo:hi] for lo, hi in zip([0, *end], [*start, len(data)])
    )
    span_offsets = np.searchsorted(start, offsets)
    new_offsets = (
        offsets
        + arrays.sizes_to_offsets(len(replacement) - (end - start))[span_offsets]
    )
    redacted = pc.binary_slice(
        arrays.to_binary_array(np.frombuffer(redacted_bytes, np.uint8), new_offsets),
        0,
        -1,
    )
    return pa.StructArray.from_arrays(
        [redacted, np.diff(span_offsets)], ["text", "replaced"]
    )


def _merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their sorted start and end offsets."""
    order = np.argsort(start)
    start = start[order]
    max_end = np.maximum.accumulate(end[order])
    is_new_span = start > np.append(-1, max_end)[:-1]
    return start[is_new_span], max_end[np.roll(is_new_span, -1)]
