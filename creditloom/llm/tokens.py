"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from creditloom.llm import arrays
from creditloom.llm.corpus import null_to_empty

TOKEN_DTYPE = np.dtype("<u4")

# Per-task size limits, in bytes, for each batch of text and for the word-to-ids cache.
TEXT_BYTES_PER_BATCH = 2**21
MAX_CACHE_BYTES = 2**25

# A run of Latin, Cyrillic or common Chinese letters, which is one word to a byte-level tokenizer.
_SIMPLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ一-龥]+")

# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.array(
    [
        (
            0x100 + _NON_PRINTABLE_BYTES.index(byte)
            if byte in _NON_PRINTABLE_BYTES
            else byte
        )
        for byte in range(256)
    ],
    "<u2",
)

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in `TOKENIZER_DIR`."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_id: int = 0,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split only documents longer than `capacity`.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset within the
    document), `length` and `ids` (little-endian uint32). Only a document's first piece can be
    shorter than `capacity`. `tokenizer_file` is a `tokenizers` JSON file on the driver; its
    contents are shipped to the executors with the job.

    A null or empty text yields only `eos_id`. Every row produces its own pieces, including
    duplicates and rows with null ids. The `carried` columns are passed through to each piece;
    other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordwiseEncoder(tokenizer_json)
        for batch in batches:
            for row_slice in arrays.iter_batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), TEXT_BYTES_PER_BATCH
            ):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    batch.drop_columns("text")[row_slice],
                    ids,
                    np.diff(offsets) + 1,
                    capacity,
                )

    text = null_to_empty("text").alias("text")
    texts = documents.select(F.col("doc_id").cast("bigint"), text, *carried)
    schema = StructType([*StructType.fromDDL(_PIECES_SCHEMA), *texts.schema[2:]])
    return texts.mapInArrow(tokenize, schema)


def _split_into_pieces(
    rows: pa.RecordBatch, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = arrays.ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": arrays.to_binary_array(ids, arrays.sizes_to_offsets(lengths)),
            **{name: rows[name].take(doc_indices) for name in rows.column_names[1:]},
        }
    )


class WordwiseEncoder:
    """Encoder that caches token ids per distinct word and matches the tokenizer's output.

    A plain byte-level tokenizer never merges a visible character with a following space or newline,
    nor a letter with following punctuation or a preceding newline, so text can be split at those
    boundaries. Any other kind of tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(tokenizer_json)
        self._can_cut = _is_plain_byte_level(config)
        self._ends_word = _build_delimiter_mask(config)
        self._forget()

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text offsets."""
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = _find_word_boundaries(data, self._ends_word) & self._can_cut
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = arrays.flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            id_offsets[np.searchsorted(word_offsets, offsets)] // TOKEN_DTYPE.itemsize,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        hits = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        new_words = distinct_words.take(misses).cast(pa.string())
        matches = pc.match_substring_regex(
            new_words, f"^{_SIMPLE_WORD_PATTERN.pattern}$"
        )
        is_simple = matches.to_numpy(zero_copy_only=False) & self._can_cut
        id_lists = self._ask(new_words.filter(is_simple), new_words.filter(~is_simple))

        misses = np.concatenate([misses[is_simple], misses[~is_simple]])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_ids = arrays.to_binary_array(
            arrays.flatten_lists(id_lists), id_lists.offsets.to_numpy()
        )
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _ask(self, simple_words: pa.Array, other_words: pa.Array) -> pa.ListArray:
        """Tokenize both arrays in order. Simple words need no pre-tokenization and skip it."""
        ids = [
            [token.id for token in self._model.tokenize(word)]
            for word in _to_byte_level_strings(simple_words)
        ]
        for word in other_words.to_numpy(zero_copy_only=False):
            ids.append(self._tokenizer.encode(word, add_special_tokens=False).ids)
        return pa.array(ids, pa.list_(pa.uint32()))


def _to_byte_level_strings(words: pa.Array) -> list[str]:
    """Convert words to the byte-level alphabet, which contains no whitespace."""
    data, offsets = arrays.flatten_bytes(words)
    return (
        np.insert(_BYTE_TO_UNICODE[data], offsets[1:], ord(" "))
        .tobytes()
        .decode("utf-16-le")
        .split()
    )


def _is_plain_byte_level(config: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        """Return whether an added token matches at the same positions after the text is split."""
        may_be_split = re.search(
            r"\s|^[A-Za-z]" if token["lstrip"] else r"\s", token["content"]
        )
        needs_context = token["rstrip"] or token["single_word"]
        return not (
            may_be_split
            or needs_context
            or _SIMPLE_WORD_PATTERN.fullmatch(token["content"])
        )

    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and not config["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(is_split_safe, config["added_tokens"]))
    )


def _build_delimiter_mask(config: dict) -> np.ndarray:
    """Build a 256-entry mask of punctuation bytes that never follow a letter in an added token."""
    added_text = " ".join(token["content"] for token in config["added_tokens"])
    delimiters = set(string.punctuation) - set(re.findall("(?<=[A-Za-z]).", added_text))
    return np.isin(np.arange(256), list(map(ord, delimiters)))


def _find_word_boundaries(data: np.ndarray, delimiter_mask: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking the offsets where text can be split.

    Visible characters are recognised in ASCII, from U+00C0 to U+07FF, and mostly from U+3001 to
    U+FFFF. Unrecognised characters only result in longer words.
    """
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_newline = data == ord("\n")
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_visible[2:] |= (data[:-2] >= 0xE3) & (data[:-2] < 0xF0) & (data[2:] != 0x80)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_newline[1:] | (data[1:] == ord(" ")))
    # Single newlines only: a longer run of whitespace is split differently at the end of the input.
    is_boundary[1:-1] |= is_boundary[:-2] & is_newline[:-1] & is_letter[1:]
    after_letters = 1 + np.flatnonzero(
        is_letter[:-1] & ~is_letter[1:] & ~is_boundary[1:-1]
    )
    is_boundary[after_letters] = delimiter_mask[data[after_letters]]
    return is_boundary
