"""Test the predefined corpus queries on the sample tables against reference implementations."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from tokenizers import Tokenizer

from creditloom.llm import queries, sql
from creditloom.llm.corpus import WORD_PATTERN
from creditloom.llm.tokens import default_tokenizer_file
from tests.llm import plain_versions as plain
from tests.llm.support import read_sample_rows
from tests.support import assert_matches_sql, assert_rows, sample_folder


@pytest.fixture(scope="module")
def folder():
    return sample_folder("sf0.01")


def test_repeated_substrings(spark):
    folder = sample_folder("sf0.001")
    expected = plain.remove_duplicate_substrings(
        read_sample_rows(folder, "documents"), 50
    )
    assert_rows(
        queries.repeated_substrings(spark, folder),
        [
            (
                doc_id,
                size,
                size - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
            for doc_id, size, spans, deduped in expected
        ],
    )


def test_packed_pieces(spark, folder):
    packed = queries.packed_pieces(spark, folder).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    assert Counter(row[:5] for row in packed) == Counter(
        (*piece_key, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *piece_key, ids in plain.token_pieces(
            read_sample_rows(folder, "documents"), tokenizer, 2048
        )
    )
    sizes = plain.get_sequence_sizes(
        (row.sequence_id, row.offset, row.length) for row in packed
    )
    assert max(sizes) <= 2048 and sum(sizes) > 0.99 * 2048 * len(sizes)


def test_embedding_neighbours(spark):
    folder = sample_folder("sf0.1")
    vectors = np.array(
        [
            embedding
            for _, embedding, _ in sorted(read_sample_rows(folder, "embeddings"))
        ]
    )
    neighbours = queries.embedding_neighbours(spark, folder).collect()
    assert plain.recall_at_k(neighbours, vectors, range(0, len(vectors), 20), 20) >= 0.9


def test_near_duplicates(spark, folder):
    expected = plain.simhash_groups(read_sample_rows(folder, "documents"))
    actual_df = queries.near_duplicates(spark, folder)
    assert_rows(
        actual_df,
        [
            (doc_id, f"{value:016x}", component_id)
            for doc_id, value, component_id in expected
        ],
    )


def test_rule_verdicts_accept_high_quality_and_reject_low_quality_documents(spark):
    folder = sample_folder("sf0.1")
    verdicts = {
        row.doc_id: row for row in queries.rule_verdicts(spark, folder).collect()
    }
    for doc_id, text, *_ in read_sample_rows(folder, "documents"):
        assert verdicts[doc_id][1:7] == plain.base_counts(text)
    kept_flags = defaultdict(list)
    for doc_id, quality, _ in read_sample_rows(folder, "labels"):
        kept_flags[quality, verdicts[doc_id].base_failed].append(verdicts[doc_id].kept)
    assert not any(kept_flags[0, True] + kept_flags[1, True])
    assert (
        np.mean(kept_flags[1, False]) >= 0.99 and np.mean(kept_flags[0, False]) <= 0.05
    )


def test_archived_pages(spark, folder):
    assert_matches_sql(
        queries.archived_pages(spark, folder), sql.ARCHIVED_PAGES_SQL, folder, ["pages"]
    )


def reference_targets(sizes):
    """Compute per-source targets by capping and redistributing until no source exceeds its cap."""
    weights, capped = dict(zip(sorted(sizes), cycle((5, 2, 1)))), {}
    while True:
        uncapped_weight = sum(weights[name] for name in sizes if name not in capped)
        budget_per_weight = (
            sum(sizes.values()) - sum(capped.values())
        ) / uncapped_weight
        targets = {
            name: weight * budget_per_weight for name, weight in weights.items()
        } | capped
        newly_capped = {
            name: 3 * size for name, size in sizes.items() if targets[name] > 3 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


@pytest.mark.parametrize("size, tolerance", [("sf0.01", 0.05), ("sf0.1", 0.002)])
def test_source_mix_balances_words_and_documents(spark, size, tolerance):
    folder = sample_folder(size)
    word_counts = defaultdict(dict)
    for doc_id, text, _, source, _ in read_sample_rows(folder, "documents"):
        word_counts[source][doc_id] = len(re.findall(WORD_PATTERN, text))
    totals = {name: sum(sizes.values()) for name, sizes in word_counts.items()}
    mix = queries.source_mix(spark, folder).collect()
    for name, target in reference_targets(totals).items():
        rows = [row for row in mix if row.source == name and row.taken <= 3 * row.size]
        assert sorted((row.doc_id, row.size) for row in rows) == sorted(
            word_counts[name].items()
        )
        assert all(row[2:4] == (totals[name], pytest.approx(target)) for row in rows)
        assert sum(row.taken for row in rows) == pytest.approx(target, rel=tolerance)
        assert (
            abs(sum(row.copies for row in rows) - len(rows) * target / totals[name])
            <= 1
        )


def test_secret_spans_add_only_random_keys_to_pattern_matches(spark):
    folder = sample_folder("sf0.1")
    rows_by_id, random_tokens = {
        row.doc_id: row for row in queries.secret_spans(spark, folder).collect()
    }, []
    for doc_id, text, *_ in read_sample_rows(folder, "documents"):
        matches = plain.find_pattern_secrets(text, whole_matches=True)
        pattern_spans = [":".join(map(str, secret)) for secret in matches]
        counts = [
            sum(kind in span for span in pattern_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert rows_by_id[doc_id][1:5] == (
            *counts,
            plain.sha256(",".join(pattern_spans)),
        )
        spans = rows_by_id[doc_id].spans.split(",")
        assert [
            span for span in spans if span and "random" not in span
        ] == pattern_spans
        random_tokens += [
            text[slice(*map(int, span.split(":")[1:]))]
            for span in spans
            if "random" in span
        ]
    assert not any(token.isalpha() or token.isdigit() for token in random_tokens)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake test data.
    cases = {
        "😀é API_Key = 'abc.def=g'": "assign:3:23",
        "password=1234567": "",
        "token:" + "00ff" * 8: "assign:0:38,hex:6:38",
        "AKIA" + "A" * 12 + "TOKEN=abcdefgh": "access:0:21,assign:16:30",
    }
    documents_df = spark.createDataFrame(
        list(enumerate(cases)), "doc_id bigint, text string"
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in actual] == list(cases.values())
    assert [row.base_sha256 for row in actual] == list(
        map(plain.sha256, cases.values())
    )
