"""Tests for passage deduplication against a brute-force reference. All text is synthetic."""

import random
from collections import Counter
from itertools import count, product

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_repeated_lines
from creditloom.llm import line_dedup, queries
from creditloom.llm.corpus import document_key, read_table
from creditloom.llm.line_dedup import remove_repeated_chunks
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import rows_of, sample_folder

COLUMNS = ("doc_id", "text", "n_chars", "n_lines_removed", "n_chunks_removed")


def lines(first_seed, n_lines):
    return [prose(seed, 6) for seed in range(first_seed, first_seed + n_lines)]


def get_deduplicated_lines(spark, texts, **options):
    result = remove_repeated_chunks(documents(spark, map("\n".join, texts)), **options)
    return [
        row.text.split("\n") if row.text else []
        for row in result.sort("doc_id").collect()
    ]


def brute_force_dedup(corpus, min_lines=2):
    """Compute the expected `COLUMNS` by searching all preceding text for passages of every length."""
    rows = corpus.select(document_key().alias("key"), "text").sort("key").collect()
    seen_texts, expected = [], Counter()
    for (key, text), copies in Counter(rows).items():
        doc_lines, removed = (text or "").split("\n"), set()
        non_blank = [n for n, line in enumerate(doc_lines) if line.encode().split()]
        for rank, first in enumerate(non_blank):
            preceding_texts = [*seen_texts, "\n".join(["", *doc_lines[:first], ""])]
            for last in non_blank[rank + min_lines - 1 :]:
                passage = "\n".join(["", *doc_lines[first : last + 1], ""])
                if not any(passage in other for other in preceding_texts):
                    break
                removed.update(range(first, last + 1))
        seen_texts.append("\n".join(["", *doc_lines, ""]))
        remaining = text and "\n".join(
            line for n, line in enumerate(doc_lines) if n not in removed
        )
        n_chars = None if remaining is None else len(remaining)
        n_chunks_removed = sum(n - 1 not in removed for n in removed)
        expected[
            key.doc_id, remaining, n_chars, len(removed), n_chunks_removed
        ] += copies
    return expected


def test_removes_short_passages_at_start_middle_and_end(spark):
    seeds, texts, expected = count(0, 10), [], []
    for length, prefix_length in product(range(2, 7), range(3)):
        passage = lines(next(seeds), length)
        texts.append(
            lines(next(seeds), prefix_length)
            + passage
            + lines(next(seeds), 2 - prefix_length)
        )
        expected.append(texts[-1])
        for sizes in product((0, 1, 2, 5), repeat=2):
            before, after = (lines(next(seeds), size) for size in sizes)
            texts.append(before + passage + after)
            expected.append(before + after)
    assert get_deduplicated_lines(spark, texts) == expected
    corpus = documents(spark, map("\n".join, texts))
    assert rows_of(remove_repeated_chunks(corpus), *COLUMNS) == brute_force_dedup(
        corpus
    )


@pytest.mark.parametrize("min_lines", [2, 3])
def test_overlapping_passages_and_blank_lines(spark, min_lines):
    rng = random.Random(0)
    pool = ["", " ", *lines(0, 25)]
    texts = [rng.choices(rng.sample(pool, 1 + n % 5), k=n % 17) for n in range(400)]
    corpus = documents(spark, map("\n".join, texts))
    result = remove_repeated_chunks(corpus, min_lines=min_lines)
    assert rows_of(result, *COLUMNS) == brute_force_dedup(corpus, min_lines)


@pytest.mark.parametrize("options", [{}, {"min_lines": 4}])
def test_removes_entire_long_passage_at_any_offset(spark, options):
    passage = lines(0, 300)
    prefixes = [lines(500 + 10 * offset, offset) for offset in range(4)]
    remaining = get_deduplicated_lines(
        spark, [prefix + passage for prefix in prefixes], **options
    )
    assert remaining == [passage, *prefixes[1:]]


def test_run_of_identical_lines_keeps_first_passage(spark):
    assert get_deduplicated_lines(spark, [["same"] * 70]) == [["same"] * 2]


def test_hash_collisions_do_not_remove_distinct_passages(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_rotate", lambda value, bits: F.lit(0))
    texts = [["a", "b"], ["a", "", "b"], ["a", "B"], ["c", "a", "", "b", "d"]]
    assert get_deduplicated_lines(spark, texts) == [*texts[:3], ["c", "d"]]


def test_removes_shared_passage_but_keeps_single_shared_line(spark):
    passage = lines(0, 60)
    unique_lines = lines(100, 20)
    texts = [
        passage,
        unique_lines[:10] + passage + unique_lines[10:],
        [*lines(200, 9), passage[5], *lines(300, 9)],
    ]
    assert get_deduplicated_lines(spark, texts) == [texts[0], unique_lines, texts[2]]


def test_edge_case_rows_and_common_footer(spark):
    rows = make_edge_case_documents() + [
        (20, "\n" * 80),
        (21, "\n" * 80),
        (22, "one line"),
        (23, "one line"),
    ]
    rows += [
        (n, "\n".join(lines(n % 90, n % 7) + lines(700, 12))) for n in range(30, 300)
    ]
    corpus = documents(spark, rows)
    expected = Counter(
        {(*row, "mine", "mine"): n for row, n in brute_force_dedup(corpus).items()}
    )

    result = remove_repeated_chunks(with_conflicting_columns(corpus))
    assert rows_of(result, *COLUMNS, "key", "`odd.name`") == expected
    assert {(4, ""), (None, ""), (23, "one line")} <= {row[:2] for row in expected}


def test_pipeline_stage_removes_short_passages_and_drops_short_duplicates(spark):
    corpus = documents(spark, ["a\nb", "a\nb", "c\na\nb", "\na\nb\n", "a"])
    remaining = rows_of(drop_repeated_lines(spark, corpus, ""), "doc_id", "text")
    assert remaining == Counter([(0, "a\nb"), (2, "c"), (4, "a")])


def test_predefined_query_matches_brute_force_on_sample_data(spark):
    folder = sample_folder("sf0.001")
    expected = brute_force_dedup(read_table(spark, folder, "documents"))
    assert (
        rows_of(queries.documents_without_repeated_lines(spark, folder), *COLUMNS)
        == expected
    )
    assert any(row[-1] for row in expected)


def test_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).count() == 0
