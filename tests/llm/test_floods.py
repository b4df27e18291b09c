"""Data skew tests: steps must stay bounded when one row or one id dominates a table."""

import pytest
from pyspark.sql import functions as F

from creditloom.llm import mixing, substring_dedup
from creditloom.llm.corpus import COPIES_PER_BATCH, replicate_rows, sample_ids
from creditloom.llm.tasks import per_group
from tests.llm import plain_versions as plain
from tests.llm.support import documents, prose
from tests.support import make_df, rows_of


def enforce_max_group_size(monkeypatch, module, max_rows):
    """Patch the module's `per_group` to fail on any group larger than `max_rows`."""

    def limited_per_group(groups, func, schema):
        def run_with_size_check(rows):
            if rows.num_rows > max_rows:
                raise MemoryError(f"a group of {rows.num_rows} rows")
            return func(rows)

        return per_group(groups, run_with_size_check, schema)

    monkeypatch.setattr(module, "per_group", limited_per_group)


def test_copies_are_numbered_without_gaps(spark):
    counts = [None, -1, 0, 1, COPIES_PER_BATCH, 2 * COPIES_PER_BATCH + 1]
    df = make_df(spark, "wanted bigint, times bigint", [(n, n) for n in counts])
    copies = replicate_rows(df, "times").groupBy("wanted")
    actual = copies.agg(
        F.count("*"), F.count_distinct("times"), F.min("times"), F.max("times")
    )
    assert set(rows_of(actual)) == {(n, n, n, 0, n - 1) for n in counts[3:]}


@pytest.mark.parametrize("size", [1, 300, 30_000])
def test_sample_selects_lowest_hashes_when_the_lowest_is_a_hot_key(spark, size):
    ids = spark.range(20_000)
    ids_by_hash = [row.id for row in ids.orderBy(F.xxhash64("id")).collect()]
    skewed = ids.union(ids.select(F.lit(ids_by_hash[0])))
    sample = dict(sample_ids(skewed, "id", size, F.count("*")).collect())
    assert sample == dict.fromkeys(ids_by_hash[:size], 1) | {ids_by_hash[0]: 20_001}


def test_identical_rows_are_deduplicated_before_suffix_blocks(spark, monkeypatch):
    enforce_max_group_size(monkeypatch, substring_dedup, 100)
    shared = prose(0, 20)
    rows = [(n, f"{prose(n, 10)} {shared}") for n in range(1, 20)]
    rows += [(5, f"{shared} again")] * 700 + [(None, None)] * 900 + [(0, shared)] * 2
    actual = substring_dedup.remove_repeated_substrings(
        documents(spark, rows), block_bytes=20_000
    )
    assert rows_of(actual) == plain.remove_duplicate_substrings(rows, 50)


def test_identical_rows_are_distributed_across_mix_blocks(spark, monkeypatch):
    enforce_max_group_size(monkeypatch, mixing, 400)
    rows = [(n, prose(n, 1 + n % 30), "en", "web") for n in range(1000)]
    corpus = documents(spark, rows + [(None, prose(0, 7), "en", "web")] * 2000)
    doc_sizes = mixing.measure_sizes(corpus)
    weights = make_df(spark, "source string, weight double", [("web", 1.0)])
    draws = mixing.sample_mix(
        doc_sizes,
        mixing.compute_source_targets(doc_sizes, weights, share=1.5),
        block_rows=256,
    )
    sampled_size, copies, target = draws.agg(
        F.sum(F.col("size") * F.col("copies")), F.sum("copies"), F.max("target")
    ).first()
    assert (
        draws.count() == 3000
        and abs(sampled_size - target) <= 7
        and abs(copies - 4500) <= 1
    )
    assert mixing.apply_mix(corpus, draws).count() == copies
