"""Tests that each corpus pipeline stage takes effect and handles edge-case rows."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as parquet
from tokenizers import Tokenizer

import corpus_pipeline
from creditloom.llm.corpus import DOCUMENT_COLUMNS, read_table
from creditloom.llm.tokens import default_tokenizer_file
from creditloom.runtime import materialize
from tests.llm import plain_versions as plain
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, sample_folder

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def collect_stage_results(spark, docs, folder):
    results = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, with_conflicting_columns(docs), folder), name)
        results.append(docs.collect())
    assert all(rows[0].__fields__ == list(DOCUMENT_COLUMNS) for rows in results[:-1])
    return results


def write_empty_tables(folder):
    for name, schema in (("documents", DOCUMENT_SCHEMA), ("labels", LABEL_SCHEMA)):
        parquet.write_table(make_arrow_table(schema, []), folder / f"{name}.parquet")
    return str(folder)


def test_every_stage_takes_effect_on_sample_data(spark):
    folder = sample_folder("sf0.01")
    clean, line_deduped, doc_deduped, mixed, packed = collect_stage_results(
        spark, read_table(spark, folder, "documents"), folder
    )
    clean_ids = {row.doc_id for row in clean}
    labels = read_table(spark, folder, "labels").collect()
    good_ids = {row.doc_id for row in labels if row.quality and not row.toxic}
    assert len(good_ids & clean_ids) >= 0.99 * len(good_ids)
    assert not clean_ids & {row.doc_id for row in labels if not row.quality}

    assert {row.doc_id for row in line_deduped} < clean_ids and set(line_deduped) - set(
        clean
    )
    canonical_ids = {
        canonical_id for _, _, canonical_id in plain.simhash_groups(line_deduped)
    }
    assert sorted(doc_deduped) == sorted(
        row for row in line_deduped if row.doc_id in canonical_ids
    )
    assert len(doc_deduped) < len(line_deduped)
    assert set(mixed) < set(doc_deduped) and max(Counter(mixed).values()) in (2, 3)

    pieces = plain.token_pieces(
        mixed, Tokenizer.from_file(default_tokenizer_file()), 2048
    )
    expected = Counter((*piece_fields, len(ids)) for *piece_fields, ids in pieces)
    assert Counter(row[:4] for row in packed) == expected
    positions = [(row.sequence_id, row.offset, row.length) for row in packed]
    assert max(plain.get_sequence_sizes(positions)) <= 2048


def test_edge_case_rows_without_labels(spark, tmp_path):
    docs = documents(spark, make_edge_case_documents())
    folder = write_empty_tables(tmp_path)
    id_counts = [
        Counter(row.doc_id for row in rows)
        for rows in collect_stage_results(spark, docs, folder)
    ]
    clean, line_deduped, doc_deduped, mixed, packed = id_counts
    assert clean.total() == len(make_edge_case_documents())
    assert clean - line_deduped == {4: 1, None: 1}
    assert line_deduped - doc_deduped == {1: 1, 2: 1, 3: 1, 2**63 - 2: 1}
    assert set(packed) == set(mixed) <= set(doc_deduped)


def test_written_sequences_decode_to_input_documents_including_duplicates(
    spark, tmp_path
):
    rows = [(1, prose(1, 3000))] * 3 + [
        (1, "another text"),
        (None, None),
        (2, prose(2, 50)),
    ]
    parquet.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    corpus_pipeline.run(
        spark, str(tmp_path), corpus_pipeline.PIPELINE_STAGES[-1:], f"{tmp_path}/out"
    )
    pieces = defaultdict(dict)
    for sequence in spark.read.parquet(f"{tmp_path}/out").collect():
        for offset, length, doc_id, copy, piece in sequence.pieces:
            assert piece not in pieces[doc_id, copy]
            pieces[doc_id, copy][piece] = np.frombuffer(sequence.ids, "<u4")[offset:][
                :length
            ]
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    decoded = Counter()
    for (doc_id, _), parts in pieces.items():
        ids = np.concatenate([parts[piece] for piece in range(len(parts))])
        decoded[doc_id, tokenizer.decode(ids[:-1].tolist()) or None] += 1
    assert decoded == Counter(rows)


def test_dedup_of_rows_with_same_id_and_text_is_order_independent(spark):
    rows = [(1, "same text", "en", "a", 9), (1, "same text", "en", "b", 9)]
    for ordered in (rows, rows[::-1]):
        docs = documents(spark, ordered).coalesce(1)
        assert corpus_pipeline.keep_one_per_group(spark, docs, "").collect() == rows[:1]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_empty_tables(tmp_path)).count() == 0
