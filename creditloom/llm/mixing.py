"""Mix sources to target weights using balanced sampling.

With a sampling rate of 1.4, every document in a source is included once, and a second time with
probability 0.4. Independent sampling would miss the target because long documents add variance. The
cube method (see `cube`) balances the sample so that each source's total size and document count
both match their expected values. The flight phase runs on bounded-size blocks. Undecided units are
pooled for another flight phase, until one small block per source remains for the landing phase.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm import cube
from creditloom.llm.corpus import (
    WORD_PATTERN,
    document_key,
    to_keyed_rows,
    null_safe_key,
    deduplicate_by_keys,
    null_to_empty,
    replicate_rows,
)
from creditloom.llm.tasks import per_group
from creditloom.operators.joins import lookup_join
from creditloom.operators.rows import union_by_name
from creditloom.operators.sequences import look_back, total
from creditloom.runtime import materialize


def measure_sizes(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each row's `key`, `source` and `size`, materialized to shared storage.

    `size` defaults to the word count; pass a column such as a token count to override it. A null
    text or size counts as 0. Text of any length is measured in full on the map side and is never
    split by sampling. Other columns are ignored.
    """
    size = (
        F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))
        if size is None
        else size
    )
    size = F.coalesce(size, F.lit(0)).cast("bigint").alias("size")
    return materialize(
        documents.select(document_key().alias("key"), "source", size), "sizes"
    )


def assign_cyclic_weights(doc_sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` in code point order, with nulls last."""
    sources = (
        doc_sizes.select("source")
        .distinct()
        .select(
            "source",
            F.lit(0).alias("everything"),
            F.col("source").isNull().alias("is_unknown"),
            null_to_empty("source").alias("name"),
        )
    )
    ranked = look_back(
        sources, ["everything"], ["is_unknown", "name"], {"rank": total(F.lit(1))}
    )
    index = F.coalesce("rank", F.lit(0)) % len(pattern)
    return ranked.select(
        "source", F.lit([float(w) for w in pattern])[index].alias("weight")
    )


def compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = 3.0,
) -> DataFrame:
    """Return `source_size` and `target` per `source`, splitting `share` of the total size by weight.

    Targets are capped at `max_repeats` times the source size. The excess is redistributed to other
    sources by weight, up to their own caps. Null is treated as a separate source. A source without
    a positive `weight` in `weights` gets a target of 0, and duplicate weight entries are summed.
    """
    sources = materialize(
        union_by_name(
            [doc_sizes.select("source", "size"), weights.select("source", "weight")]
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.sum("weight").cast("double").alias("weight"),
        )
        .filter(F.col("source_size").isNotNull()),
        "sources",
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_repeats)

    # The size per unit of weight can only grow as sources hit their caps. One aggregation per pass.
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * size_per_weight
        remaining_budget = F.sum(
            F.col("source_size") * share - F.when(is_capped, cap).otherwise(0)
        )
        n_capped, next_size_per_weight = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
        ).first()
        if n_capped == prev_n_capped or next_size_per_weight is None:
            target = F.least(cap, weight * size_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        size_per_weight = max(size_per_weight, next_size_per_weight)
        prev_n_capped = n_capped


def sample_mix(
    doc_sizes: DataFrame, targets: DataFrame, seed: int = 0, block_rows: int = 4096
) -> DataFrame:
    """Add `source_size`, `target` and the sampled number of `copies` to each `measure_sizes` row.

    Each document gets `target / source_size` copies, randomly rounded down or up. Blocks hold about
    `block_rows` documents. The sample is deterministic given the rows, `seed` and `block_rows`,
    regardless of row order or partitioning.

    Documents of size 0 are sampled at their source's rate; a source of size 0 contributes nothing.
    Duplicate rows and rows with a null id are sampled normally. Empty input produces empty output.
    """
    if block_rows < 4 * cube.MAX_UNDECIDED_PER_BLOCK:
        raise ValueError(
            f"block_rows must be at least {4 * cube.MAX_UNDECIDED_PER_BLOCK}"
        )
    stratum = null_safe_key("source").alias("stratum")
    block_counts = doc_sizes.groupBy(stratum).agg(
        F.ceil(F.count("*") / block_rows).alias("n_blocks")
    )
    plans = block_counts.join(
        targets.select(stratum, "source_size", "target"), "stratum", "left"
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # Number duplicate rows so that they don't all hash to the same block.
    row_counts = doc_sizes.groupBy("key", "source", "size").agg(
        F.count("*").alias("repeat")
    )
    units = lookup_join(
        replicate_rows(row_counts, "repeat").select("*", stratum),
        materialize(plans, "source-plans"),
        ["stratum"],
        spread_by=["key", "repeat"],
    ).withColumns({"certain": F.floor(rate), "chance": rate - F.floor(rate)})

    is_decided = F.col("chance").isin(0.0, 1.0)
    decided = []
    while True:
        block = F.pmod(F.xxhash64("key", "repeat", F.lit(len(decided))), "n_blocks")
        blocks = units.withColumn("block", block)
        sample_fn = partial(_sample_block, seeds=(seed, len(decided)))
        sampled = per_group(
            blocks.groupBy("stratum", "block"), sample_fn, blocks.schema
        )
        sampled = materialize(sampled, "flight").drop("block")
        decided.append(sampled.filter(is_decided))
        next_n_blocks = F.ceil(
            F.col("n_blocks") * cube.MAX_UNDECIDED_PER_BLOCK / block_rows
        )
        units = sampled.filter(~is_decided).withColumn("n_blocks", next_n_blocks)
        if units.isEmpty():
            copies = (F.col("certain") + F.col("chance")).cast("bigint").alias("copies")
            return union_by_name(decided).select(
                "key", "source", "size", "source_size", "target", copies
            )


def _sample_block(units: pa.Table, seeds: tuple[int, ...]) -> pa.Table:
    """Run the flight phase on a block, plus the landing phase if it is its source's only block."""
    sort_keys = [
        (name, "ascending")
        for name in ("key.doc_id", "key.text_hash", "size", "repeat")
    ]
    units = units.take(pc.sort_indices(units.flatten(), sort_keys))
    stratum, block, n_blocks = (
        units[name][0].as_py() for name in ("stratum", "block", "n_blocks")
    )
    rng = np.random.default_rng([*seeds, zlib.crc32(stratum.encode()), block])
    sample_fn = cube.draw if n_blocks == 1 else cube.fly_part
    probabilities = sample_fn(units["chance"].to_numpy(), units["size"].to_numpy(), rng)
    return units.set_column(
        units.column_names.index("chance"), "chance", pa.array(probabilities)
    )


def apply_mix(documents: DataFrame, draws: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, by the `copies` from `sample_mix`.

    Rows with the same id, text and source are deduplicated and their copies summed. The retained
    row is chosen deterministically from the other columns, regardless of input order.
    """
    grouped_draws = draws.groupBy("key", null_safe_key("source").alias("stratum"))
    copies = grouped_draws.agg(F.sum("copies").alias("copies")).filter(
        F.col("copies") > 0
    )
    rows = deduplicate_by_keys(
        to_keyed_rows(documents), "key", null_safe_key("row.source").alias("stratum")
    )
    return replicate_rows(rows.join(copies, ["key", "stratum"]), "copies").select(
        "row.*"
    )
