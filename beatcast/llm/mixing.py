"""Mixing sources to target weights, where a document may belong to several sources.

Documents are aggregated by membership pattern, the set of sources they belong to. A min-cost flow over these few
patterns determines how many tokens each source samples from each one. A pattern's documents are then placed on a ring
in seeded random order, and its sources are assigned consecutive token ranges (arcs), wrapping around as needed. As a
result, no document is repeated until all documents in its pattern have been used.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from beatcast.llm.flow import Source, allocate_capped_shares, route_tokens
from beatcast.operators.distribution import broadcast_if_small
from beatcast.workspace import materialize

type Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# Each pattern is sorted in slices of about this many documents, so that large sources are spread across many tasks.
SLICE_DOCUMENTS = 2048
ARCS = pa.schema(
    {
        "pattern": pa.string(),
        "mix_source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "circle": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights,
    *,
    key: Column | str = "doc_id",
    share: float = 1.0,
    max_repeats: int = 3,
    max_patterns: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each source samples each document, with one row per input row and source it belongs to.

    ``sources`` is an array of names, ``size`` is a token count, and ``key`` is hashed with the seed to order the rows.
    ``weights`` maps names to weights, or is a function that builds that mapping from the names sorted by code point,
    nulls last. The token budget is ``share`` times the total token count. A source's target is its weighted share of
    the budget, capped at ``max_repeats`` times its size.

    Adds or overwrites the columns ``mix_source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``
    (copies times size). No document has more than ``max_repeats`` copies across all its sources. A source misses its
    target by at most one document per pattern, unless sources overlap too much for all targets to be met.

    Documents without sources are assigned to the null source, and those with a null or zero size are never sampled.
    Duplicate rows count as separate documents, and empty input gives an empty result. Raises ``ValueError`` if there
    are more than ``max_patterns`` distinct sets of sources.
    """
    source_names = when(
        F.size(sources) > 0, array_sort(array_distinct(sources.cast("array<string>")))
    )
    keyed_docs = docs.select(
        struct("*").alias("row"),
        coalesce(to_json(source_names), lit("[null]")).alias("pattern"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64(key, lit(seed)).alias("draw"),
    )
    doc_metadata = materialize(keyed_docs.drop("row"))
    agg_exprs = F.sum("size").alias("supply"), ceil(count("*") / SLICE_DOCUMENTS).alias(
        "slices"
    )
    patterns = (
        doc_metadata.groupBy("pattern")
        .agg(*agg_exprs)
        .limit(max_patterns + 1)
        .toArrow()
        .sort_by("pattern")
    )
    if len(patterns) > max_patterns:
        raise ValueError(
            f"The documents belong to more than {max_patterns} different sets of sources"
        )
    slice_counts = broadcast(
        docs.sparkSession.createDataFrame(patterns.drop_columns("supply"))
    )
    arcs = broadcast(
        docs.sparkSession.createDataFrame(
            _plan_arcs(patterns, weights, share, max_repeats)
        )
    )

    def assign_slices(df: DataFrame) -> DataFrame:
        return df.join(slice_counts, "pattern").withColumn(
            "slice", pmod("draw", "slices")
        )

    def sum_preceding_tokens(
        partition_cols: list[str], order_cols: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    slice_sizes = (
        assign_slices(doc_metadata)
        .groupBy("pattern", "slice")
        .agg(F.sum("size").alias("size"))
    )
    slice_offsets = slice_sizes.select(
        "pattern", "slice", sum_preceding_tokens(["pattern"], ["slice"]).alias("offset")
    )
    midpoint = (
        col("offset")
        + sum_preceding_tokens(["pattern", "slice"], ["draw", "size"])
        + expr("size div 2")
    )
    positioned_docs = (
        assign_slices(keyed_docs)
        .join(broadcast_if_small(slice_offsets), ["pattern", "slice"])
        .withColumn("middle", midpoint)
    )
    # A document is sampled once for each time the arc crosses its middle token.
    n_crossings = expr(
        "(end - middle + circle - 1) div circle - (start - middle + circle - 1) div circle"
    )
    copies = when(col("size") > 0, n_crossings).otherwise(0)
    mixed = positioned_docs.join(arcs, "pattern").withColumns(
        {"copies": copies, "taken": copies * col("size")}
    )
    added_cols = ["mix_source", "size", "source_size", "target", "copies", "taken"]
    return mixed.select(
        *(col("row")[name].alias(name) for name in docs.drop(*added_cols).columns),
        *added_cols,
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, numbered from 1 in ``copy``."""
    return mixed.where(col("copies") > 0).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def _plan_arcs(
    patterns: pa.Table, weights: Weights, share: float, max_repeats: int
) -> pa.Table:
    pattern_keys = patterns["pattern"].to_pylist()
    supplies = {
        tuple(json.loads(pattern_key)): supply
        for pattern_key, supply in zip(pattern_keys, patterns["supply"].to_pylist())
    }
    source_sizes: Counter[Source] = Counter()
    for pattern, supply in supplies.items():
        source_sizes.update(dict.fromkeys(pattern, supply))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    caps = {source: max_repeats * size for source, size in source_sizes.items()}
    targets = allocate_capped_shares(share * sum(supplies.values()), weights, caps)
    flows = route_tokens(
        supplies,
        {source: round(target) for source, target in targets.items()},
        max_repeats,
    )
    arcs = []
    for pattern_key, (pattern, supply) in zip(pattern_keys, supplies.items()):
        end = 0
        for source in pattern:
            start = end
            end = end + flows[source].get(pattern, 0)
            arcs.append(
                dict(
                    zip(
                        ARCS.names,
                        (
                            pattern_key,
                            source,
                            source_sizes[source],
                            targets[source],
                            supply,
                            start,
                            end,
                        ),
                    )
                )
            )
    return pa.Table.from_pylist(arcs, ARCS)
