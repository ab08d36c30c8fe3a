"""Level-wise training of exact squared-error trees (based on Panda et al., PLANET, VLDB 2009).

Each level takes one pass over the data, shared by the trees of all fits. Tasks route their districts' rows
to the open nodes and build histograms by feature value; Spark merges them and picks each node's split. Only
the splits are collected. An indicator split separates one district from the rest, so a tree has at most
``2 * (depth + 1)`` nodes per calendar day, regardless of the number of districts and reports.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa

from beatcast.models.blocks import Block, TrainingSet, in_blocks
from beatcast.models.forest import DISTRICT, Forest, RoutingFeatures
from beatcast.workspace import cached

# Gains within this relative tolerance are tied. Ties go to the lowest feature index and threshold.
TIE_TOLERANCE = 1e-9

_BIN_SCHEMA = "node long, value long, n_rows long, total double, feature long, district string, mixed boolean"

# Selects the best split for each impure node. All steps reuse a single shuffle, partitioned by node.
_BEST_SPLITS_SQL = """
WITH merged AS (
    SELECT node, feature, district, value, sum(n_rows) AS n_rows, sum(total) AS total, max(mixed) AS mixed
    FROM {bins} GROUP BY node, feature, district, value
),
cuts AS (
    SELECT node, feature, district, mixed, (value + lead(value) OVER upto) / 2 AS threshold,
        sum(n_rows) OVER upto AS left_rows, sum(total) OVER upto AS left_total,
        sum(n_rows) OVER whole AS node_rows, sum(total) OVER whole AS node_total
    FROM merged
    WINDOW upto AS (PARTITION BY node, feature, district ORDER BY value),
        whole AS (PARTITION BY node, feature, district ORDER BY value
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
rated AS (
    SELECT *, pow(left_total * node_rows - node_total * left_rows, 2)
        / node_rows / left_rows / nullif(node_rows - left_rows, 0) AS gain
    FROM cuts
),
compared AS (
    SELECT *, max(gain) OVER (PARTITION BY node) AS highest, max(mixed) OVER (PARTITION BY node) AS splits
    FROM rated
)
SELECT node, earliest.* FROM (
    SELECT node, min(struct(feature, district, threshold, left_rows, left_total)) AS earliest
    FROM compared WHERE splits AND gain >= highest * (1 - {tolerance}) GROUP BY node
)
"""


def grow_trees(
    training: TrainingSet,
    fit_ids: Sequence[int],
    parts: Sequence[int],
    max_depth: int,
    min_split: int,
) -> Forest:
    """Grow one tree per fit id, using the district indicators and the given date ``parts`` as features."""
    spark = training.packed.sparkSession
    forest = Forest.of_roots({fit_id: training.scalings[fit_id] for fit_id in fit_ids})
    with cached(training.packed) as packed_df:
        for depth in range(max_depth):
            is_open = (forest.depth == depth) & (forest.n_rows >= min_split)
            if not is_open.any():
                break
            bins_df = packed_df.mapInArrow(
                partial(_count, forest, is_open, parts), _BIN_SCHEMA
            ).repartition("node")
            forest = forest.split(
                spark.sql(
                    _BEST_SPLITS_SQL, bins=bins_df, tolerance=TIE_TOLERANCE
                ).toArrow()
            )
    return forest


def _count(
    forest: Forest,
    is_open: np.ndarray,
    parts: Sequence[int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial histograms for the open nodes. ``mixed`` flags nodes with a count that differs from their mean."""
    for block in map(Block.of, in_blocks(batches)):
        routes = forest.routes(block.districts, block.owner, block.day)
        row_idx, node_idx = _rows_in_open_nodes(forest, is_open, block, routes)
        is_impure = (
            np.bincount(
                node_idx, block.n[row_idx] != forest.mean[node_idx], len(is_open)
            )
            > 0
        )
        rows = pa.table(
            {
                "node": node_idx,
                "n_rows": np.ones_like(node_idx),
                "total": block.n[row_idx],
            }
        )

        route_bins = _aggregate_bins(rows, routes.of_row[row_idx])
        histograms = _indicator_bins(
            forest,
            block.districts,
            _drop_constant_bins(forest, _aggregate_bins(rows, block.owner[row_idx])),
        )
        for part in parts:
            bins = _drop_constant_bins(
                forest,
                _aggregate_bins(
                    route_bins, routes.values[route_bins["value"].to_numpy(), part]
                ),
            )
            histograms.append(
                _add_feature_columns(bins, part, pa.nulls(len(bins), pa.string()))
            )
        bins = pa.concat_tables(histograms).combine_chunks()
        yield from bins.append_column(
            "mixed", [is_impure[bins["node"].to_numpy()]]
        ).to_batches()


def _rows_in_open_nodes(
    forest: Forest, is_open: np.ndarray, block: Block, routes: RoutingFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and node indices of rows in open nodes. A row appears once per tree trained on it."""
    train_rows = [block.fitting(fit_id) for fit_id in forest.fits]
    node_idx = np.concatenate(
        [
            forest.leaves(root, routes)[routes.of_row[row_idx]]
            for root, row_idx in enumerate(train_rows)
        ]
    )
    return np.concatenate(train_rows)[is_open[node_idx]], node_idx[is_open[node_idx]]


def _aggregate_bins(rows: pa.Table, values: np.ndarray) -> pa.Table:
    """Sum ``n_rows`` and ``total`` into one bin per node and value."""
    keyed = rows.select(["node", "n_rows", "total"]).append_column("value", [values])
    bins = keyed.group_by(["node", "value"], use_threads=False).aggregate(
        [("n_rows", "sum"), ("total", "sum")]
    )
    return bins.rename_columns(["node", "value", "n_rows", "total"])


def _drop_constant_bins(forest: Forest, bins: pa.Table) -> pa.Table:
    """Drop bins that contain all of their node's rows, since the feature is constant in that node."""
    return bins.filter(
        bins["n_rows"].to_numpy() < forest.n_rows[bins["node"].to_numpy()]
    )


def _indicator_bins(
    forest: Forest, districts: list[str], bins: pa.Table
) -> list[pa.Table]:
    """Convert per-district bins to 0/1 bins for the indicators that could be their node's best split.

    A district never spans blocks, so its gain is final here and all but the best candidates can be pruned.
    """
    node_idx, n_rows, total = (
        bins[name].to_numpy() for name in ("node", "n_rows", "total")
    )
    other_rows = forest.n_rows[node_idx] - n_rows
    other_total = forest.total[node_idx] - total
    gain = (total * other_rows - other_total * n_rows) ** 2 / n_rows / other_rows
    max_gain = np.zeros(len(forest.n_rows))
    np.maximum.at(max_gain, node_idx, gain)
    is_best = gain >= max_gain[node_idx] * (1 - 2 * TIE_TOLERANCE)
    best_districts = pa.array(districts, pa.string()).take(
        bins["value"].filter(is_best)
    )
    sides = (
        pa.table(
            {
                "node": node_idx,
                "value": np.full(len(node_idx), value),
                "n_rows": side_rows,
                "total": side_total,
            }
        )
        for value, (side_rows, side_total) in enumerate(
            [(other_rows, other_total), (n_rows, total)]
        )
    )
    return [
        _add_feature_columns(side.filter(is_best), DISTRICT, best_districts)
        for side in sides
    ]


def _add_feature_columns(bins: pa.Table, feature: int, district: pa.Array) -> pa.Table:
    return bins.append_column("feature", [np.full(len(bins), feature)]).append_column(
        "district", district
    )
