"""Exact nearest-neighbour regression on district indicators, year, month and day of month.

Rows from different districts differ in exactly two indicators, so the cross-district penalty is independent
of the date. For a given day, all queries therefore rank other districts' rows in the same order, and only the
top ``k`` can be neighbours. Spark computes this shortlist, which is limited to ``k + 1`` districts per calendar
day regardless of data size, and replicates it to every district group. Each task then searches only its own
districts and the shortlist, so the work scales linearly with the number of districts.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    explode,
    inline,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatcast.models.base import CountModel, GridEvaluation, TunableRegressor
from beatcast.models.blocks import (
    Block,
    TrainingSet,
    choose_num_tasks,
    in_blocks,
    pack_by_district,
)
from beatcast.models.errors import ERROR_SUMS_SCHEMA, ErrorSums
from beatcast.models.neighbor_search import (
    NeighborPool,
    SearchSpace,
    cumulative_estimates,
)
from beatcast.models.scaling import Scaling
from beatcast.models.splits import TEST_FOLD, get_fit_ids, is_training_fold
from beatcast.operators.ranking import top_rows_per_key
from beatcast.workspace import materialize

type Spaces = Mapping[int, SearchSpace]

WEIGHTS = ("uniform", "distance")
MANHATTAN, EUCLIDEAN = 1, 2

_NEIGHBOR_SCHEMA = (
    "district string, day date, place int, neighbor_district string, neighbor_day date, neighbor_n long, "
    "distance double"
)
_ESTIMATE_SCHEMA = "district string, day date, p int, uniform double, distance double"


@dataclass(eq=False)
class NeighborsModel(CountModel):
    """Fitted k-NN model with its scaling and training rows. Adds ``estimate``, the neighbours' weighted mean count."""

    settings: "NeighborsRegressor"
    packed: DataFrame
    shortlist: DataFrame
    scaling: Scaling

    def neighbors(self, df: DataFrame) -> DataFrame:
        """Return one row per distinct district-day and neighbour, with its rank (``place``) and ``distance``."""
        return self._search(
            df,
            partial(_list_neighbors, self.settings.k, self.settings.p),
            _NEIGHBOR_SCHEMA,
        )

    def estimates(self, df: DataFrame, powers: Sequence[int]) -> DataFrame:
        """Return one row per distinct district-day and Minkowski power ``p``, with a column per weighting."""
        return self._search(
            df, partial(_estimate_partition, self.settings.k, powers), _ESTIMATE_SCHEMA
        )

    def _search(self, df: DataFrame, search_fn: Callable, schema: str) -> DataFrame:
        queries_df = (
            df.select("district", "day")
            .dropna()
            .distinct()
            .withColumns({"n": lit(0), "fold": lit(TEST_FOLD)})
        )
        districts_df = pack_by_district(queries_df, "queries").join(
            self.packed, "district", "left"
        )
        return self.settings.search_groups(
            districts_df, self.shortlist, {TEST_FOLD: self.scaling}, search_fn, schema
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        join_keys = ["district", "day"]
        estimate = col(self.settings.weights).alias("estimate")
        estimates_df = self.estimates(dataset, [self.settings.p]).select(
            *join_keys, estimate
        )
        return dataset.join(estimates_df, join_keys, "left").select(
            *dataset.columns, "estimate"
        )


@dataclass(eq=False)
class NeighborsRegressor(TunableRegressor):
    """k-nearest-neighbour regressor using Manhattan (``p=1``) or Euclidean (``p=2``) distance.

    With ``exact=False`` the shortlist is the ``k + 1`` districts with the lowest cross-district penalty, which
    avoids ranking all training rows by day. Neighbours within a row's own district are still exact.
    """

    k: int = 5
    weights: str = "uniform"
    p: int = EUCLIDEAN
    standardize: bool = True
    exact: bool = True

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.k < 1 or self.p < 1 or self.weights not in WEIGHTS:
            raise ValueError(
                f"k and p must be at least 1, and weights one of {WEIGHTS}"
            )

    def fit_packed(self, training: TrainingSet) -> NeighborsModel:
        shortlist_df = self._shortlists(training, [TEST_FOLD])
        return NeighborsModel(
            training.districts(),
            self,
            training.packed,
            shortlist_df,
            training.scalings[TEST_FOLD],
        )

    @classmethod
    def try_out(
        cls,
        training: TrainingSet,
        candidates: Sequence[Self],
        folds: Sequence[int],
        refit: bool,
    ) -> GridEvaluation:
        """Evaluate candidates with one search per fold and ``p`` at the largest ``k``; cumulative sums give the rest."""
        if (
            len({(candidate.standardize, candidate.exact) for candidate in candidates})
            > 1
        ):
            raise ValueError("All candidates must agree on standardize and exact")
        max_k_candidate = max(candidates, key=lambda candidate: candidate.k)
        shortlists_df = materialize(
            max_k_candidate._shortlists(training, get_fit_ids(folds, refit))
        )
        score_fn = partial(
            _score_partition,
            [(candidate.p, candidate.weights, candidate.k) for candidate in candidates],
        )
        scalings = {fold: training.scalings[fold] for fold in folds}

        def build_model(candidate_id: int) -> NeighborsModel:
            model_args = (
                training.packed,
                shortlists_df.where(col("held_out") == TEST_FOLD),
                training.scalings[TEST_FOLD],
            )
            return NeighborsModel(
                training.districts(), candidates[candidate_id], *model_args
            )

        return GridEvaluation(
            max_k_candidate.search_groups(
                training.packed, shortlists_df, scalings, score_fn, ERROR_SUMS_SCHEMA
            ),
            build_model,
        )

    def search_groups(
        self,
        packed_df: DataFrame,
        shortlists_df: DataFrame,
        scalings: Mapping[int, Scaling],
        search_fn: Callable,
        schema: str,
    ) -> DataFrame:
        """Apply ``search_fn`` to each district group, passing the per-fit search spaces and the group's batches."""
        standardize = self.standardize
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def search_group(districts: pa.Table, replica: pa.Table) -> pa.Table:
            if not len(replica):
                return arrow_schema.empty_table()
            shortlists = pa.Table.from_struct_array(replica["listed"])
            spaces = {}
            for fit_id, scaling in scalings.items():
                for batch in (
                    shortlists.filter(shortlists["held_out"].to_numpy() == fit_id)
                    .combine_chunks()
                    .to_batches()
                ):
                    spaces[fit_id] = SearchSpace(
                        scaling, standardize, Block.of(batch), batch["size"].to_numpy()
                    )
            return pa.Table.from_batches(
                search_fn(spaces, districts.to_batches()), arrow_schema
            )

        n_groups = choose_num_tasks(
            packed_df.sparkSession,
            max(int(scaling.n_districts.sum()) for scaling in scalings.values()),
        )
        grouped_df = packed_df.withColumn(
            "group", pmod(F.hash("district"), lit(n_groups))
        )
        # Both sides share lineage, so nest one side in a struct to avoid ambiguous columns in the cogroup.
        group_ids = explode(sequence(lit(0), lit(n_groups - 1))).alias("group")
        replicated_df = shortlists_df.select(
            struct("held_out", "district", "size", "series").alias("listed"), group_ids
        )
        left, right = (
            df.repartitionById(n_groups, "group").groupBy("group")
            for df in (grouped_df, replicated_df)
        )
        return left.cogroup(right).applyInArrow(search_group, schema)

    def _shortlists(self, training: TrainingSet, fit_ids: Sequence[int]) -> DataFrame:
        """Select rows of the ``k + 1`` lowest-penalty districts per fit and day, as one may be the query's own."""
        row_counts = map_from_arrays(
            lit(list(fit_ids)),
            lit([training.scalings[fit_id].n_rows for fit_id in fit_ids]),
        )
        per_fit_df = training.packed.select(
            "district", "series", explode(row_counts).alias("held_out", "n_rows")
        )
        train_series = F.filter(
            "series", lambda entry: is_training_fold(entry["fold"], col("held_out"))
        )
        train_df = per_fit_df.withColumn("series", train_series).withColumn(
            "size", size("series").cast("long")
        )
        # After standardisation, a higher-variance indicator contributes less to the distance.
        variance = col("size") * (col("n_rows") - col("size"))
        order_by = [variance.desc(), "district"] if self.standardize else ["district"]
        if not self.exact:
            return top_rows_per_key(
                train_df.where("size > 0"), self.k + 1, ["held_out"], order_by
            )
        rank = dense_rank().over(
            Window.partitionBy("day", "held_out").orderBy(*order_by)
        )
        shortlist_df = (
            train_df.select("*", inline("series"))
            .withColumn("rank", rank)
            .where(col("rank") <= self.k + 1)
        )
        series = sort_array(collect_list(struct("day", "n", "fold"))).alias("series")
        return shortlist_df.groupBy("held_out", "district", "size").agg(series)


def _iter_query_pools(
    spaces: Spaces, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[Block, NeighborPool]]:
    """Yield each block's queries and the neighbour pool to search."""
    for batch in in_blocks(batches):
        block = Block.of(batch)
        yield Block.of(batch, "queries"), NeighborPool(
            spaces[TEST_FOLD], block.where(block.fitting(TEST_FOLD))
        )


def _list_neighbors(
    k: int, p: int, spaces: Spaces, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for queries, pool in _iter_query_pools(spaces, batches):
        district_names = pa.array(pool.districts, pa.string())
        for neighbors in pool.nearest(queries, k, p):
            rows = neighbors.rows.ravel()
            n_neighbors = neighbors.rows.shape[1]
            columns = {
                "place": np.tile(
                    np.arange(1, n_neighbors + 1, dtype=np.int32),
                    len(neighbors.queries),
                ),
                "neighbor_district": district_names.take(pool.owner[rows]),
                "neighbor_day": pa.array(pool.day[rows], pa.date32()),
                "neighbor_n": pool.n[rows].astype(np.int64),
                "distance": neighbors.distances.ravel(),
            }
            yield pa.record_batch(
                queries.where(np.repeat(neighbors.queries, n_neighbors)).keys()
                | columns
            )


def _estimate_partition(
    k: int, powers: Sequence[int], spaces: Spaces, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for queries, pool in _iter_query_pools(spaces, batches):
        for p in powers:
            for neighbors in pool.nearest(queries, k, p):
                columns = queries.where(neighbors.queries).keys() | {
                    "p": np.full(len(neighbors.queries), p, np.int32)
                }
                for weights in WEIGHTS:
                    columns[weights] = cumulative_estimates(
                        pool.n[neighbors.rows], neighbors.distances, weights
                    )[:, -1]
                yield pa.record_batch(columns)


def _score_partition(
    settings: Sequence[tuple[int, str, int]],
    spaces: Spaces,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's error sums for every ``(p, weights, k)`` combination and fold."""
    powers, weightings, k_values = map(np.array, zip(*settings))
    for block in map(Block.of, in_blocks(batches)):
        for held_out, space in spaces.items():
            eval_rows = block.where(block.scored(held_out))
            pool = NeighborPool(space, block.where(block.fitting(held_out)))
            error_sums = ErrorSums(len(settings), held_out)
            for p in np.unique(powers).tolist():
                ids_by_weighting = {
                    weights: np.flatnonzero((powers == p) & (weightings == weights))
                    for weights in WEIGHTS
                }
                for neighbors in pool.nearest(eval_rows, int(k_values.max()), p):
                    labels = pool.n[neighbors.rows]
                    queries = eval_rows.where(neighbors.queries)
                    for weights, candidate_ids in ids_by_weighting.items():
                        estimates_by_k = cumulative_estimates(
                            labels, neighbors.distances, weights
                        )
                        error_sums.add(
                            candidate_ids,
                            estimates_by_k.take(
                                k_values[candidate_ids] - 1, axis=1, mode="clip"
                            ),
                            queries,
                        )
            yield error_sums.to_batch()
