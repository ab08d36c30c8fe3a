"""Task-local nearest-neighbour search over one block of districts.

The search avoids pairwise row comparisons. Dates map to cells of a year-month-day grid, where the cost of an
offset is independent of the starting cell, so offsets are sorted by cost once. Each query scans them in that order
and stops early when no remaining offset can improve its top k. A *cost* is a distance raised to the power ``p``,
which makes it additive across features; a *penalty* is the extra cost of a row from a different district.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from beatcast.models.blocks import Block
from beatcast.models.scaling import Scaling, calendar_matrix

# Distances are compared at this precision. Ties are broken by district, then day.
TIE_DECIMALS = 6
# Approximate limit on candidates held in memory per batch of offsets. The number of batches is not limited.
CANDIDATES_PER_STRETCH = 1_000_000

# Cell IDs are padded so that offsets of -30 to 30 days and -11 to 11 months never wrap around to another valid date.
MONTH_WIDTH = 61
YEAR_WIDTH = 23

# Each candidate is packed into an integer sort key: rounded distance in the high bits, row index in the low bits
# as the tie-breaker. The high bits are wide enough for the distances in a dataset of a billion district-days.
ROW_BITS = 26
NO_ROW = 1 << 62


@dataclass(frozen=True)
class SearchSpace:
    """Per-fit state shared by all tasks: scaling statistics and the shortlist of cross-district candidates."""

    scaling: Scaling
    standardize: bool
    shortlist: Block
    shortlist_sizes: np.ndarray

    def indicator_steps(self, sizes: np.ndarray) -> np.ndarray:
        """Return the distance between 0 and 1 on each district's indicator, given its training row count."""
        return (
            1 / self.scaling.indicator_deviation(sizes)
            if self.standardize
            else np.ones(len(sizes))
        )

    def move_costs(self, offsets: np.ndarray, p: int) -> np.ndarray:
        """Return the calendar-feature cost between cells whose IDs differ by ``offsets``."""
        months = np.rint(offsets / MONTH_WIDTH)
        years = np.rint(months / YEAR_WIDTH)
        deltas = np.abs(
            np.column_stack(
                [years, months - years * YEAR_WIDTH, offsets - months * MONTH_WIDTH]
            )
        )
        return (
            (deltas / self.scaling.deviation if self.standardize else deltas) ** p
        ).sum(axis=1)


class Neighbors(NamedTuple):
    """Query indices with the pool row indices and distances of their neighbours, nearest first."""

    queries: np.ndarray
    rows: np.ndarray
    distances: np.ndarray


class _CellOffsets:
    """All offsets of up to ``max_offset`` cells in either direction, sorted by ascending cost."""

    def __init__(self, space: SearchSpace, max_offset: int, p: int) -> None:
        self.reach, self.p = max_offset, p
        self._by_offset = space.move_costs(np.arange(-max_offset, max_offset + 1), p)
        self.offsets = np.argsort(self._by_offset) - max_offset
        self.costs = self.cost(self.offsets)

    def cost(self, offsets: np.ndarray) -> np.ndarray:
        """Look up the cost of each offset."""
        return self._by_offset[offsets + self.reach]

    def rank(self, costs: np.ndarray) -> np.ndarray:
        """Encode costs as sort keys, leaving the row index bits unset."""
        rounded = np.rint(costs ** (1 / self.p) * 10**TIE_DECIMALS)
        if rounded.max() >= NO_ROW >> ROW_BITS:
            raise OverflowError(
                f"A distance of {rounded.max() / 10**TIE_DECIMALS:.0f} is too large to rank"
            )
        return rounded.astype(np.int64) << ROW_BITS


class _CellIndex(NamedTuple):
    """Row indices by cell, starting at ``first_cell``. Empty slots and both boundary cells hold ``NO_ROW``."""

    rows: np.ndarray
    first_cell: int
    rows_per_day: float


class NeighborPool:
    """A block's training rows combined with the shortlist, indexed in tie-breaking order."""

    def __init__(self, space: SearchSpace, block: Block) -> None:
        shortlist = space.shortlist
        if len(block.day) + len(shortlist.day) > 1 << ROW_BITS:
            raise OverflowError(f"A task cannot search more than {1 << ROW_BITS} rows")
        self.space = space
        self.districts = sorted({*block.districts, *shortlist.districts})
        district_ids = {name: idx for idx, name in enumerate(self.districts)}
        self.own_numbers = np.array([district_ids[name] for name in block.districts])
        self.listed_numbers = np.array(
            [district_ids[name] for name in shortlist.districts]
        )
        sizes = np.zeros(len(district_ids), dtype=int)
        sizes[self.listed_numbers] = space.shortlist_sizes
        sizes[self.own_numbers] = block.sizes()
        self.steps = space.indicator_steps(sizes)

        row_districts = np.concatenate(
            [self.own_numbers[block.owner], self.listed_numbers[shortlist.owner]]
        )
        order = np.argsort(row_districts, kind="stable")
        self.owner = row_districts[order]
        self.is_listed = order >= len(block.day)
        self.n = np.concatenate([block.n, shortlist.n])[order]
        self.day = np.concatenate([block.day, shortlist.day])[order]
        self.cell = _days_to_cells(self.day)
        self.listed = self._lattice(np.flatnonzero(self.is_listed))

    def nearest(self, queries: Block, k: int, p: int) -> Iterator[Neighbors]:
        """Yield up to ``k`` nearest rows per query. Queries must have the same districts as the pool's block."""
        query_cells = _days_to_cells(queries.day)
        cell_offsets = _CellOffsets(
            self.space, np.ptp(np.concatenate([query_cells, self.cell])), p
        )
        groups = np.split(np.arange(len(query_cells)), queries.sizes().cumsum()[:-1])
        for district, group in zip(self.own_numbers, groups):
            yield Neighbors(
                group,
                *self._search(
                    cell_offsets,
                    district,
                    query_cells[group],
                    min(k, self.space.scaling.n_rows),
                ),
            )

    def _search(
        self, cell_offsets: _CellOffsets, district: int, query_cells: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search the district's own rows, then the shortlist while other districts can still improve the top k."""
        top_k = np.full((len(query_cells), k), NO_ROW)
        district_rows = np.arange(
            *np.searchsorted(self.owner, [district, district + 1])
        )
        if len(local_rows := district_rows[~self.is_listed[district_rows]]):
            self._improve(top_k, query_cells, cell_offsets, self._lattice(local_rows))
        penalties = self.steps**cell_offsets.p + self.steps[district] ** cell_offsets.p
        penalties[district] = 0
        if penalties[self.listed_numbers].any():
            self._improve(top_k, query_cells, cell_offsets, self.listed, penalties)
        rows = top_k & ((1 << ROW_BITS) - 1)
        return rows, (
            cell_offsets.cost(self.cell[rows] - query_cells[:, None])
            + penalties[self.owner[rows]]
        ) ** (1 / cell_offsets.p)

    def _improve(
        self,
        top_k: np.ndarray,
        query_cells: np.ndarray,
        cell_offsets: _CellOffsets,
        index: _CellIndex,
        penalties: np.ndarray | None = None,
    ) -> None:
        """Merge indexed rows into ``top_k`` in place. If district ``penalties`` are given, skip zero-penalty rows."""
        k = top_k.shape[1]
        min_penalty = (
            0
            if penalties is None
            else min(filter(None, penalties[self.listed_numbers]))
        )
        pending = np.arange(len(query_cells))
        start = 0
        while start < len(cell_offsets.offsets):
            pending = pending[
                cell_offsets.rank(cell_offsets.costs[start] + min_penalty)
                <= top_k[pending, -1]
            ]
            if not len(pending):
                return
            # The first batch finds enough rows for most queries; each later batch doubles the offsets scanned.
            target_size = max(start, 1.5 * k / index.rows_per_day)
            end = (
                start
                + 1
                + int(
                    min(
                        target_size,
                        CANDIDATES_PER_STRETCH / len(pending) / index.rows.shape[1],
                    )
                )
            )
            cells = (
                query_cells[pending, None] - index.first_cell
            ) + cell_offsets.offsets[start:end]
            rows = index.rows.take(cells, axis=0, mode="clip")
            costs = cell_offsets.costs[start:end, None]
            if penalties is not None:
                row_penalties = penalties[self.owner.take(rows, mode="clip")]
                rows = np.where(row_penalties > 0, rows, NO_ROW)
                costs = costs + row_penalties
            candidates = (cell_offsets.rank(costs) + rows).reshape(len(pending), -1)
            top_k[pending] = np.sort(np.hstack([top_k[pending], candidates]), axis=1)[
                :, :k
            ]
            start = end

    def _lattice(self, rows: np.ndarray) -> _CellIndex:
        rows = rows[np.argsort(self.cell[rows], kind="stable")]
        first_cell = self.cell[rows[0]] - 1
        cell_idx = self.cell[rows] - first_cell
        slot_idx = np.arange(len(rows)) - np.searchsorted(cell_idx, cell_idx)
        table = np.full((cell_idx[-1] + 2, slot_idx.max() + 1), NO_ROW)
        table[cell_idx, slot_idx] = rows
        return _CellIndex(table, first_cell, len(rows) / (np.ptp(self.day[rows]) + 1))


def cumulative_estimates(
    labels: np.ndarray, distances: np.ndarray, weights: str
) -> np.ndarray:
    """Return estimates for k = 1, 2, ... With ``distance`` weights, any exact matches get all the weight."""
    if weights == "uniform":
        return labels.cumsum(axis=1) / np.arange(1, labels.shape[1] + 1)
    neighbor_weights = np.divide(
        1, distances, out=(distances == 0).astype(float), where=distances[:, :1] > 0
    )
    return (neighbor_weights * labels).cumsum(axis=1) / neighbor_weights.cumsum(axis=1)


def _days_to_cells(days: np.ndarray) -> np.ndarray:
    return calendar_matrix(days) @ [YEAR_WIDTH * MONTH_WIDTH, MONTH_WIDTH, 1]
