"""Decision trees, one per fit, stored as flat node arrays for vectorised traversal."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from beatcast.models.scaling import Scaling, calendar_matrix

FEATURE_NAMES = ("district", "year", "month", "day")
LEAF, DISTRICT, YEAR, MONTH, DAY = range(-1, len(FEATURE_NAMES))

# Sentinel ID for districts that do not appear in any split rule.
UNKNOWN_DISTRICT = -1

# Node labels double with each level and must fit in 64 bits.
MAX_DEPTH = 62


class RoutingFeatures(NamedTuple):
    """Deduplicated feature vectors as seen by the split rules, and the index of each input row's vector."""

    values: np.ndarray
    of_row: np.ndarray


@dataclass(frozen=True)
class Forest:
    """Decision trees as parallel arrays with one entry per node, starting with the root of each of ``fits``.

    ``left`` is the index of a node's left child; the right child is at ``left + 1``. A leaf points to itself.
    Rows go right if their calendar feature is at least ``threshold``, or if their district is ``names[threshold]``.
    """

    fits: list[int]
    names: list[str]
    label: np.ndarray
    depth: np.ndarray
    n_rows: np.ndarray
    total: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    @classmethod
    def of_roots(cls, scalings: Mapping[int, Scaling]) -> "Forest":
        """Create one single-leaf tree per fit, covering all of that fit's training rows."""
        ones = np.ones(len(scalings), dtype=int)
        n_rows = np.array([scaling.n_rows for scaling in scalings.values()])
        total = np.array(
            [scaling.label_total for scaling in scalings.values()], dtype=float
        )
        return cls(
            list(scalings),
            [],
            **_make_leaves(0, label=ones, depth=ones - 1, n_rows=n_rows, total=total),
        )

    @property
    def mean(self) -> np.ndarray:
        """The mean target value of each node, which is its prediction as a leaf."""
        return self.total / np.maximum(self.n_rows, 1)

    def split(self, splits: pa.Table) -> "Forest":
        """Return a new forest with ``splits`` applied to the leaves indexed by the ``node`` column."""
        split_cols = {name: splits[name].to_numpy() for name in splits.column_names}
        parents = split_cols["node"]
        first_child_idx = len(self.label)

        def interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.column_stack([left, right]).ravel()

        children = _make_leaves(
            first_child_idx,
            label=interleave(2 * self.label[parents], 2 * self.label[parents] + 1),
            depth=np.repeat(self.depth[parents] + 1, 2),
            n_rows=interleave(
                split_cols["left_rows"], self.n_rows[parents] - split_cols["left_rows"]
            ),
            total=interleave(
                split_cols["left_total"], self.total[parents] - split_cols["left_total"]
            ),
        )
        node_arrays = {
            name: np.concatenate([getattr(self, name), values])
            for name, values in children.items()
        }
        district_to_id = self._numbers()
        node_arrays["feature"][parents] = split_cols["feature"]
        node_arrays["threshold"][parents] = [
            (
                threshold
                if name is None
                else district_to_id.setdefault(name, len(district_to_id))
            )
            for name, threshold in zip(split_cols["district"], split_cols["threshold"])
        ]
        node_arrays["left"][parents] = first_child_idx + 2 * np.arange(len(parents))
        return replace(self, names=list(district_to_id), **node_arrays)

    def cut(self, fit: int, max_depth: int, min_samples_split: int) -> "Forest":
        """Return one fit's tree, pruned as if it had been trained with these stricter limits."""
        should_split = (
            (self.feature != LEAF)
            & (self.depth < max_depth)
            & (self.n_rows >= min_samples_split)
        )
        levels = [np.array([self.fits.index(fit)])]
        while len(parents := levels[-1][should_split[levels[-1]]]):
            levels.append((self.left[parents, None] + [0, 1]).ravel())
        reachable = np.sort(np.concatenate(levels))
        node_arrays = _make_leaves(
            0,
            **{
                name: getattr(self, name)[reachable]
                for name in ("label", "depth", "n_rows", "total")
            },
        )
        rules = {
            "feature": self.feature,
            "threshold": self.threshold,
            "left": np.searchsorted(reachable, self.left),
        }
        node_arrays |= {
            name: np.where(
                should_split[reachable], values[reachable], node_arrays[name]
            )
            for name, values in rules.items()
        }
        return Forest([fit], self.names, **node_arrays)

    def routes(
        self, districts: Sequence[str], district_idx: np.ndarray, day: np.ndarray
    ) -> RoutingFeatures:
        """Build deduplicated feature vectors. Rows with the same day share one unless a split rule uses their district."""
        district_to_id = self._numbers()
        district_ids = np.array(
            [district_to_id.get(name, UNKNOWN_DISTRICT) for name in districts],
            dtype=int,
        )[district_idx]
        _, unique_idx, inverse_idx = np.unique(
            (district_ids << 32) + day, return_index=True, return_inverse=True
        )
        return RoutingFeatures(
            np.column_stack(
                [district_ids[unique_idx], calendar_matrix(day[unique_idx])]
            ),
            inverse_idx,
        )

    def descend(
        self, root: int, routing_features: RoutingFeatures
    ) -> Iterator[np.ndarray]:
        """Yield each feature vector's node index at depth 0, 1 and so on. Vectors that reach a leaf stay there."""
        row_idx = np.arange(len(routing_features.values))
        node = np.full(len(routing_features.values), root)
        yield node
        for _ in range(self.depth.max()):
            feature = self.feature[node]
            threshold = self.threshold[node]
            value = routing_features.values[row_idx, feature]
            node = self.left[node] + np.where(
                feature == DISTRICT, value == threshold, value >= threshold
            )
            yield node

    def leaves(self, root: int, routing_features: RoutingFeatures) -> np.ndarray:
        """Return the leaf index for each feature vector."""
        *_, leaf_idx = self.descend(root, routing_features)
        return leaf_idx

    def to_table(self) -> pa.Table:
        """Return a human-readable table with one row per node."""
        features, thresholds = zip(*map(self._rule, self.feature, self.threshold))
        return pa.table(
            {
                "node": self.label,
                "depth": self.depth.astype(np.int32),
                "n_rows": self.n_rows,
                "mean_n": self.mean,
                "feature": pa.array(features, pa.string()),
                "threshold": pa.array(thresholds, pa.float64()),
            }
        )

    def _numbers(self) -> dict[str, int]:
        return {name: district_id for district_id, name in enumerate(self.names)}

    def _rule(self, feature: int, threshold: float) -> tuple[str | None, float | None]:
        if feature == DISTRICT:
            return f"district={self.names[int(threshold)]}", 0.5
        return (None, None) if feature == LEAF else (FEATURE_NAMES[feature], threshold)


def _make_leaves(start_idx: int, **node_arrays: np.ndarray) -> dict[str, np.ndarray]:
    n_leaves = len(node_arrays["label"])
    leaf_defaults = {
        "feature": np.full(n_leaves, LEAF),
        "threshold": np.full(n_leaves, np.inf),
    }
    return (
        node_arrays
        | leaf_defaults
        | {"left": np.arange(start_idx, start_idx + n_leaves)}
    )
