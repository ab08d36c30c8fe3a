"""Track each report's current version in Spark's keyed state, so a micro-batch only touches the reports it contains."""

import json
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, shiftright, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from beatcast.operators.versions import DELIVERY_ORDER

# Reports whose IDs differ only in this many low-order bits share a state key, and therefore a single Python UDF call.
GROUP_BITS = 8
_EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def keep_latest_versions(
    stream: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """For each key in a micro-batch, return the latest row by ``order_by`` across all batches so far."""
    version = struct(*order_by, *stream.drop(*order_by).columns)
    return (
        stream.groupBy(*keys).agg(F.max(version).alias("version")).select("version.*")
    )


def track_revisions(deliveries: DataFrame) -> DataFrame:
    """Emit ``row_id``, the new values and the ``previous`` values for each report that a micro-batch changes.

    The values are all columns except the ID and the delivery ordering columns. Custom state is needed because a
    streaming aggregation does not expose its previous value.
    """
    value_schema = deliveries.drop("row_id", *DELIVERY_ORDER).schema
    encoded = deliveries.select(
        shiftright("row_id", GROUP_BITS).alias("group"),
        "row_id",
        col("fetched_at").cast("string"),
        "delivery_id",
        to_json(struct(*value_schema.names), _EXACT_TIMES).alias("values"),
    )
    changes = encoded.groupBy("group").applyInPandasWithState(
        _update_revision_state,
        "row_id long, new string, old string",
        "versions string",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    decoded = changes.withColumns(
        {name: from_json(name, value_schema, _EXACT_TIMES) for name in ("new", "old")}
    )
    return decoded.select("row_id", "new.*", col("old").alias("previous"))


def _update_revision_state(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = dict(json.loads(state.get[0])) if state.exists else {}
    current = dict(previous)
    for batch in batches:
        for row_id, *version in zip(
            *(batch[name].tolist() for name in ("row_id", *DELIVERY_ORDER, "values"))
        ):
            current[row_id] = max(version, current.get(row_id, version))
    state.update((json.dumps(list(current.items())),))
    rows = (
        (row_id, version[-1], previous.get(row_id, [None])[-1])
        for row_id, version in current.items()
    )
    if changed_rows := [(row_id, new, old) for row_id, new, old in rows if new != old]:
        yield pd.DataFrame(changed_rows, columns=["row_id", "new", "old"])
