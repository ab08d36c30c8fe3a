"""Output writers. Every write overwrites the entire dataset, so rerunning a job is idempotent."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

# Spark creates this file when a write completes, unless it is disabled in the cluster configuration.
COMPLETION_MARKER = "_SUCCESS"
MARK_COMPLETION = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class LoadResult(NamedTuple):
    """The accepted and quarantined records from a load."""

    accepted: DataFrame
    quarantined: DataFrame


def write_dataset(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: str | int
) -> DataFrame:
    """Overwrite the dataset at ``path`` and return a DataFrame that reads it back."""
    rows.write.format(file_format).options(**MARK_COMPLETION, **options).mode(
        "overwrite"
    ).save(path)
    return rows.sparkSession.read.format(file_format).schema(rows.schema).load(path)


def write_with_quarantine(
    records: DataFrame, path: str, position_columns: Sequence[str]
) -> LoadResult:
    """Store checked records as ``status=accepted`` and, if they have a ``reason``, ``status=quarantined``.

    One write produces both tables, so the input is parsed once and they always belong together.
    A quarantined record keeps its ``position`` columns, its ``reason`` and its ``raw`` text.
    """
    is_rejected = isnotnull("reason")
    status = when(is_rejected, "quarantined").otherwise("accepted")
    with_status = records.withColumns(
        {"raw": when(is_rejected, col("raw")), "status": status}
    )
    with_status.write.options(**MARK_COMPLETION).partitionBy("status").mode(
        "overwrite"
    ).parquet(path)
    stored = records.sparkSession.read.schema(with_status.schema).parquet(path)
    return LoadResult(
        accepted=stored.where(col("status") == "accepted").drop(
            "status", "reason", "raw"
        ),
        quarantined=stored.where(col("status") == "quarantined").select(
            *position_columns, "reason", "raw"
        ),
    )
