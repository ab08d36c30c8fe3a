"""Compute corpus-wide counts for each document's n-grams without shuffling one row per n-gram.

The corpus is split into blocks of a few megabytes. Each block pre-aggregates its counts and range-partitions them
by key into packed requests (offers) to the shards. Each shard sums across blocks and returns responses (answers)
with the totals in request order. Even a hot key is sent at most once per block.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, size, struct
from pyspark.sql.types import ArrayType, BinaryType, StructType

from beatcast.llm.hashing import distinct, hash_strings, run_starts
from beatcast.llm.packing import (
    delta_encode,
    downcast_unsigned,
    pack,
    pack_keys,
    pack_parts,
    unpack,
    unpack_keys,
    unpack_parts,
)
from beatcast.llm.text import to_list_array, chunk_by_bytes, split_words, sanitize_text

BLOCK_BYTES = 2**23
SHARD_KEYS = 2**21

type Arrays = list[np.ndarray]
type Answers = Mapping[str, Arrays]


def build_word_blocks(
    docs_df: DataFrame, lowercase_fn: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Tokenize documents into blocks: ``block``, ``rows`` (all columns except ``text``), ``n_tokens`` and ``arrays``.

    The arrays hold the block's delta-encoded word keys, each token's index into those keys, and each text's token
    count. Materialize the result before use, because recomputing a partition may change the block boundaries.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], BLOCK_BYTES):
                words = split_words(lowercase_fn(batch["text"][chunk]))
                keys = hash_strings(words.vocabulary)
                first_idx, inverse_idx = distinct(keys)
                arrays = [
                    pack(delta_encode(keys[first_idx])),
                    pack(inverse_idx[words.tokens]),
                    pack(words.lengths),
                ]
                rows = pa.ListArray.from_arrays(
                    [0, len(words.lengths)], batch["row"][chunk]
                )
                yield pa.record_batch(
                    {"rows": rows, "arrays": [arrays], "n_tokens": [len(words.tokens)]}
                )

    texts_df = docs_df.select(
        struct(*docs_df.drop("text").columns).alias("row"),
        sanitize_text().alias("text"),
    )
    schema = (
        StructType()
        .add("rows", ArrayType(texts_df.schema["row"].dataType))
        .add("arrays", ArrayType(BinaryType()))
    )
    return texts_df.mapInArrow(
        encode_blocks, schema.add("n_tokens", "long")
    ).withColumn("block", monotonically_increasing_id())


def count_texts_and_shards(blocks: DataFrame) -> tuple[int, int]:
    """Return the text count and a shard count sized for one key per token plus one per text."""
    n_texts, n_tokens = (
        total or 0
        for total in blocks.agg(F.sum(size("rows")), F.sum("n_tokens")).first()
    )
    return n_texts, (n_texts + n_tokens) // SHARD_KEYS + 1


def map_blocks(
    blocks: DataFrame,
    answers: Mapping[str, DataFrame],
    map_fn: Callable[[pa.Table, Arrays, Answers], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``map_fn`` with each block's row, its unpacked arrays and its responses from each table in ``answers``."""

    def process_block(block: pa.Table, responses: Answers) -> pa.Table:
        return map_fn(
            block, [unpack(packed) for packed in block["arrays"][0].as_py()], responses
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield from process_block(
                    pa.table(batch.slice(row_idx, 1)), {}
                ).to_batches()

    def process_cogroup(block: pa.Table, messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("shard")
        return process_block(
            block,
            {
                name: _unpack_messages(
                    messages.filter(pc.equal(messages["name"], name))
                )
                for name in names
            },
        )

    names = list(answers)
    if not names:
        return blocks.mapInArrow(process_batches, schema)
    tagged_dfs = [
        df.select("block", "shard", "values", lit(name).alias("name"))
        for name, df in answers.items()
    ]
    responses_df = reduce(DataFrame.union, tagged_dfs)
    return (
        blocks.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(process_cogroup, schema)
    )


def send_offers(
    blocks: DataFrame,
    answers: Mapping[str, DataFrame],
    offer: Callable[[pa.Table, Arrays, Answers], Sequence[np.ndarray]],
    shards: int,
) -> DataFrame:
    """Build each block's shard requests. ``offer`` must return sorted distinct keys, followed by their counts."""

    def build_requests(block: pa.Table, arrays: Arrays, responses: Answers) -> pa.Table:
        keys, *columns = offer(block, arrays, responses)
        shard_ids = (keys >> 32) * np.uint64(shards) >> 32
        starts = np.flatnonzero(run_starts(shard_ids))
        lengths = np.diff(starts, append=len(keys))
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(starts)),
                "shard": shard_ids[starts].astype(np.int64),
                "keys": pack_keys(keys, lengths),
                "values": _pack_messages(columns, lengths),
            }
        )

    return map_blocks(
        blocks,
        answers,
        build_requests,
        "block long, shard long, keys binary, values array<binary>",
    )


def sum_by_key(
    requests_df: DataFrame,
    finalize_fn: (
        Callable[[np.ndarray, Arrays], tuple[Arrays, Sequence[float]]] | None
    ) = None,
    mark_first: bool = False,
) -> DataFrame:
    """Sum values by key across all blocks and return each block's requested totals as ``map_blocks`` responses.

    ``finalize_fn`` optionally maps a shard's keys and sums to output columns and statistics for ``grand_totals``.
    ``mark_first`` adds a flag that is 1 in exactly one of the blocks that sent each key.
    """

    def aggregate_shard(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("block")
        keys, lengths = unpack_keys(messages["keys"].combine_chunks())
        first_idx, inverse_idx = distinct(keys)
        inverse_idx = inverse_idx.astype(np.intp)
        sums = [
            np.bincount(inverse_idx, column).astype(np.int64)
            for column in _unpack_messages(messages)
        ]
        sums, stats = finalize_fn(keys[first_idx], sums) if finalize_fn else (sums, [])
        columns = [downcast_unsigned(column).take(inverse_idx) for column in sums]
        if mark_first:
            columns.append(np.bincount(first_idx, minlength=len(keys)))
        stats_array = pa.array([list(map(float, stats))], pa.list_(pa.float64()))
        return pa.table(
            {
                "block": messages["block"],
                "shard": messages["shard"],
                "values": _pack_messages(columns, lengths),
                "figures": pa.concat_arrays(
                    [stats_array, pa.nulls(len(lengths) - 1, stats_array.type)]
                ),
            }
        )

    schema = "block long, shard long, values array<binary>, figures array<double>"
    return requests_df.groupBy("shard").applyInArrow(aggregate_shard, schema)


def lookup_values(requests_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Look up the requested keys in ``lookup_df``. All values in ``requests_df`` must be zero."""
    return sum_by_key(requests_df.union(lookup_df.withColumn("block", lit(-1)))).where(
        "block >= 0"
    )


def grand_totals(answers: DataFrame, n_stats: int) -> list[float]:
    """Sum each statistic in the ``figures`` column across all shards."""
    totals = answers.agg(
        *(F.sum(col("figures")[index]) for index in range(n_stats))
    ).first()
    return [total or 0.0 for total in totals]


def _pack_messages(columns: Arrays, lengths: np.ndarray) -> pa.Array:
    """Split the columns by ``lengths`` and return one list of packed column slices per message."""
    by_column = pa.concat_arrays([pack_parts(column, lengths) for column in columns])
    by_message = by_column.take(
        np.arange(len(by_column)).reshape(len(columns), -1).T.ravel()
    )
    return to_list_array(by_message, np.full(len(lengths), len(columns)))


def _unpack_messages(messages: pa.Table) -> Arrays:
    payloads = messages["values"].combine_chunks()
    return [
        unpack_parts(pc.list_element(payloads, i))[0]
        for i in range(len(payloads[0]) if len(payloads) else 0)
    ]
