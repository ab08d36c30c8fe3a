"""Detect benchmark contamination in training text using spaced seeds (Ma, Tromp and Li, 2002) in pure Spark SQL.

A seed is the hash of a few neighbouring tokens, skipping the positions where a fixed mask is 0. Substituting a
token at a skipped position leaves the seed unchanged. Corpus seeds are joined to benchmark seeds, and each
candidate match is verified by comparing the surrounding tokens.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    stack,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from beatcast.llm.skew import salted_join
from beatcast.llm.text import document_key
from beatcast.operators.distribution import broadcast_if_small
from beatcast.workspace import materialize

TOKEN = r"[\p{L}\p{M}\p{N}]+"
# Cap the Bloom filter of benchmark seeds at 2^21 64-bit words, regardless of benchmark size.
FILTER_BITS = 21
# Broadcast threshold for the seed index. Each seed takes about 400 bytes, including its context tokens.
BROADCAST_SEEDS = 100_000


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: ``window`` consecutive tokens must match with at most ``substitutions`` mismatches.

    The masks must be lossless: for any placement of the substitutions, some mask fits in the window and skips them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111001011")

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 31:
            raise ValueError(
                "The window must be longer than the substitutions, and at most 31 tokens"
            )
        if any(mask != mask.strip("0") for mask in self.masks):
            raise ValueError("A mask must begin and end with 1")
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if all(
                mask_bits & sum(1 << position for position in mismatch_positions)
                for mask_bits in shifted_masks
            ):
                raise ValueError(
                    f"The masks miss some overlaps with {self.substitutions} substitutions"
                )

    @property
    def lead(self) -> int:
        """Maximum number of tokens that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per matching alignment of a document (``doc_id``, ``text``) and an item (``item_id``, ``text``).

    Tokens are lowercased runs of letters and digits, indexed from 0. The output columns are ``doc_id``, ``item_id``,
    ``shift`` (the document position aligned with the item's first token), ``first_token`` and ``last_token`` (the span
    covered by verified seeds), and ``agreement`` (the maximum number of matching tokens in any window).

    Items too short for a full overlap must match in full. Items shorter than every mask are ignored, since they could
    match by chance. Null and empty texts never match, duplicate rows count once, extra columns are ignored, and a
    null ``doc_id`` is replaced using ``document_key``.
    """
    context_length = config.lead + config.window
    context = F.slice("tokens", col("position") + 1, context_length)
    min_matches = least(
        size("tokens") - context_length, lit(config.window - config.substitutions)
    )
    item_seeds_df = _extract_seeds(
        benchmark_df.select("item_id", "text").distinct(), config, padding="<"
    )
    index_df = item_seeds_df.select(
        "seed",
        "item_id",
        col("position").alias("item_position"),
        context.alias("item_tokens"),
        min_matches.alias("needed"),
    )

    word_index = shiftrightunsigned("seed", 64 - FILTER_BITS).alias("cell")
    bitmask = expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    bloom_df = item_seeds_df.groupBy(word_index).agg(bit_or(bitmask).alias("bits"))
    doc_seeds_df = _extract_seeds(
        docs_df.select(document_key().alias("doc_id"), "text"), config, padding=">"
    )
    candidates_df = (
        doc_seeds_df.select("*", word_index)
        .join(broadcast(bloom_df), "cell")
        .where(col("bits").bitwiseAND(bitmask) == bitmask)
    )
    hits_df = _join_seeds(
        candidates_df.select(
            "doc_id", "seed", "span", "position", context.alias("tokens")
        ),
        materialize(index_df),
    )
    return (
        hits_df.withColumn(
            "agreement", _max_window_matches("tokens", "item_tokens", config)
        )
        .where(col("agreement") >= col("needed"))
        .groupBy(
            "doc_id", "item_id", (col("position") - col("item_position")).alias("shift")
        )
        .agg(
            F.min("position").alias("first_token"),
            F.max(col("position") + col("span") - 1).alias("last_token"),
            F.max("agreement").alias("agreement"),
        )
    )


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` matched and ``longest_overlap`` in tokens for each row."""
    grouped_overlaps = find_overlaps(docs_df, benchmark_df, config).groupBy(
        col("doc_id").alias("key"), "item_id"
    )
    by_item_df = grouped_overlaps.agg(
        F.max(col("last_token") - col("first_token") + 1).alias("length")
    )
    by_doc_df = by_item_df.groupBy("key").agg(
        F.count("*").alias("n_items"), F.max("length").alias("longest_overlap")
    )
    flagged_df = docs_df.select("doc_id", document_key().alias("key")).join(
        broadcast_if_small(by_doc_df), "key", "left"
    )
    count_cols = [
        coalesce(name, lit(0)).alias(name) for name in ("n_items", "longest_overlap")
    ]
    return flagged_df.select(
        "doc_id", col("n_items").isNotNull().alias("contaminated"), *count_cols
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, leaving the remaining rows unchanged."""
    contaminated_df = broadcast_if_small(
        find_overlaps(docs_df, benchmark_df, config)
        .select(col("doc_id").alias("key"))
        .distinct()
    )
    keyed_df = docs_df.select(struct("*").alias("row"), document_key().alias("key"))
    return keyed_df.join(contaminated_df, "key", "left_anti").select("row.*")


def _join_seeds(candidates_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Broadcast-join a small seed index; otherwise use a salted join to handle skew from widely copied passages."""
    if index_df.count() <= BROADCAST_SEEDS:
        return candidates_df.join(broadcast(index_df), "seed")
    materialized_df = materialize(candidates_df)
    return salted_join(
        materialized_df, index_df, materialized_df.groupBy("seed").count(), "doc_id"
    )


def _max_window_matches(left: str, right: str, config: OverlapConfig) -> Column:
    """Return the maximum number of matching positions in any window of two token arrays, using a bitmask."""

    def max_popcount(match_bits: Column) -> Column:
        windows = (
            shiftright(match_bits, start).bitwiseAND(2**config.window - 1)
            for start in range(config.lead + 1)
        )
        return array_max(array(*map(bit_count, windows)))

    matches = zip_with(left, right, lambda x, y: (x == y).cast("long"))
    return aggregate(
        matches, lit(0).cast("long"), lambda acc, bit: 2 * acc + bit, max_popcount
    )


def _extract_seeds(texts: DataFrame, config: OverlapConfig, padding: str) -> DataFrame:
    """Return one row per token and mask. ``tokens`` is padded so that each seed's context starts at ``position``."""
    words = regexp_extract_all(lower("text"), lit(TOKEN), 0)
    left_pad, right_pad = (
        array_repeat(lit(padding), count) for count in (config.lead, config.window)
    )
    padded_df = (
        texts.dropna(subset="text")
        .withColumn("tokens", concat(left_pad, words, right_pad))
        .drop("text")
    )
    hashed_df = padded_df.withColumn(
        "hashes", transform("tokens", lambda token: xxhash64(token))
    )
    last_position = greatest(size("hashes") - 2 * config.window, lit(0))
    positions_df = hashed_df.select(
        "*", explode(sequence(lit(0), last_position)).alias("position")
    )

    def build_seed_columns(mask_idx: int, mask: str) -> list[Column]:
        token_offsets = [
            config.lead + offset for offset, bit in enumerate(mask) if bit == "1"
        ]
        hashes = [get("hashes", col("position") + offset) for offset in token_offsets]
        return [xxhash64(lit(mask_idx), *hashes), lit(len(mask))]

    columns = [
        column
        for mask_idx, mask in enumerate(config.masks)
        for column in build_seed_columns(mask_idx, mask)
    ]
    return positions_df.select(
        "*", stack(lit(len(config.masks)), *columns).alias("seed", "span")
    )
