"""Document scoring with a hierarchical Pitman-Yor bigram model (Teh, 2006), trained on the corpus itself.

The model uses the Chinese restaurant process representation. Each context word has a restaurant whose customers are
the words that follow it. Each table contributes one customer to a shared root restaurant, whose base distribution is
uniform over the vocabulary plus one unknown word. Gibbs sweeps resample the table counts, and word probabilities are
averaged over the last few samples.

No words or bigrams are pruned, and the model stays distributed: each bigram is resampled by one of the blocks that
contain it, and a sweep shuffles only the table counts aggregated by word.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from beatcast.llm import blocks as corpus
from beatcast.llm.blocks import Answers, Arrays
from beatcast.llm.hashing import GOLDEN_RATIO, distinct, salted
from beatcast.llm.packing import delta_encode, delta_decode, pack
from beatcast.llm.scratch import ScratchDirectory
from beatcast.llm.seating import (
    ROOT_DISCOUNT,
    sample_new_table_rates,
    sample_root_mass,
    sample_table_counts,
)
from beatcast.llm.text import offsets
from beatcast.workspace import materialize

PACKED_BLOCK_SCHEMA = "block long, n_words long, arrays array<binary>"
SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"
# Reserved keys for the document boundary token, and for the root restaurant and its unknown word.
BOUNDARY = np.zeros(1, np.uint64)
ROOT = np.ones(1, np.uint64)


@dataclass(frozen=True)
class PitmanYorConfig:
    """Priors for the context and root restaurants, and the number of burn-in sweeps and averaged samples."""

    discount: float = 0.8
    strength: float = 20.0
    root_strength: float = 100.0
    burn_in: int = 4
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.discount < 1
            or min(self.strength, self.root_strength, self.burn_in, self.samples) <= 0
        ):
            raise ValueError(
                "The discount must lie between 0 and 1, and the other settings must be positive"
            )


class SweepState(NamedTuple):
    """State of the root restaurant after a sweep: its new-table rate and its totals over all words."""

    number: int
    rate: float
    customers: float
    tables: float
    mass: float

    @property
    def name(self) -> str:
        """The ``answers`` key for this sweep's per-word counts of context tables, root customers and root tables."""
        return f"sweep {self.number}"


class Bigrams(NamedTuple):
    """A block's word keys, distinct bigrams as indices into those keys, per-token bigram indices and text lengths."""

    words: np.ndarray
    context: np.ndarray
    dish: np.ndarray
    of_token: np.ndarray
    lengths: np.ndarray


class BlockCounts(NamedTuple):
    """Counts for a subset of a block's words, and for its bigrams that occur more than once in training.

    Singleton bigrams always have exactly one table, so they are stored only as aggregates, by context word and by
    next word. Counts are 0 for words and bigrams owned by another block.
    """

    steps: np.ndarray
    count: np.ndarray
    lone_in_restaurant: np.ndarray
    lone_serving: np.ndarray
    context: np.ndarray
    dish: np.ndarray
    customers: np.ndarray

    def words(self) -> np.ndarray:
        """Return the decoded word keys."""
        return delta_decode(self.steps)

    def bigrams(self) -> np.ndarray:
        """Return the hashed bigram keys."""
        return _hash_bigrams(self.words(), self.context, self.dish)

    def packed(self, block: pa.Table) -> pa.Table:
        """Serialize the counts to a single row with the id of ``block``."""
        arrays = [pack(column) for column in self]
        return pa.table(
            {"block": block["block"], "n_words": [len(self.steps)], "arrays": [arrays]}
        )


def score_documents(
    docs: DataFrame, is_train: Column, model: PitmanYorConfig = PitmanYorConfig()
) -> DataFrame:
    """Train on the rows of ``docs`` (``doc_id``, ``text``) where ``is_train`` is true, and score every row.

    Text is split on ASCII whitespace, with A to Z lowercased and one end token appended. The output columns are
    ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10 probability
    under add-one unigrams), ``score`` (log10 probability under the model), ``train_tokens`` and ``perplexity``.

    A null or empty text has only the end token. Duplicate rows are counted and scored separately, a null ``doc_id`` is
    passed through, and other columns are ignored. Without training rows every token is the unknown word and scores 0.
    The result is independent of the input partitioning.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(is_train, lit(False)).alias("trained"),
        "text",
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        blocks = scratch.store(corpus.build_word_blocks(texts, pc.ascii_lower))
        scatter = partial(
            corpus.send_offers, shards=corpus.count_texts_and_shards(blocks)[1]
        )
        bigrams = scratch.store(
            corpus.sum_by_key(scatter(blocks, {}, _count_bigrams), mark_first=True)
        )
        block_counts = scratch.store(
            corpus.map_blocks(
                blocks, {"bigrams": bigrams}, _build_block_counts, PACKED_BLOCK_SCHEMA
            )
        )
        words = scratch.store(
            corpus.sum_by_key(
                scatter(block_counts, {}, _emit_word_counts),
                _count_vocabulary,
                mark_first=True,
            )
        )
        n_tokens, n_words = corpus.grand_totals(words, 2)
        owned_counts = scratch.store(
            corpus.map_blocks(
                block_counts, {"words": words}, _prune_block_counts, PACKED_BLOCK_SCHEMA
            )
        )
        scratch.release(words)

        # A sweep shuffles far fewer keys than there are tokens, although each key carries several values.
        shards = (
            4
            * (owned_counts.agg(F.sum("n_words")).first()[0] or 0)
            // corpus.SHARD_KEYS
            + 1
        )
        sweeps, sweep_counts = _run_sampler(
            partial(scatter, owned_counts, shards=shards), n_words, model, scratch
        )
        table_counts = scatter(
            owned_counts, sweep_counts, partial(_sum_sampled_tables, model, sweeps[:-1])
        )
        word_samples = scatter(
            owned_counts, sweep_counts, partial(_emit_word_samples, sweeps[1:])
        )
        answers = {
            "bigrams": bigrams,
            "tables": scratch.store(
                corpus.lookup_values(
                    scatter(block_counts, {}, _request_table_counts), table_counts
                )
            ),
            "words": scratch.store(
                corpus.lookup_values(
                    scatter(
                        block_counts, {}, partial(_request_word_samples, model.samples)
                    ),
                    word_samples,
                )
            ),
        }
        scratch.release(block_counts, owned_counts, *sweep_counts.values())
        scores = corpus.map_blocks(
            blocks,
            answers,
            partial(_score_block, model, sweeps[1:], n_tokens, n_words),
            SCORE_SCHEMA,
        )
        perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
        return materialize(
            scores.withColumns(
                {"train_tokens": lit(n_tokens).cast("long"), "perplexity": perplexity}
            )
        )


def _run_sampler(
    scatter: Callable[..., DataFrame],
    n_words: float,
    model: PitmanYorConfig,
    scratch: ScratchDirectory,
) -> tuple[list[SweepState], dict[str, DataFrame]]:
    """Run the Gibbs sampler. Return states and per-word counts for the last burn-in sweep and the sweeps to average."""
    sweeps: list[SweepState] = []
    sweep_counts: dict[str, DataFrame] = {}
    for number in range(model.burn_in + model.samples):
        last = sweeps[-1] if sweeps else None
        root_key = salted(ROOT, model.seed, number)
        new_table_rates = sample_new_table_rates(
            root_key,
            np.array([last.tables if last else n_words]),
            model.root_strength,
            ROOT_DISCOUNT,
        )
        rate = new_table_rates.item() / (n_words + 1)
        previous_counts = {last.name: sweep_counts[last.name]} if last else {}
        map_fn = partial(_count_tables_by_word, model, last)
        finalize_fn = partial(_sample_root_tables, model, number, rate)
        current_counts = scratch.store(
            corpus.sum_by_key(scatter(previous_counts, map_fn), finalize_fn)
        )
        customers, tables, mass = corpus.grand_totals(current_counts, 3)
        unknown_mass = sample_root_mass(root_key, np.zeros(1), np.zeros(1), rate).item()
        sweeps.append(SweepState(number, rate, customers, tables, mass + unknown_mass))
        sweep_counts[sweeps[-1].name] = current_counts
        if len(sweeps) > model.samples + 1:
            scratch.release(sweep_counts.pop(sweeps.pop(0).name))
    return sweeps, sweep_counts


def _hash_bigrams(
    words: np.ndarray, context: np.ndarray, next_word: np.ndarray
) -> np.ndarray:
    return (words * GOLDEN_RATIO).take(context) + words.take(next_word)


def _extract_bigrams(arrays: Arrays) -> Bigrams:
    deltas, tokens, lengths = arrays
    words = np.append(BOUNDARY, delta_decode(deltas))
    tokens = np.insert(tokens + 1, np.cumsum(lengths), 0)
    keys = words.take(tokens)
    keys[1:] += keys[:-1] * GOLDEN_RATIO
    first_idx, inverse_idx = distinct(keys)
    return Bigrams(
        words,
        tokens.take(first_idx - 1),
        tokens.take(first_idx),
        inverse_idx,
        lengths + 1,
    )


def _training_mask(block: pa.Table) -> np.ndarray:
    return block["rows"][0].values.field("trained").to_numpy(zero_copy_only=False)


def _count_bigrams(block: pa.Table, arrays: Arrays, _: Answers) -> Arrays:
    words, context, next_word, token_bigrams, lengths = _extract_bigrams(arrays)
    train_bigrams = token_bigrams[_training_mask(block).repeat(lengths)]
    return [
        _hash_bigrams(words, context, next_word),
        np.bincount(train_bigrams, minlength=len(next_word)),
    ]


def _build_block_counts(block: pa.Table, arrays: Arrays, answers: Answers) -> pa.Table:
    """Build packed ``BlockCounts`` with all the block's words, their partial counts, and all its repeated bigrams."""
    words, context, next_word, token_bigrams, lengths = _extract_bigrams(arrays)
    customers, is_owner = answers["bigrams"]
    singletons = np.flatnonzero((customers == 1) & (is_owner == 1))
    repeated = np.flatnonzero(customers > 1)
    word_indices = (
        next_word.take(token_bigrams[_training_mask(block).repeat(lengths)]),
        context[singletons],
        next_word[singletons],
    )
    sums = (np.bincount(indices, minlength=len(words)) for indices in word_indices)
    return BlockCounts(
        delta_encode(words),
        *sums,
        context[repeated],
        next_word[repeated],
        (customers * is_owner)[repeated],
    ).packed(block)


def _emit_word_counts(_: pa.Table, arrays: Arrays, __: Answers) -> Arrays:
    counts = BlockCounts(*arrays)
    return [
        counts.words(),
        counts.count,
        counts.lone_in_restaurant,
        counts.lone_serving,
    ]


def _count_vocabulary(_: np.ndarray, sums: Arrays) -> tuple[Arrays, list[float]]:
    return sums, [sums[0].sum(), np.count_nonzero(sums[0])]


def _prune_block_counts(block: pa.Table, arrays: Arrays, answers: Answers) -> pa.Table:
    """Keep only what the sampler needs: the bigrams the block owns, their words, and the words it owns."""
    counts = BlockCounts(*arrays)
    *sums, is_owner = answers["words"]
    bigram_mask = counts.customers > 0
    context = counts.context[bigram_mask]
    next_word = counts.dish[bigram_mask]
    word_mask = is_owner == 1
    word_mask[context] = word_mask[next_word] = True
    new_idx = np.cumsum(word_mask) - 1
    word_columns = delta_encode(counts.words()[word_mask]), *(
        (column * is_owner)[word_mask] for column in sums
    )
    return BlockCounts(
        *word_columns,
        new_idx[context],
        new_idx[next_word],
        counts.customers[bigram_mask],
    ).packed(block)


def _resample_tables(
    model: PitmanYorConfig,
    last: SweepState | None,
    counts: BlockCounts,
    answers: Answers,
) -> np.ndarray:
    """Resample the table count of each bigram in ``counts``."""
    *_, context, next_word, customers = counts
    if last is None or not len(customers):
        return np.rint(np.sqrt(customers)).astype(np.int64)
    words = salted(counts.words(), model.seed, last.number)
    context_tables, root_customers, root_tables = answers[last.name]
    new_table_rates, mass = np.zeros((2, len(words)))
    used_idx = np.flatnonzero(np.bincount(context))
    new_table_rates[used_idx] = sample_new_table_rates(
        words[used_idx], context_tables[used_idx], model.strength, model.discount
    )
    used_idx = np.flatnonzero(np.bincount(next_word))
    mass[used_idx] = sample_root_mass(
        words[used_idx], root_customers[used_idx], root_tables[used_idx], last.rate
    )
    keys = salted(_hash_bigrams(words, context, next_word), "tables")
    rate = new_table_rates[context] * mass[next_word] / last.mass
    return sample_table_counts(keys, customers, rate, model.discount)


def _count_tables_by_word(
    model: PitmanYorConfig,
    last: SweepState | None,
    _: pa.Table,
    arrays: Arrays,
    answers: Answers,
) -> Arrays:
    counts = BlockCounts(*arrays)
    tables = _resample_tables(model, last, counts, answers)
    by_context, by_next_word = (
        np.bincount(indices, tables, len(counts.steps))
        for indices in (counts.context, counts.dish)
    )
    return [
        counts.words(),
        counts.lone_in_restaurant + by_context,
        counts.lone_serving + by_next_word,
    ]


def _sample_root_tables(
    model: PitmanYorConfig, number: int, rate: float, words: np.ndarray, sums: Arrays
) -> tuple[Arrays, list[float]]:
    context_tables, customers = sums
    words = salted(words, model.seed, number)
    tables = sample_table_counts(
        salted(words, "root"), customers, np.full(len(words), rate), ROOT_DISCOUNT
    )
    mass = sample_root_mass(words, customers, tables, rate)[customers > 0]
    return [context_tables, customers, tables], [
        customers.sum(),
        tables.sum(),
        mass.sum(),
    ]


def _sum_sampled_tables(
    model: PitmanYorConfig,
    sweeps: list[SweepState],
    _: pa.Table,
    arrays: Arrays,
    answers: Answers,
) -> Arrays:
    """Sum each repeated bigram's table counts over the samples. Draws are deterministic, so they are recomputed."""
    counts = BlockCounts(*arrays)
    return [
        counts.bigrams(),
        sum(_resample_tables(model, sweep, counts, answers) for sweep in sweeps),
    ]


def _request_table_counts(_: pa.Table, arrays: Arrays, __: Answers) -> Arrays:
    keys = BlockCounts(*arrays).bigrams()
    return [keys, np.zeros_like(keys)]


def _emit_word_samples(
    samples: list[SweepState], _: pa.Table, arrays: Arrays, answers: Answers
) -> Arrays:
    """Emit each word's count, followed by its context tables, root customers and root tables in every sample."""
    counts = BlockCounts(*arrays)
    columns = [
        counts.words(),
        counts.count,
        *(column for sweep in samples for column in answers[sweep.name]),
    ]
    return [column[counts.count > 0] for column in columns]


def _request_word_samples(
    n_samples: int, _: pa.Table, arrays: Arrays, __: Answers
) -> Arrays:
    keys = BlockCounts(*arrays).words()
    return [keys, *[np.zeros_like(keys)] * (1 + 3 * n_samples)]


def _score_block(
    model: PitmanYorConfig,
    samples: list[SweepState],
    n_tokens: float,
    n_words: float,
    block: pa.Table,
    arrays: Arrays,
    answers: Answers,
) -> pa.Table:
    _, context, next_word, token_bigrams, lengths = _extract_bigrams(arrays)
    (word_counts, *sample_stats), customers = answers["words"], answers["bigrams"][0]
    tables = np.minimum(customers, 1.0)
    if answers["tables"]:
        tables[customers > 1] = answers["tables"][0] / len(samples)
    smoothed_counts = customers - model.discount * tables
    for sweep, (context_tables, root_customers, root_tables) in zip(
        samples, batched(sample_stats, 3)
    ):
        base_mass = (model.root_strength + ROOT_DISCOUNT * sweep.tables) / (n_words + 1)
        root_probs = (root_customers - ROOT_DISCOUNT * root_tables + base_mass) / (
            model.root_strength + sweep.customers
        )
        smoothed_counts += (
            (model.strength + model.discount * context_tables)[context]
            * root_probs[next_word]
            / len(samples)
        )

    def sum_by_document(bigram_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(bigram_values.take(token_bigrams), offsets(lengths)[:-1])

    # Every occurrence of a word has a successor, so its restaurant's customer count equals its word count.
    return pa.table(
        {
            "doc_id": block["rows"][0].values.field("doc_id"),
            "trained": _training_mask(block),
            "n_tokens": lengths,
            "n_known": sum_by_document((word_counts > 0)[next_word]),
            "base_score": sum_by_document(
                np.log10((word_counts + 1) / (n_tokens + n_words + 1))[next_word]
            ),
            "score": sum_by_document(
                np.log10(smoothed_counts / (model.strength + word_counts[context]))
            ),
        }
    )
