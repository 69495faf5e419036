"""Train a hashed maximum-entropy language model on a corpus and score texts with it.

A token's probability is the probability of its symbol in context (see ``maxent``) times its add-one
smoothed probability given that symbol (see ``lexicon``). Training uses iterative parameter mixing
(McDonald et al., 2010): every task starts from the same weights and takes gradient steps on its own
partition, and the updates are then shuffled and averaged.

The weights and the frequent-token vocabulary have fixed sizes and are broadcast. The rare-token
counts grow with the corpus, so they stay in a DataFrame and are joined. Excluding frequent tokens
from that join also avoids key skew.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.llm.arrays import to_list_array, sizes_to_offsets, text_chunks
from floorstats.llm.corpus import checkpoint_and_cleanup, text_or_empty
from floorstats.llm.lexicon import (
    CHUNK_BYTES,
    FrequentVocabulary,
    Tokens,
    count_tokens,
    shortlist,
    tokenize,
)
from floorstats.llm.maxent import MaxEnt
from floorstats.operators.lookups import join_lookup

# Each task's update is split into this many blocks so that they can be aggregated in parallel.
_BLOCKS = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and number of parameter mixing rounds in the single training epoch."""

    width: int = 64
    hash_bits: int = 15
    shortlist_size: int = 1 << 19
    mixings: int = 3


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds the frequency of every training token."""

    maxent: MaxEnt
    shortlist: FrequentVocabulary
    counts: DataFrame


def _read(
    batches: Iterator[pa.RecordBatch], vocab: FrequentVocabulary
) -> Iterator[tuple[pa.RecordBatch, Tokens, np.ndarray, np.ndarray]]:
    """Yield (rows, tokens, symbols, counts) per chunk. Tokens not in ``vocab`` have count 0."""
    index = pd.Index(vocab.hashes)
    symbols = np.append(vocab.symbols, 0)
    counts = np.append(vocab.counts, 0)
    for batch in batches:
        offset = 0
        for texts in text_chunks(batch["text"], CHUNK_BYTES):
            tokens = tokenize(texts, len(vocab.masses))
            vocab_indices = index.get_indexer(tokens.hashes)
            token_symbols = np.where(
                vocab_indices < 0, tokens.shared_symbols, symbols[vocab_indices]
            )
            rows = batch.slice(offset, len(texts))
            offset = offset + len(texts)
            yield rows, tokens, token_symbols[tokens.sequence], counts[vocab_indices][
                tokens.sequence
            ]


def _compute_mean_update(
    texts: DataFrame, model: MaxEnt, vocab_bc: Broadcast, round_index: int
) -> np.ndarray:
    """Return the mean of the per-task updates, weighted by token count.

    Each row holds its weight deltas followed by the square root of its visit count delta.
    """
    model_bc = texts.sparkSession.sparkContext.broadcast(vars(model))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial = MaxEnt(**model_bc.value)
        local = MaxEnt(initial.unigram, initial.weights.copy(), initial.visits.copy())
        rng = np.random.default_rng([round_index, TaskContext.get().partitionId()])
        n_tokens = 0
        for _, tokens, symbols, _ in _read(
            batches, FrequentVocabulary(**vocab_bc.value)
        ):
            local.learn(symbols, tokens.lengths, rng)
            n_tokens += len(symbols)
        if n_tokens:
            # float16 halves the shuffle size. Send visit counts as square roots to fit its range.
            deltas = [
                local.weights - initial.weights,
                np.sqrt(local.visits - initial.visits),
            ]
            blocks = np.array_split(np.column_stack(deltas).astype(np.float16), _BLOCKS)
            columns = [
                np.arange(_BLOCKS),
                np.full(_BLOCKS, n_tokens),
                [b.tobytes() for b in blocks],
            ]
            yield pa.record_batch(columns, ["block", "tokens", "change"])

    def average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, token_totals = Counter(), Counter()
        for batch in batches:
            for block, n_tokens, update in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                weighted = (
                    np.frombuffer(update, np.float16).astype(np.float64) * n_tokens
                )
                sums[block] += weighted
                token_totals[block] += n_tokens
        if sums:
            means = [
                (sums[block] / token_totals[block]).astype(np.float16).tobytes()
                for block in sums
            ]
            yield pa.record_batch(
                [list(sums), list(token_totals.values()), means], batch.schema
            )

    schema = "block bigint, tokens bigint, change binary"
    updates = (
        texts.mapInArrow(train_partition, schema)
        .repartition("block")
        .mapInArrow(average_updates, schema)
    )
    blocks = (
        checkpoint_and_cleanup(updates).toArrow().sort_by("block")["change"].to_pylist()
    )
    model_bc.destroy()
    mean = np.frombuffer(b"".join(blocks), np.float16).astype(np.float32)
    return mean.reshape(-1, model.width + 1)


def train(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Count all tokens in ``text`` and train the model on them for one epoch.

    Null texts are treated as empty and still contribute an end-of-text token. Rows are not
    deduplicated. Empty input produces a model with an empty vocabulary.
    """
    texts = docs.select(text_or_empty().alias("text"))
    counts = count_tokens(texts, config.width)
    vocab = shortlist(counts, config.width, config.shortlist_size)
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vars(vocab))
    model = MaxEnt.untrained(vocab.masses, 1 << config.hash_bits)
    for round_index in range(config.mixings):
        round_texts = texts.where(
            F.pmod(F.xxhash64("text"), config.mixings) == round_index
        )
        if len(
            update := _compute_mean_update(round_texts, model, vocab_bc, round_index)
        ):
            model.weights += update[:, :-1]
            model.visits += update[:, -1] ** 2
    vocab_bc.destroy()
    return LanguageModel(model, vocab, counts)


def _compute_partial_scores(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute all score terms except rare-token counts, listing those tokens in ``rare``."""
    broadcast = texts.sparkSession.sparkContext.broadcast
    model_bc, vocab_bc = broadcast(vars(model.maxent)), broadcast(vars(model.shortlist))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maxent = MaxEnt(**model_bc.value)
        vocab = FrequentVocabulary(**vocab_bc.value)
        log_masses = np.log(vocab.masses).ravel()
        for rows, tokens, symbols, counts in _read(batches, vocab):
            log_prob_per_count = (
                maxent.log_probabilities(symbols, tokens.lengths) - log_masses[symbols]
            )
            starts = sizes_to_offsets(tokens.lengths)[:-1]
            n_known = np.add.reduceat(counts > 0, starts, dtype=np.int64)
            rare_hashes = tokens.hashes.view(np.int64)[tokens.sequence[counts == 0]]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_tokens": tokens.lengths,
                    "n_known": n_known,
                    "log_counts": np.add.reduceat(np.log10(counts + 1), starts),
                    "log_shares": np.add.reduceat(log_prob_per_count, starts)
                    / math.log(10),
                    "rare": to_list_array(rare_hashes, tokens.lengths - n_known),
                }
            )

    sum_fields = "n_tokens bigint, n_known bigint, log_counts double, log_shares double"
    return texts.mapInArrow(
        score_batches, f"doc_id bigint, {sum_fields}, rare array<bigint>"
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the text's log10 probability, and ``base_score`` is its log10 probability under a
    unigram model with add-one smoothing. A null or empty text has only the end-of-text token. Texts
    are not truncated, duplicate rows and rows with a null id are preserved, and other columns are
    ignored. Empty input produces an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    with_row_ids = _compute_partial_scores(texts, model).withColumn(
        "row", F.monotonically_increasing_id()
    )
    partial_scores = checkpoint_and_cleanup(with_row_ids)
    rare_counts = model.counts.where(F.col("count") < model.shortlist.least_count)
    rare_tokens = partial_scores.select("row", F.explode("rare").alias("token"))
    rare_totals = (
        join_lookup(rare_tokens, rare_counts.drop("symbol"), ["token"], "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    log_total = math.log10(model.shortlist.n_tokens + model.shortlist.n_distinct + 1)
    return partial_scores.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_shares")).alias("score"),
    )
