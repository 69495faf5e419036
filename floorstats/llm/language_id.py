"""Language identification with a byte-level convolutional network (see ``byte_cnn``).

The network is trained on a bounded sample of windows from the labelled texts, balanced across
languages. Inference classifies every window of a text and takes the length-weighted mean of the
probabilities, in a single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.llm import byte_cnn
from floorstats.llm.arrays import to_byte_buffer, concat_ranges, text_chunks
from floorstats.llm.corpus import checkpoint_and_cleanup, with_struct_fields

UNDETERMINED = "und"

_FOLD_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class TrainingConfig:
    """Training runs ``steps`` batches from up to ``sample_windows`` windows of ``window`` bytes."""

    window: int = 128
    sample_windows: int = 40_000
    steps: int = 1500
    most_languages: int = 1000


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: byte_cnn.ByteCnn | None
    window: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities of shape (n_texts, n_languages), with zeros for empty texts."""
        data, offsets = to_byte_buffer(texts)
        data, sizes = _FOLD_CASE[data], np.diff(offsets)
        n_windows = -(-sizes // self.window)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_indices] + self.window * concat_ranges(
            np.zeros_like(sizes), n_windows
        )
        ends = offsets[text_indices + 1]
        weights = np.minimum(ends - starts, self.window) / sizes[text_indices]
        mean_probs = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), byte_cnn.BATCH_SIZE):
            batch = slice(batch_start, batch_start + byte_cnn.BATCH_SIZE)
            windows = byte_cnn.extract_windows(
                data, starts[batch], ends[batch], self.window
            )
            window_probs = self.network.probabilities(windows)
            np.add.at(
                mean_probs, text_indices[batch], window_probs * weights[batch, None]
            )
        return mean_probs


def _classifiable_bytes() -> Column:
    """Return ``text`` as binary, or empty bytes if it contains no letters."""
    return (
        F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
        .otherwise("")
        .cast("binary")
    )


def _sample_windows(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample windows across the full texts by hash, so the sample is independent of partitioning."""
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", _classifiable_bytes().alias("bytes")
    )
    n_windows = F.ceil(F.length("bytes") / config.window)
    labelled = labelled.filter(n_windows > 0)
    totals = checkpoint_and_cleanup(
        labelled.groupBy("lang").agg(F.sum(n_windows).alias("total"))
    )
    if (n_languages := totals.count()) > config.most_languages:
        raise ValueError(
            f"{n_languages} languages are more than {config.most_languages}"
        )

    starts = F.sequence(F.lit(0), F.length("bytes") - 1, F.lit(config.window))
    windows = (
        labelled.join(F.broadcast(totals), "lang")
        .withColumn("text_hash", F.xxhash64("bytes"))
        .withColumn("start", F.explode(starts))
        .withColumn("lot", F.pmod(F.xxhash64("text_hash", "start"), F.col("total")))
        .filter(F.col("lot") * n_languages < config.sample_windows)
    )
    window_bytes = F.substring(
        "bytes", F.col("start") + 1, config.window + byte_cnn.MAX_FILTER_WIDTH - 1
    )
    sample = windows.select("lot", "lang", window_bytes.alias("bytes")).distinct()
    return sample.orderBy(*sample.columns).limit(config.sample_windows).toArrow()


def train(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, skipping rows with no label or no letters."""
    sample = _sample_windows(docs, config)
    if not len(sample):
        return LanguageIdentifier((), None, config.window)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = to_byte_buffer(sample["bytes"].combine_chunks())
    windows = byte_cnn.extract_windows(
        _FOLD_CASE[data], offsets[:-1], offsets[1:], config.window
    )
    network = byte_cnn.fit(windows, labels, len(languages), config.steps)
    return LanguageIdentifier(tuple(languages), network, config.window)


def identify(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add the most likely language (``lang_pred``) and its ``score``, from 0 to 1, to each row.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model had
    no training data. Texts are not truncated, ties are broken by language sort order, and duplicate
    rows are preserved. Other columns do not affect the prediction and pass through unless their
    name collides with an output column. Empty input produces an empty result.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([*model.languages, UNDETERMINED])
        for batch in batches:
            for texts in text_chunks(batch):
                probs = model.probabilities(texts)
                scores = np.minimum(probs.max(axis=1), 1)
                label_ids = np.where(
                    scores > 0, probs.argmax(axis=1), len(model.languages)
                )
                yield pa.StructArray.from_arrays(
                    [labels.take(label_ids), scores], ["lang_pred", "score"]
                )

    predict_udf = F.arrow_udf(predict, "lang_pred string, score double")
    return with_struct_fields(docs, predict_udf(_classifiable_bytes()))
