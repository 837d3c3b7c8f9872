"""Language identification with a model trained on the labelled part of a corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, create_map, lit, pmod, xxhash64

from tidemark.llm.arrays import RaggedArray
from tidemark.llm.language_model import LanguageModel, fit_sgd, hash_subwords
from tidemark.llm.tasks import DOC_ID_EXPR, TEXT, Columns, map_texts, written

UNDETERMINED = "und"

_SLICE_BYTES = 128 << 10


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    sample_rows: maximum number of labelled texts to use, balanced across languages where there are enough.
    draws: number of subwords sampled from across each text. The sample therefore takes
        4 * sample_rows * draws bytes, regardless of text length.
    max_languages: maximum number of distinct labels; more are assumed to be a mistake and raise an error.
    precision: target precision of the accepted predictions.
    """

    sample_rows: int = 20_000
    draws: int = 256
    max_languages: int = 1000
    width: int = 16
    steps: int = 4000
    learning_rate: float = 0.2
    precision: float = 0.99
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def train_language_model(
    labelled: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> LanguageModel:
    """Train a model on a sample of ``text`` and ``lang``, and calibrate it on a held-out fifth of that sample.

    Rows with no label or no letters are skipped; if none remain, the model has no languages. Sampling is
    based on a hash of the text, so it is independent of row order, and duplicate texts count once.
    """
    valid_df = labelled.selectExpr("string(lang) AS lang", TEXT).filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    sample = _sample_training_data(valid_df, config)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    if not len(sample):
        return LanguageModel((), np.zeros((0, 0)), np.zeros((0, 0)))
    subwords = (
        sample["draws"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    # Hold out every fifth text per language, so that even the rarest keeps its first four for training.
    held_out = np.zeros(len(sample), bool)
    for label in range(len(languages)):
        held_out[np.flatnonzero(labels == label)[4::5]] = True
    hyperparams = config.width, config.steps, config.learning_rate, config.seed
    model = fit_sgd(
        tuple(languages), subwords[~held_out], labels[~held_out], *hyperparams
    )
    val_mask = held_out if held_out.any() else ~held_out
    return model.calibrated(
        subwords[val_mask],
        sample["size"].to_numpy()[val_mask],
        labels[val_mask],
        config.precision,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document.

    Returns one row per input row: ``doc_id``, ``lang_pred``, its calibrated probability ``score``, and ``accepted``.

    Predictions use only the text, which is never truncated. A text that is null or has no letters is
    `UNDETERMINED` with score 0, as is every text if the model has no languages. A prediction below the model's
    ``min_score`` keeps its language but is not accepted. Ties go to the first language in code point order.
    Ids may be null or duplicated. Other columns are ignored, and an empty input yields no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> Columns:
        local_model = broadcast_model.value
        features = hash_subwords(batch["text"])
        best = np.full(len(batch), -1)
        scores = np.zeros(len(batch))
        if local_model.languages and (has_features := features.lengths > 0).any():
            probabilities = local_model.probabilities(
                RaggedArray(features.values, np.unique(features.offsets))
            )
            best[has_features], scores[has_features] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        class_names = np.array([*local_model.languages, UNDETERMINED], object)
        return (
            batch["doc_id"],
            class_names[best],
            scores,
            (best >= 0) & (scores >= local_model.min_score),
        )

    schema = "doc_id BIGINT, lang_pred STRING, score DOUBLE, accepted BOOLEAN"
    return written(
        map_texts(docs.selectExpr(DOC_ID_EXPR, TEXT), predict, schema, _SLICE_BYTES)
    )


def _sample_training_data(labelled: DataFrame, config: TrainingConfig) -> pa.Table:
    counts = (
        labelled.groupBy("lang")
        .agg(count_distinct(xxhash64("text")))
        .take(config.max_languages + 1)
    )
    if len(counts) > config.max_languages:
        raise ValueError(f"lang has more than {config.max_languages} values")
    quota = config.sample_rows / max(len(counts), 1)
    fractions = create_map(
        *(lit(value) for lang, count in counts for value in (lang, quota / count))
    )
    is_sampled = (
        pmod(xxhash64("text", lit(config.seed)), lit(2**30)) / 2**30
        < fractions[col("lang")]
    )
    # The golden ratio sequence covers a text evenly, even when only every second or fourth position is used.
    positions = np.arange(config.draws) * (5**0.5 - 1) / 2 % 1

    def sample_subwords(batch: pa.RecordBatch) -> Columns:
        features = hash_subwords(batch["text"])
        nonempty = np.flatnonzero(features.lengths)
        sampled = features.values[
            features.offsets[nonempty, None]
            + (features.lengths[nonempty, None] * positions).astype(np.int64)
        ]
        subwords = RaggedArray(
            sampled.ravel(), np.arange(len(nonempty) + 1) * config.draws
        ).to_arrow()
        return batch["lang"].take(nonempty), features.lengths[nonempty], subwords

    candidates = labelled.filter(is_sampled) if counts else labelled
    sample_df = written(
        map_texts(
            candidates,
            sample_subwords,
            "lang STRING, size BIGINT, draws ARRAY<INT>",
            _SLICE_BYTES,
        ).distinct()
    )
    return (
        sample_df.orderBy(xxhash64("draws"), "lang", "size")
        .limit(config.sample_rows)
        .toArrow()
    )
