"""Language identification by the lowest cross-entropy under per-language Kneser-Ney character models."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coopscope.frames import create_local_df
from coopscope.llm.columns import sanitize_utf8, with_struct_fields
from coopscope.llm.kneser_ney import NgramLevel, cross_entropies, fit_levels
from coopscope.llm.tables import ScratchTables
from coopscope.llm.words import chunk_slices, text_chunks

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_LEVEL_TYPES = (np.uint64, np.float64, np.uint64, np.float64)
# Every nth sampled text is held out from training to calibrate the rejection threshold.
_CALIBRATION_FOLD = 5
# Oversample to twice the target count plus this margin, so sampling variance does not leave too few texts.
_SPARE_TEXTS = 50
# Number of standard errors by which a short text may exceed its language's threshold.
_STANDARD_ERRORS = 3


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, each with a cross-entropy threshold above which a text is rejected.

    For a text of n characters, the threshold is limit + allowance / sqrt(n).
    """

    languages: list[str]
    models: Broadcast
    limits: np.ndarray
    allowances: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add lang_pred, score, cross_entropy and rejected, computed solely from the full `text`.

        `lang_pred` is the closest trained language, with ties broken by name, even if `rejected` marks it as a poor
        match. `score` is its confidence, from 0 to 1, relative to the other languages and to an unknown language.
        A text that is null or has no letters is 'und' and rejected, with score 0 and null cross-entropy; so is
        every text if no language was trained. Texts are never truncated. All rows are preserved, including
        duplicates, and empty input produces no rows. Output columns overwrite input columns of the same name.
        """

        @F.arrow_udf(
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                self._judge(texts[chunk].to_pylist())
                for texts in batches
                for chunk in chunk_slices(texts)
            )

        return with_struct_fields(
            docs,
            identify(
                sanitize_utf8(F.when(F.col("text").rlike(_LETTER), F.col("text")))
            ),
        )

    def _judge(self, texts: list[str]) -> pa.StructArray:
        best_index, entropy, threshold, score, lengths = np.zeros((5, len(texts)), int)
        if self.languages:
            entropies, lengths = cross_entropies(self.models.value, texts)
            best_index = entropies.argmin(axis=1)
            entropy = entropies.min(axis=1)
            sqrt_lengths = np.sqrt(np.maximum(lengths, 1))
            threshold = (
                self.limits[best_index] + self.allowances[best_index] / sqrt_lengths
            )
            logits = (
                entropy[:, None] - np.column_stack([entropies, threshold])
            ) * sqrt_lengths[:, None]
            score = np.exp2(-np.logaddexp2.reduce(logits, axis=1))
        is_empty = lengths == 0
        columns = {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                np.where(is_empty, 0, best_index + 1)
            ),
            "score": np.where(is_empty, 0.0, score),
            "cross_entropy": pa.array(entropy.astype(float), mask=is_empty),
            "rejected": is_empty | (entropy > threshold),
        }
        return pa.record_batch(columns).to_struct_array()


def fit_language_identifier(
    labelled: DataFrame,
    *,
    order: int = 4,
    max_texts: int = 1000,
    max_chars: int = 1_500_000,
    max_languages: int = 256,
    false_rejection_rate: float = 0.005,
) -> LanguageIdentifier:
    """Fit a model per language from `text` and `lang`, ignoring rows where either is null or the text has no letters.

    Models are trained on a bounded sample: for each language, distinct full texts are taken in hash order until
    `max_texts` texts or `max_chars` characters are reached. More than `max_languages` languages raises ValueError.
    Together these limits bound the training data per task and the broadcast size.

    A language's rejection threshold is the midpoint between the median cross-entropy of its own held-out texts and
    that of the nearest other language, raised if more than `false_rejection_rate` of its own texts would exceed it.
    A language with too few texts to hold any out rejects nothing. Empty input produces no language models.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    spark = labelled.sparkSession
    with ScratchTables(spark) as scratch:
        sample = scratch.store(
            _sample_by_language(labelled, max_texts, max_chars, max_languages)
        )
        level_schema = ", ".join(f"{name} array<binary>" for name in NgramLevel._fields)
        training = sample.where("NOT held_out").groupBy("lang")
        models_df = training.applyInArrow(
            lambda texts: _fit_language(order, texts), f"lang string, {level_schema}"
        )
        model_rows = sorted(models_df.collect())
        levels = [
            [tuple(map(np.frombuffer, level, _LEVEL_TYPES)) for level in zip(*row[1:])]
            for row in model_rows
        ]
        languages = [row.lang for row in model_rows]
        models = spark.sparkContext.broadcast(levels)
        score_batches = partial(_compute_cross_entropies, models)
        held_out_rows = (
            sample.where("held_out")
            .mapInArrow(score_batches, "lang string, length long, bits array<double>")
            .collect()
        )

    labels = np.array([row.lang for row in held_out_rows], object)
    lengths = np.array([row.length for row in held_out_rows])
    entropies = np.array([row.bits for row in held_out_rows]).reshape(
        len(held_out_rows), len(languages)
    )
    thresholds = np.full(len(languages), np.inf)
    margins = np.zeros(len(languages))
    medians = {
        language: np.median(entropies[labels == language], axis=0)
        for language in set(labels)
    }
    for index, language in enumerate(languages):
        if language in medians:
            lang_entropies = entropies[labels == language, index]
            median = medians[language][index]
            nearest_median = min(
                (row[index] for other, row in medians.items() if other != language),
                default=median,
            )
            thresholds[index] = max(
                (median + nearest_median) / 2,
                np.quantile(lang_entropies, 1 - false_rejection_rate),
            )
            margins[index] = _STANDARD_ERRORS * np.sqrt(
                np.mean((lang_entropies - median) ** 2 * lengths[labels == language])
            )
    return LanguageIdentifier(languages, models, thresholds, margins)


def _sample_by_language(
    labelled: DataFrame, max_texts: int, max_chars: int, max_languages: int
) -> DataFrame:
    """Return a (lang, text, held_out) sample stratified by language.

    The first scan estimates each language's size, so the second shuffles little more than the sample needs.
    """
    valid_df = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    texts = valid_df.select(
        "lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw")
    )
    sizes = (
        texts.groupBy("lang")
        .agg(F.approx_count_distinct("draw").alias("size"))
        .orderBy("lang")
    )
    if len(size_rows := sizes.take(max_languages + 1)) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; raise max_languages"
        )

    lang_window = Window.partitionBy("lang").orderBy("draw")
    return (
        texts.join(
            F.broadcast(
                create_local_df(labelled.sparkSession, size_rows, sizes.schema)
            ),
            "lang",
        )
        .where(F.col("draw") / 2.0**63 * F.col("size") <= 2 * max_texts + _SPARE_TEXTS)
        .distinct()
        .withColumn("rank", F.row_number().over(lang_window))
        .withColumn(
            "earlier_chars",
            F.sum(F.length("text")).over(lang_window) - F.length("text"),
        )
        .where((F.col("rank") <= max_texts) & (F.col("earlier_chars") < max_chars))
        .select(
            "lang",
            sanitize_utf8("text").alias("text"),
            (F.col("rank") % _CALIBRATION_FOLD == 0).alias("held_out"),
        )
    )


def _fit_language(order: int, texts: pa.Table) -> pa.Table:
    levels = fit_levels(texts["text"].to_pylist(), order)
    arrays = {
        name: [[getattr(level, name).tobytes() for level in levels]]
        for name in NgramLevel._fields
    }
    return pa.table({"lang": texts["lang"][:1], **arrays})


def _compute_cross_entropies(
    models: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        entropies, lengths = cross_entropies(models.value, chunk["text"].to_pylist())
        yield pa.record_batch(
            {"lang": chunk["lang"], "length": lengths, "bits": entropies.tolist()}
        )
