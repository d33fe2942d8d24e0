"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Each hashed n-gram yields two binary features: whether it occurs and whether it repeats. Each feature is scaled by the
log ratio of its likelihood in toxic versus clean texts, so naive Bayes acts as a prior for the logistic regression.
Spark counts the n-grams and extracts the features, and the regression is then fitted on a sample of bounded size
(see `TrainingConfig`). Scoring is a single pass over the full texts, without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import alias_columns
from marginbook.llm.arrays import (
    to_list_array,
    flatten_lists,
    normalize_code_points,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_texts,
)
from marginbook.llm.regression import fit_logistic, sigmoid
from marginbook.llm.tasks import map_texts, ship_package, sanitize_text
from marginbook.operators.joins import broadcast_if_small
from marginbook.sources.files import SharedPath
from marginbook.sources.workspace import materialize, scratch_scope

NGRAM_SIZES = range(4, 11)
FEATURE_BITS = 22

_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 128 * 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for training.

    Attributes:
        max_examples: Maximum number of labelled rows per class, sampled by id hash.
        max_features: Maximum number of n-gram features to keep, which bounds the model size.
        max_entries: Approximate limit on nonzero entries in the regression's feature matrix. Above it, any class
            using more than half the limit is downsampled; the log-count ratios still use all examples.
        min_evidence: Minimum G-test statistic for an n-gram to be considered associated with the label.
        smoothing: Additive smoothing applied to each count in a log-count ratio.
        regularization: Strength of the L2 penalty.
    """

    max_examples: int = 20_000
    max_features: int = 50_000
    max_entries: int = 5_000_000
    min_evidence: float = 15.0
    smoothing: float = 1.0
    regularization: float = 0.02


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model in which a text's log-odds are the intercept plus the weights of its hashed n-grams."""

    features: list[int]
    weights: list[float]
    intercept: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        SharedPath(spark, path).publish_json(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model from a JSON file."""
        return cls(**SharedPath(spark, path).read_json())

    @cached_property
    def _places(self) -> np.ndarray:
        feature_to_index = np.full(1 << FEATURE_BITS, -1, np.int32)
        feature_to_index[self.features] = np.arange(len(self.features))
        return feature_to_index

    @cached_property
    def _is_kept(self) -> np.ndarray:
        return self._places >= 0

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return (text index, index into `features`) pairs for the model features in each text, ordered by text."""
        rows, features = _extract_ngram_features(texts, self._is_kept)
        return rows, self._places[features]

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        rows, indices = self.present(texts)
        log_odds = self.intercept + np.bincount(
            rows, np.array(self.weights)[indices], len(texts)
        )
        return pa.array(sigmoid(log_odds))


def train(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels`.

    Other labels and null ids are ignored. Examples are deduplicated by id and by text, and count as toxic if any of
    their labels is 1. Both classes are weighted equally. If either class is missing or no n-gram passes feature
    selection, the model predicts the smoothed fraction of toxic examples, which is 0.5 when there are no examples.
    """
    with scratch_scope():
        sampled_labels = _sample_labels(
            labels.select(*alias_columns(id=id_column, label=label_column)),
            config.max_examples,
        )
        texts = docs.select(
            *alias_columns(id=id_column, text=sanitize_text(text_column))
        ).join(broadcast_if_small(sampled_labels), "id")
        examples = materialize(texts.groupBy("text").agg(F.max("label").alias("label")))
        num_toxic, num_clean = examples.agg(
            *(F.count_if(F.col("label") == label) for label in (1, 0))
        ).first()
        ratios = (
            _log_count_ratios(examples, num_toxic, num_clean, config)
            if num_toxic and num_clean
            else {}
        )
        if not ratios:
            return ToxicityModel(
                [], [], float(np.log((num_toxic + 1) / (num_clean + 1)))
            )
        return _fit(examples, ratios, config)


def score(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add a toxicity `score` in [0, 1] and `predicted`, which is 1 if the score is at least `threshold`, else 0.

    The score depends only on the full text. Null or empty texts get the intercept-only score. All rows are
    preserved, including duplicates.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scores = map_texts(
        docs.sparkSession,
        lambda texts: broadcast_model.value.probabilities(texts),
        text_column,
        "double",
        _SLICE_BYTES,
    )
    return docs.withColumn("score", scores).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def _sample_labels(labels: DataFrame, per_class: int) -> DataFrame:
    label = F.col("label").cast("int")
    valid_df = (
        labels.filter(F.isnotnull("id") & label.isin(0, 1))
        .groupBy("id")
        .agg(F.max(label).alias("label"))
    )
    clean, toxic = (
        valid_df.filter(label == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
        for value in (0, 1)
    )
    return clean.union(toxic)


def _log_count_ratios(
    examples: DataFrame, num_toxic: int, num_clean: int, config: TrainingConfig
) -> dict[int, float]:
    """Select the n-grams most associated with the label by G-test and return their log-count ratios."""
    ship_package(examples.sparkSession)
    partial_df = examples.mapInArrow(
        _count_ngrams, "feature bigint, clean int, toxic int"
    )
    counts = materialize(
        partial_df.groupBy("feature").agg(
            *alias_columns(clean=F.sum("clean"), toxic=F.sum("toxic"))
        )
    )
    smoothed_toxic = F.col("toxic") + config.smoothing
    smoothed_clean = F.col("clean") + config.smoothing
    toxic_total, clean_total = counts.agg(
        F.sum(smoothed_toxic), F.sum(smoothed_clean)
    ).first()
    ratio = F.log(smoothed_toxic / toxic_total) - F.log(smoothed_clean / clean_total)
    class_log_likelihood = _log_likelihood(F.col("toxic"), num_toxic) + _log_likelihood(
        F.col("clean"), num_clean
    )
    g_statistic = 2 * (
        class_log_likelihood
        - _log_likelihood(F.col("toxic") + F.col("clean"), num_toxic + num_clean)
    )
    significant_df = counts.filter(g_statistic >= config.min_evidence).orderBy(
        g_statistic.desc(), "feature"
    )
    return dict(
        sorted(significant_df.select("feature", ratio).take(config.max_features))
    )


def _log_likelihood(successes: Column, trials: int) -> Column:
    return sum(
        F.zeroifnull(count * F.log(count / trials))
        for count in (successes, trials - successes)
    )


def _fit(
    examples: DataFrame, ratios: dict[int, float], config: TrainingConfig
) -> ToxicityModel:
    spark = examples.sparkSession
    nb_model = ToxicityModel(list(ratios), list(ratios.values()), 0.0)
    broadcast_model = spark.sparkContext.broadcast(nb_model)

    def extract_feature_indices(texts: pa.Array) -> pa.Array:
        rows, indices = broadcast_model.value.present(texts)
        return to_list_array(
            indices, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        )

    feature_indices = map_texts(
        spark, extract_feature_indices, "text", "array<int>", _SLICE_BYTES
    )
    features_df = materialize(
        examples.select(
            "label", *alias_columns(lot=F.xxhash64("text"), places=feature_indices)
        )
    )
    sample = _downsample(features_df, config.max_entries).toArrow().sort_by("lot")
    indices, offsets = flatten_lists(sample["places"].combine_chunks())
    scales = np.array(nb_model.weights)
    labels = sample["label"].to_numpy()
    coefficients, intercept = fit_logistic(
        indices.to_numpy(), offsets, scales, labels, config.regularization
    )
    return ToxicityModel(nb_model.features, (coefficients * scales).tolist(), intercept)


def _downsample(features_df: DataFrame, max_entries: int) -> DataFrame:
    """Downsample examples to at most roughly `max_entries` nonzero feature entries in total.

    Each class gets half the budget plus whatever the other leaves unused, so a rare class is kept in full however
    large the other is. Each class keeps at least its example with the smallest sampling hash (`lot`).
    """
    class_stats = sorted(
        features_df.groupBy("label")
        .agg(F.sum(F.size("places")), F.min("lot"))
        .collect()
    )
    total_entries = sum(entries for _, entries, _ in class_stats)
    sample_hash = F.col("lot")

    def is_sampled(label: int, entries: int, min_hash: int) -> Column:
        sampling_factor = max(
            1,
            math.ceil(
                entries / max(max_entries / 2, max_entries - (total_entries - entries))
            ),
        )
        return (F.col("label") == label) & (
            (sample_hash % sampling_factor == 0) | (sample_hash == min_hash)
        )

    clean_filter, toxic_filter = (is_sampled(*stats) for stats in class_stats)
    return features_df.filter(clean_filter | toxic_filter)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the per-class document frequency of each hashed n-gram within one partition."""
    counts = np.zeros((1 << FEATURE_BITS, 2), np.int32)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for span in slice_texts(batch["text"], _SLICE_BYTES):
            rows, features = _extract_ngram_features(batch["text"][span])
            np.add.at(counts.ravel(), 2 * features + labels[span][rows], np.int32(1))
    seen = np.flatnonzero(counts.view(np.int64))
    yield pa.record_batch(
        {"feature": seen, "clean": counts[seen, 0], "toxic": counts[seen, 1]}
    )


def _extract_ngram_features(
    texts: pa.Array, mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature id) pairs, optionally filtered by a boolean feature `mask`.

    N-grams are lowercased and never cross word boundaries, but may include the space on either side of a word. Each
    hashes to an even feature id; the next odd id indicates that it occurs more than once.
    """
    code_points, offsets = normalize_code_points(
        [f" {text} " for text in texts.to_pylist()]
    )
    rows, pairs = offsets_to_segment_ids(offsets), []
    # Extend each n-gram one character at a time until it ends in a space. `ends` indexes its last character.
    ends = np.flatnonzero(code_points)
    hashes = (code_points[ends - 1] + 1) * _MULTIPLIER
    for size in range(2, NGRAM_SIZES.stop):
        last_chars = code_points.take(ends)
        hashes = ((hashes ^ (hashes >> 15)) + last_chars) * _MULTIPLIER
        if size in NGRAM_SIZES:
            ngram_ids = hashes >> (33 - FEATURE_BITS)
            selected = (
                slice(None)
                if mask is None
                else np.flatnonzero(mask.view(np.uint16).take(ngram_ids) > 0)
            )
            pairs.append(
                rows[ends[selected]] << FEATURE_BITS | ngram_ids[selected] << 1
            )
        extendable = np.flatnonzero(last_chars > 0)
        ends = ends.take(extendable) + 1
        hashes = hashes.take(extendable)
    pairs = np.sort(np.concatenate(pairs))
    pairs[1:] += pairs[1:] == pairs[:-1]
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    rows = pairs >> FEATURE_BITS
    features = pairs & ((1 << FEATURE_BITS) - 1)
    return (
        (rows, features)
        if mask is None
        else (rows[mask[features]], features[mask[features]])
    )
