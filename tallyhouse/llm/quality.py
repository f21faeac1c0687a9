"""Document quality classifier that learns passage attention from document-level labels.

Spark extracts passage features from a bounded sample of labelled documents to train a small
attention network, then applies the model to every passage of every document in a single scan.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, struct, xxhash64

from tallyhouse.llm.attention import Bags, GatedAttention, train
from tallyhouse.llm.batches import (
    iter_chunks,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from tallyhouse.llm.passages import (
    NUM_FEATURES,
    NUM_SURFACE_FEATURES,
    extract_features,
    split_passages,
)
from tallyhouse.llm.rows import column, clean_text

THRESHOLD = 0.3

# Floor the scale so that low-variance features cannot dominate after standardisation.
_MIN_SCALE = 0.05


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained attention network and its feature standardisation parameters."""

    network: GatedAttention
    centre: np.ndarray
    spread: np.ndarray

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``score`` and per-passage ``attention`` weights."""
        passages, offsets = split_passages(texts)
        standardised = (
            (extract_features(chunk) - self.centre) / self.spread
            for chunk in iter_chunks(passages)
        )
        encoded = np.concatenate(
            [self.network.encode(features) for features in standardised]
        )
        weights = self.network.attend(encoded, offsets)
        scores = pa.array(self.network.score(encoded, weights, offsets))
        attention = pa.ListArray.from_arrays(offsets, weights)
        return pa.StructArray.from_arrays([scores, attention], ["score", "attention"])


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the deterministic 20% holdout set used for evaluation."""
    return crc32(doc_id.cast("string")) % 5 == 0


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_documents: int = 5000,
    sample_passages: int = 32,
) -> QualityModel:
    """Train a binary classifier to predict ``labels`` from document text alone.

    Samples the ``sample_documents`` labelled ids with the smallest hashes and up to
    ``sample_passages`` evenly spaced passages from each (at most 93 MB by default). Labels other
    than 0 or 1 and labels with no matching document are ignored. Multiple labels for an id are
    averaged, and duplicate ids use the text that sorts first. With no labels, every score is 0.5.
    """
    texts = docs.select(
        column(id_column).alias("id"), clean_text(text_column).alias("text")
    )
    numeric_labels = labels.select(
        column(id_column), column(label_column).cast("double")
    )
    sampled_labels = (
        numeric_labels.toDF("id", "label")
        .filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts, "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(sample_documents)
    )
    sample = texts.join(broadcast(sampled_labels), "id").groupBy("id", "label")
    feature_fn = partial(_sample_passage_features, most=sample_passages)
    features = map_texts(col("text"), feature_fn, "array<float>").alias("features")
    examples = sample.agg(F.min("text").alias("text")).select("id", "label", features)
    return _fit(examples.toArrow().sort_by("id"))


def _sample_passage_features(texts: pa.Array, most: int) -> pa.Array:
    passages, offsets = split_passages(texts)
    counts = np.diff(offsets)
    sample_sizes = np.minimum(counts, most)
    text_idx = np.repeat(np.arange(len(texts)), sample_sizes)
    sample_idx = (
        offsets[text_idx]
        + concat_ranges(np.zeros_like(sample_sizes), sample_sizes)
        * counts[text_idx]
        // sample_sizes[text_idx]
    )
    features = extract_features(passages.take(sample_idx))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(sample_sizes) * NUM_FEATURES, features.ravel()
    )


def _fit(examples: pa.Table) -> QualityModel:
    feature_lists = examples["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy().reshape(-1, NUM_FEATURES)
    mean = np.zeros(NUM_FEATURES, np.float32)
    scale = np.ones(NUM_FEATURES, np.float32)
    if len(features):
        mean = features.mean(axis=0)
        # Leave the small bag-of-words values unscaled so they only matter given strong evidence.
        scale[:NUM_SURFACE_FEATURES] = np.maximum(
            features[:, :NUM_SURFACE_FEATURES].std(axis=0), _MIN_SCALE
        )
    offsets = lengths_to_offsets(
        feature_lists.value_lengths().to_numpy() // NUM_FEATURES
    )
    network = train(
        Bags((features - mean) / scale, offsets), examples["label"].to_numpy()
    )
    return QualityModel(network, mean, scale)


def with_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a document-level ``score`` in [0, 1] and per-passage ``attention`` weights.

    Every row is scored, and identical texts get the same score. Null or empty text is treated as
    one empty passage.
    """
    return_type = "score double, attention array<double>"
    prediction = map_texts(clean_text(text_column), model.assess, return_type)
    return docs.withColumns(
        {"score": prediction["score"], "attention": prediction["attention"]}
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    rows = docs.select(column(text_column), struct("*")).toDF("text", "row")
    return with_quality(rows, model).filter(col("score") >= threshold).select("row.*")
