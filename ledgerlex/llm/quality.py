"""Quality classifier using pooled word vectors, a two-layer network and temperature scaling.

Word vectors are trained on all documents. Only the small network on top of them is trained on a
bounded sample of the labelled documents. A document's score depends only on its text.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlex.llm.columnar import map_slices
from ledgerlex.llm.documents import repartition_documents
from ledgerlex.llm.word_vectors import DIMENSIONS, POOLED_SIZE, Pooler, fit_word_vectors
from ledgerlex.sources.literals import create_small_df

MAX_TRAINING_ROWS = 40_000
KEEP_THRESHOLD = 0.3

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 2000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.001
_CALIBRATION_STRIDE = 5
_MODEL_SCHEMA = "name string, shape array<bigint>, numbers binary"


@dataclass(frozen=True)
class Network:
    """Binary classifier with standardized inputs, one ReLU layer and temperature-scaled logits."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: np.ndarray

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardized inputs, hidden activations and uncalibrated logits."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1, rounded to be independent of batching."""
        return _sigmoid(self.forward(features)[2] / self.temperature).round(9)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier with a fixed size of about 8 MiB."""

    word_vectors: np.ndarray
    network: Network

    def score(self, docs: DataFrame, threshold: float = KEEP_THRESHOLD) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

        Each row is scored on its full text, without a shuffle. Null, empty and blank texts all
        get the same score. Existing ``score`` and ``predicted`` columns are overwritten.
        """
        scored_df = docs.withColumn("score", self._probability(docs.sparkSession))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, leaving the schema unchanged."""
        return docs.filter(self._probability(docs.sparkSession) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as Parquet, with one row per array."""
        arrays = {"word_vectors": self.word_vectors, **vars(self.network)}
        rows = [
            (name, list(a.shape), a.astype("<f8").tobytes())
            for name, a in arrays.items()
        ]
        create_small_df(spark, rows, _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        rows = spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
        arrays = {
            name: np.frombuffer(data, "<f8").reshape(shape)
            for name, shape, data in rows
        }
        return cls(arrays.pop("word_vectors").astype(np.float32), Network(**arrays))

    def _probability(self, spark: SparkSession) -> Column:
        broadcast_vectors = spark.sparkContext.broadcast(self.word_vectors)
        network = self.network

        def make_predict_fn() -> Callable[[pa.Array], pa.Array]:
            pooler = Pooler(broadcast_vectors.value)
            return lambda texts: pa.array(network.probabilities(pooler(texts)))

        return map_slices(F.col("text"), make_predict_fn, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 42,
) -> QualityModel:
    """Fit word vectors on all ``docs`` and a classifier on those labelled 0 or 1.

    At most ``max_training_rows`` labelled documents, sampled by a seeded hash of their id, are
    collected to the driver. A fifth of them are held out for temperature scaling (Guo et al. 2017).

    Null ids, other label values and labels with no matching document are ignored. Duplicate ids
    count as one example with the mean of their labels. Unless both classes are present, every text
    scores the smoothed positive rate, which is 0.5 if there are no examples at all.
    """
    word_vectors = fit_word_vectors(docs)
    targets_df = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("target"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_training_rows)
    )
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    def make_pooling_fn() -> Callable[[pa.Array], pa.Array]:
        pooler = Pooler(broadcast_vectors.value)
        return lambda texts: pa.array(list(pooler(texts)), pa.list_(pa.float32()))

    sampled_df = repartition_documents(docs.select("doc_id", "text")).join(
        F.broadcast(targets_df), "doc_id"
    )
    examples = (
        sampled_df.withColumn(
            "pooled", map_slices(F.col("text"), make_pooling_fn, "array<float>")
        )
        .groupBy("draw", "target")
        .agg(F.min("pooled").alias("pooled"))
        .toArrow()
        .sort_by("draw")
    )
    features = (
        examples["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, POOLED_SIZE)
    )
    return QualityModel(
        word_vectors, _fit_network(features, examples["target"].to_numpy(), seed)
    )


def _fit_network(features: np.ndarray, targets: np.ndarray, seed: int) -> Network:
    rng = np.random.default_rng(seed)
    network = Network(
        centre=np.zeros(POOLED_SIZE),
        scale=np.ones(POOLED_SIZE),
        hidden_weights=rng.normal(0, POOLED_SIZE**-0.5, (POOLED_SIZE, _HIDDEN_UNITS)),
        hidden_bias=np.zeros(_HIDDEN_UNITS),
        output_weights=np.zeros(_HIDDEN_UNITS),
        output_bias=np.log([(targets.sum() + 1) / ((1 - targets).sum() + 1)]),
        temperature=np.ones(1),
    )
    if len(np.unique(targets)) < 2:
        return network
    scale = features.std(axis=0, dtype=float) + 1e-3
    # Scale each pooled vector to the weight of one scalar feature so that it does not dominate.
    scale[: 2 * DIMENSIONS] *= DIMENSIONS**0.5
    network = replace(network, centre=features.mean(axis=0, dtype=float), scale=scale)

    # Hold out every fifth example per class, so even a rare class appears in the training set.
    is_held_out = np.zeros(len(targets), bool)
    for class_mask in (targets >= 0.5, targets < 0.5):
        is_held_out[
            np.flatnonzero(class_mask)[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
        ] = True
    _train(network, features[~is_held_out], targets[~is_held_out], rng)
    temperature = fit_temperature(
        network.forward(features[is_held_out])[2], targets[is_held_out]
    )
    return replace(network, temperature=np.array([temperature]))


def _train(
    network: Network,
    features: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train the network in place, minimizing log loss with RMSProp on random mini-batches."""
    weights = (
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    )
    mean_squares = [np.zeros_like(weight) for weight in weights]
    for step in range(_TRAINING_STEPS):
        batch = rng.integers(len(targets), size=_BATCH_ROWS)
        inputs, hidden, logits = network.forward(features[batch])
        errors = (_sigmoid(logits) - targets[batch]) / _BATCH_ROWS
        hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_errors,
            hidden_errors.sum(0),
            errors @ hidden,
            errors.sum(),
        )
        learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        for weight, gradient, mean_square in zip(weights, gradients, mean_squares):
            gradient = gradient + _WEIGHT_DECAY * weight
            mean_square += 0.1 * (gradient**2 - mean_square)
            weight -= learning_rate * gradient / (np.sqrt(mean_square) + 1e-6)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if the input is empty.

    Targets are Laplace-smoothed; otherwise a perfectly classified sample would drive it to zero.
    """
    if not len(targets):
        return 1.0
    smoothed = (targets * len(targets) + 1) / (len(targets) + 2)

    def loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - smoothed * logits / temperature
        )

    return float(min(np.geomspace(0.05, 20, 241), key=loss))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
