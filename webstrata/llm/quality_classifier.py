"""Score the quality of documents with a factorisation machine.

A document's features are its hashed words, structural statistics and hashed metadata. Each feature has a linear weight
and a latent vector, and pairwise interactions are dot products of the latent vectors. The interaction term equals half
the difference between the squared sum of the vectors and the sum of their squares, so scoring takes linear time.

The model is fitted by iterative parameter mixing: AdaGrad runs on shards of the sample in parallel, and the
resulting parameters are averaged after every epoch.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.llm.batches import (
    Words,
    byte_mask,
    to_list_array,
    parent_indices,
    raw_bytes,
    sliced_udf,
    split_words,
    to_struct_array,
    flatten_list_column,
)
from webstrata.llm.documents import WHITE_SPACE, with_derived_columns
from webstrata.sources.workspace import temporary_tables

N_HASHED_FEATURES = 1 << 16

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
}
_STATISTICS = [
    *_BYTE_CLASSES,
    "log_words",
    "log_line_length",
    "word_length",
    "short_words",
    "letterless_words",
    "word_variety",
    "word_concentration",
    "stutters",
    "repeated_pairs",
]
_METADATA_VALUE = 0.25
_SHARD_FEATURES = 500_000
_STEPS, _BATCH_ROWS = 100, 48
_VECTOR_RATE, _L1_PENALTY = 0.1, 2e-4


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per document."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """``parameters`` has one column per feature: its weight, then its latent vector. Statistics are standardised."""

    parameters: np.ndarray
    means: np.ndarray
    deviations: np.ndarray
    stem_bytes: int | None

    def features(self, raw_features: pa.StructArray) -> Features:
        """Build the feature matrix. Its columns are the hashed features, the statistics and a bias term."""
        n_rows, (columns, rows) = len(raw_features), flatten_list_column(
            raw_features.field("columns")
        )
        statistics = flatten_list_column(raw_features.field("statistics"))[0].reshape(
            n_rows, len(_STATISTICS)
        )
        dense = np.column_stack(
            [
                np.clip((statistics - self.means) / self.deviations, -4, 4) / 2,
                np.ones(n_rows),
            ]
        )
        dense_rows, dense_columns = np.indices(dense.shape).reshape(2, -1)
        values = np.append(flatten_list_column(raw_features.field("values"))[0], dense)
        return Features(
            n_rows,
            np.append(rows, dense_rows),
            np.append(columns, N_HASHED_FEATURES + dense_columns),
            values,
        )


def logits(parameters: np.ndarray, features: Features) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit and the weighted sum of its features' latent vectors."""
    n_rows, rows, columns, values = features
    linear, *factor_sums = (
        np.bincount(rows, param_row[columns] * values, n_rows)
        for param_row in parameters
    )
    squares = np.bincount(
        rows, np.square(parameters[1:]).sum(axis=0)[columns] * values**2, n_rows
    )
    return linear + (np.square(factor_sums).sum(axis=0) - squares) / 2, np.array(
        factor_sums
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_docs: int = 20_000,
    rank: int = 8,
    epochs: int = 3,
    rate: float = 1.0,
    stem_bytes: int | None = None,
) -> QualityModel:
    """Fit a model on ``labels``, which has a ``doc_id`` and a ``label`` of 1 for good and 0 for bad documents.

    Samples at most ``max_docs`` untruncated texts by id hash, with one text per id. ``metadata`` lists categorical
    columns of ``docs``. Rows with a null id or label are ignored, and multiple labels for the same id are averaged.
    If there are no training examples, the model scores every document 0.5.

    Labels that depend on a few words of a text, such as insults, need a higher learning ``rate`` for the weights. They
    also benefit from ``stem_bytes``, which maps words that share a prefix of that many bytes to the same feature.
    """
    if rate <= 0 or (stem_bytes is not None and stem_bytes < 1):
        raise ValueError("rate and stem_bytes must be positive")
    mean_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels = (
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_docs)
    )
    inputs = docs.select(
        "doc_id", F.struct(*_input_columns(metadata)).alias("inputs")
    ).join(F.broadcast(sampled_labels), "doc_id")
    sample = inputs.groupBy("doc_id", "label").agg(F.min("inputs").alias("inputs"))
    feature_schema = (
        "columns array<int>, values array<double>, statistics array<double>"
    )
    extract = partial(_extract_features, stem_bytes=stem_bytes)
    raw_features = sliced_udf(
        extract, feature_schema, F.col("inputs.text"), F.col("inputs.metadata")
    )

    parameters = np.zeros(
        (1 + rank, N_HASHED_FEATURES + len(_STATISTICS) + 1), np.float32
    )
    with temporary_tables(docs.sparkSession) as materialize:
        examples = materialize(
            sample.select("doc_id", "label", raw_features.alias("described"))
        )
        stat_columns = [
            F.col("described.statistics")[i] for i in range(len(_STATISTICS))
        ]
        moments = (
            F.array(*(F.round(moment(statistic), 9) for statistic in stat_columns))
            for moment in (F.avg, F.stddev_pop)
        )
        n_features, means, deviations = examples.agg(
            F.sum(F.size("described.columns") + len(stat_columns)), *moments
        ).first()
        if not n_features:
            return QualityModel(
                parameters,
                np.zeros(len(stat_columns)),
                np.ones(len(stat_columns)),
                stem_bytes,
            )

        parameters[1:] = np.random.default_rng(0).normal(0, 0.02, parameters[1:].shape)
        model = QualityModel(
            parameters, np.array(means), np.array(deviations) + 1e-3, stem_bytes
        )
        n_shards = math.ceil(n_features / _SHARD_FEATURES)
        shards = examples.repartitionById(
            n_shards, F.pmod(F.hash("doc_id"), F.lit(n_shards))
        )
        for epoch in range(epochs):
            model = _train_epoch(shards, model, epoch, rate)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, metadata: Sequence[Column | str] = ()
) -> DataFrame:
    """Add ``score``, the probability that a document is good, and ``predicted``, 1 if the score is >= 0.5, else 0.

    ``metadata`` must match what the model was fitted with. Every row is scored on its full text, regardless of id,
    so duplicate rows get the same score. Null text is treated as empty. Other columns are preserved unless they share
    a name with an output column.
    """

    def score_batch(texts: pa.Array, hashed_metadata: pa.Array) -> pa.Array:
        features = model.features(
            _extract_features(texts, hashed_metadata, model.stem_bytes)
        )
        return pa.array(_sigmoid(logits(model.parameters, features)[0]))

    scores = sliced_udf(score_batch, "double", *_input_columns(metadata))
    return with_derived_columns(
        docs,
        scores,
        lambda score: {"score": score, "predicted": (score >= 0.5).cast("int")},
    )


def _input_columns(metadata: Sequence[Column | str]) -> list[Column]:
    hashes = (
        F.pmod(F.xxhash64(F.lit(index), field), F.lit(N_HASHED_FEATURES))
        for index, field in enumerate(metadata)
    )
    return [
        F.col("text").cast("binary").alias("text"),
        F.array(*hashes).cast("array<int>").alias("metadata"),
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _word_feature_indices(words: Words) -> np.ndarray:
    return (words.hashes() % N_HASHED_FEATURES).astype(np.int32)


def _count_stems(
    words: Words, stem_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and count of each distinct stem in each text."""
    columns = _word_feature_indices(
        words._replace(distinct=pc.binary_slice(words.distinct, 0, stem_bytes))
    )
    cells, counts = np.unique(
        parent_indices(words.offsets) * N_HASHED_FEATURES + columns[words.codes],
        return_counts=True,
    )
    return (
        cells // N_HASHED_FEATURES,
        (cells % N_HASHED_FEATURES).astype(np.int32),
        counts,
    )


def _extract_features(
    texts: pa.Array, hashed_metadata: pa.Array, stem_bytes: int | None
) -> pa.StructArray:
    """Extract hashed features and statistics per text. A word's value is the square root of its relative frequency."""
    words, (data, byte_offsets) = split_words(texts, WHITE_SPACE.encode()), raw_bytes(
        texts
    )
    word_rows = parent_indices(words.offsets)
    n_distinct = max(len(words.distinct), 1)
    n_words = np.maximum(np.diff(words.offsets), 1)
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    cells, word_cells, counts = np.unique(
        word_rows * n_distinct + words.codes, return_inverse=True, return_counts=True
    )
    rows, codes = np.divmod(cells, n_distinct)
    bigrams = np.sort(word_cells[:-1] * len(cells) + word_cells[1:])
    is_letterless = ~pc.match_substring_regex(
        words.distinct, r"[a-z\x80-\xff]"
    ).to_numpy(zero_copy_only=False)

    def mean_per_word(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)) / n_words

    def count_bytes(chars: str) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(byte_mask(data, chars.encode())), byte_offsets
            )
        )

    statistics = {
        name: count_bytes(chars) / n_bytes for name, chars in _BYTE_CLASSES.items()
    } | {
        "log_words": np.log(n_words),
        "log_line_length": np.log(n_bytes / (count_bytes("\n") + 1)),
        "word_length": mean_per_word(word_rows, np.log(words.lengths)),
        "short_words": mean_per_word(word_rows[words.lengths <= 3]),
        "letterless_words": mean_per_word(rows, counts * is_letterless[codes]),
        "word_variety": mean_per_word(rows),
        "word_concentration": mean_per_word(rows, counts * (counts - 1.0)) / n_words,
        "stutters": mean_per_word(word_rows[1:][word_cells[1:] == word_cells[:-1]]),
        "repeated_pairs": mean_per_word(
            rows[bigrams[1:][bigrams[1:] == bigrams[:-1]] // len(cells)]
        ),
    }
    if stem_bytes:
        rows, columns, counts = _count_stems(words, stem_bytes)
    else:
        columns = _word_feature_indices(words)[codes]
    metadata_columns, metadata_rows = flatten_list_column(hashed_metadata)
    columns = np.append(columns, metadata_columns)
    values = np.append(
        np.sqrt(counts / n_words[rows]), np.full(len(metadata_rows), _METADATA_VALUE)
    )
    rows = np.append(rows, metadata_rows)
    order = np.argsort(rows, kind="stable")
    row_bounds = np.arange(len(texts) + 1)
    offsets = np.searchsorted(rows[order], row_bounds)
    stat_matrix = np.column_stack([statistics[name] for name in _STATISTICS])
    return to_struct_array(
        columns=to_list_array(offsets, columns[order]),
        values=to_list_array(offsets, values[order]),
        statistics=to_list_array(len(_STATISTICS) * row_bounds, stat_matrix.ravel()),
    )


def _train_epoch(
    shards: DataFrame, model: QualityModel, epoch: int, rate: float
) -> QualityModel:
    """Train a copy of the model on each partition, then average the resulting parameters in Spark."""
    learning_rates = (
        1
        / (1 + epoch)
        * np.array([[rate], *[[_VECTOR_RATE]] * (len(model.parameters) - 1)])
    )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (shard_batches := list(batches)):
            return
        shard = pa.Table.from_batches(shard_batches).sort_by("doc_id")
        raw_features = shard["described"].combine_chunks()
        labels = shard["label"].to_numpy()
        parameters = model.parameters.copy()
        grad_sq_sum = np.full_like(model.parameters, 1e-7)
        for batch in np.random.default_rng(epoch).integers(
            len(labels), size=(_STEPS, _BATCH_ROWS)
        ):
            _adagrad_step(
                parameters,
                grad_sq_sum,
                model.features(raw_features.take(batch)),
                labels[batch],
                learning_rates,
            )
        row_bounds = np.arange(len(parameters) + 1)
        yield pa.record_batch(
            {
                "line": row_bounds[:-1],
                "values": to_list_array(
                    row_bounds * parameters.shape[1], parameters.ravel()
                ),
            }
        )

    def average_parameters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(model.parameters.shape[1])
        n_shards = 0
        for batch in batches:
            total += (
                flatten_list_column(batch["values"])[0]
                .reshape(len(batch), -1)
                .sum(axis=0, dtype=float)
            )
            n_shards += len(batch)
        yield pa.record_batch(
            {
                "line": batch["line"][:1],
                "values": [(total / n_shards).astype(np.float32)],
            }
        )

    schema = "line long, values array<float>"
    means = (
        shards.mapInArrow(train_shard, schema)
        .groupBy("line")
        .applyInArrow(average_parameters, schema)
    )
    values, _ = flatten_list_column(means.toArrow().sort_by("line")["values"])
    return replace(model, parameters=values.reshape(model.parameters.shape))


def _adagrad_step(
    parameters: np.ndarray,
    grad_sq_sum: np.ndarray,
    features: Features,
    labels: np.ndarray,
    learning_rates: np.ndarray,
) -> None:
    """Apply one AdaGrad step on the logistic loss to active features. ``grad_sq_sum`` accumulates squared gradients.

    Each parameter has its own step size, so rare words are learned as fast as the dense statistics.
    """
    active_columns, columns = np.unique(features.columns, return_inverse=True)
    active_params = parameters[:, active_columns]
    rows = features.rows
    values = features.values
    outputs, factor_sums = logits(active_params, features._replace(columns=columns))
    weight_grads = ((_sigmoid(outputs) - labels) / len(labels))[rows] * values
    grad_terms = [
        weight_grads,
        *(
            weight_grads * (total[rows] - factor[columns] * values)
            for total, factor in zip(factor_sums, active_params[1:])
        ),
    ]
    gradient = np.array([np.bincount(columns, term) for term in grad_terms])
    grad_sq_sum[:, active_columns] += gradient**2
    step_sizes = learning_rates / np.sqrt(grad_sq_sum[:, active_columns])
    updated = active_params - step_sizes * gradient
    parameters[:, active_columns] = np.sign(updated) * np.maximum(
        np.abs(updated) - step_sizes * _L1_PENALTY, 0
    )
