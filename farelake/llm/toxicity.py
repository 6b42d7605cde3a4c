"""Toxic documents by a chain of linear classifiers.

Categories are predicted one after the other. Each model sees the words of the text and
the probabilities of all earlier categories. While the chain is fitted, those probabilities
come from models that did not see the document (out-of-fold), so that later models
learn how far they can be trusted.

The last category is the labelled one, ``toxic``. The earlier ones are kinds of toxicity
without labels of their own: a labelled toxic document counts for a kind if it has one of the
kind's seed words. A kind without examples has probability 0.

The chain learns from at most ``SAMPLE`` labelled documents; every document is scored from its
whole text, in one pass without a shuffle.

Defined results: null and empty texts are not toxic; without labelled toxic documents nothing is
toxic; repeated rows are reported each; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.samples import labelled_sample, segment_sums
from farelake.llm.tokens import text_slices, prefix_hash, span_hash, word_spans, word_hashes
from farelake.sources.tables import table_path

BUCKET_BITS = 18
SAMPLE = 12000
FOLDS = 3
THRESHOLD = 0.5
# Seed words by kind of toxicity, in chain order.
KIND_WORDS = {
    "insult": ("idiot", "stupid", "moron", "fool", "loser", "clown", "dumb"),
    "contempt": ("worthless", "pathetic", "disgusting", "trash", "scum", "garbage", "vermin"),
    "threat": ("kill", "die", "hurt", "shoot", "burn"),
}
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_buckets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct hashed words of each text, without the punctuation around them."""
    for first, data, offsets in text_slices(column):
        starts, ends, of_text = word_spans(data, offsets)
        letters = np.flatnonzero(_LETTER[data])
        if len(letters) and len(starts):
            left = np.searchsorted(letters, starts)
            right = np.searchsorted(letters, ends) - 1
            real = right >= left
            starts = np.where(real, letters[np.minimum(left, len(letters) - 1)], starts)
            ends = np.where(real, letters[np.maximum(right, 0)] + 1, ends)
        hashed = span_hash(prefix_hash(data, fold=True), starts, ends) >> np.uint64(64 - BUCKET_BITS)
        own = np.repeat(np.arange(len(offsets) - 1), np.diff(of_text))
        pairs = np.unique(own << BUCKET_BITS | hashed.astype(np.int64))
        yield first, pairs & ((1 << BUCKET_BITS) - 1), np.searchsorted(pairs, np.arange(len(offsets)) << BUCKET_BITS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class LinearModel:
    """Logistic regression on the words that tell the classes apart, and on earlier probabilities.

    Words start with their log-odds between the classes as scale, which lets a few steps
    find the weights although most words say nothing.
    """

    def __init__(self, words: np.ndarray, rows: np.ndarray, earlier: np.ndarray, labels: np.ndarray) -> None:
        own = np.repeat(np.arange(len(labels)), np.diff(rows))
        size = 1 << BUCKET_BITS
        positive = np.bincount(words, weights=labels[own], minlength=size)
        negative = np.bincount(words, minlength=size) - positive
        n_positive, n_negative = labels.sum(), len(labels) - labels.sum()
        self.words = np.zeros(size, np.float32)
        self.earlier = np.zeros(earlier.shape[1], np.float32)
        self.bias = -20.0
        if n_positive == 0:
            return
        scale = np.log((positive + 0.5) / (n_positive + 1)) - np.log((negative + 0.5) / (n_negative + 1))
        # Only words whose share of positive texts can't be chance: five standard deviations off.
        share, seen = n_positive / len(labels), positive + negative
        chance = np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
        scale[np.abs(positive - seen * share) < 5 * chance] = 0
        used = scale[words] != 0
        words, own = words[used], own[used]
        bounds = np.searchsorted(own, np.arange(len(labels) + 1))
        weights, moment = np.full(size, 0.3), np.zeros(size)
        side, side_moment = np.zeros(earlier.shape[1]), np.zeros(earlier.shape[1])
        bias, bias_moment = float(np.log((n_positive + 1) / (n_negative + 1))), 0.0
        balance = np.where(labels > 0, 0.5 / n_positive, 0.5 / max(1, n_negative))
        for _ in range(150):
            error = (_sigmoid(segment_sums((scale * weights)[words], bounds) + earlier @ side + bias) - labels) * balance
            moment = 0.9 * moment + scale * np.bincount(words, weights=error[own], minlength=size) + 1e-4 * weights
            side_moment = 0.9 * side_moment + earlier.T @ error + 1e-4 * side
            bias_moment = 0.9 * bias_moment + error.sum()
            weights, side, bias = weights - 0.3 * moment, side - 0.5 * side_moment, bias - 0.5 * bias_moment
        self.words, self.earlier, self.bias = (scale * weights).astype(np.float32), side.astype(np.float32), bias

    def probabilities(self, words: np.ndarray, rows: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(segment_sums(self.words[words], rows) + earlier @ self.earlier + self.bias)


def _selected(words: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    own = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    return words[chosen[own]], np.concatenate([[0], np.cumsum(np.diff(rows)[chosen])])


class ClassifierChain:
    """One linear model per category, each fed with the probabilities of those before it."""

    def __init__(self, words: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> None:
        self.models = []
        earlier = np.zeros((len(rows) - 1, 0))
        fold = np.arange(len(rows) - 1) % FOLDS
        for category in range(labels.shape[1]):
            own = labels[:, category]
            self.models.append(LinearModel(words, rows, earlier, own))
            unseen = np.zeros(len(own))
            if category < labels.shape[1] - 1:
                for f in range(FOLDS):
                    model = LinearModel(*_selected(words, rows, fold != f), earlier[fold != f], own[fold != f])
                    unseen[fold == f] = model.probabilities(*_selected(words, rows, fold == f), earlier[fold == f])
            earlier = np.column_stack([earlier, unseen])

    def probabilities(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        earlier = np.zeros((len(rows) - 1, 0))
        for model in self.models:
            earlier = np.column_stack([earlier, model.probabilities(words, rows, earlier)])
        return earlier


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words, rows in word_buckets(batch.column(1)):
            count = len(rows) - 1
            packed = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(words, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, count), batch.column(2).slice(first, count), packed], names=["doc_id", "label", "words"]
            )


def fit_chain(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> ClassifierChain | None:
    """Fit the chain on at most ``sample`` labelled documents; None without any."""
    rows = labelled_sample(docs, labels, label, sample).mapInArrow(_described, "doc_id long, label int, words array<int>").toArrow().sort_by("doc_id")
    if rows.num_rows == 0:
        return None
    lists = rows["words"].combine_chunks()
    words = lists.flatten().to_numpy().astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    toxic = (rows["label"].to_numpy() > 0).astype(float)
    own = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    columns = []
    for seeds in KIND_WORDS.values():
        wanted = [int(h[0] >> np.uint64(64 - BUCKET_BITS)) for h in (next(word_hashes(pa.array([w])))[1] for w in seeds)]
        columns.append(toxic * (np.bincount(own, weights=np.isin(words, wanted), minlength=len(toxic)) > 0))
    return ClassifierChain(words, bounds, np.column_stack([*columns, toxic]))


def toxic_documents(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> DataFrame:
    """The toxic documents with the probability of every category."""
    chain = fit_chain(docs, labels, label, sample)
    names = [*KIND_WORDS, "toxic"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, rows in word_buckets(batch.column(1)):
                found = chain.probabilities(words, rows) if chain else np.zeros((len(rows) - 1, len(names)))
                toxic = np.flatnonzero((found[:, -1] >= THRESHOLD) & (np.diff(rows) > 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + toxic)), *[pa.array(found[toxic, i]) for i in range(len(names))]],
                    names=["doc_id", *names],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, ", ".join(["doc_id long", *[f"{n} double" for n in names]]))


def toxic_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All toxic documents, learned from ``labels.toxic``."""
    return toxic_documents(
        spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "labels"))
    )
