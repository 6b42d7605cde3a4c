"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE_WORDS`` words and only the document has
a label. Every passage is described by how its words are written (their shapes: upper
and lower case, digits, punctuation), by common word forms and by how much it repeats
itself. A small network encodes each passage as h, learns gated attention weights

    a = softmax(w' (tanh(V h) * sigmoid(U h)))

over the passages of a document and scores the weighted sum of the encodings. The network
learns from at most ``SAMPLE`` labelled documents; every document is scored from its whole
text, in one pass without a shuffle.

Defined results: null and empty texts are a single empty passage and get a score, too;
without any labelled document every score is 0.5 and no document is dropped; a null id is never held out; repeated rows
are scored alike; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.samples import held_out, labelled_sample, segment_sums
from farelake.llm.tokens import prefix_hash, span_hash, text_slices, word_spans
from farelake.sources.tables import table_path

PASSAGE_WORDS = 64
SHAPES = 64
FORMS = 64
STATISTICS = 6
FEATURES = SHAPES + FORMS + STATISTICS
HIDDEN = 24
SAMPLE = 4000
THRESHOLD = 0.7

# Bytes by class: letters keep only their case, digits and white space are one class
# each, every punctuation mark is its own. Bytes beyond ASCII count as lower case.
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[48:58] = ord("0")
_CLASS[65:91] = ord("A")
_CLASS[97:123] = ord("a")
_CLASS[128:] = ord("a")


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage and the first passage of each text (with a closing entry)."""
    starts, ends, of_text = word_spans(data, offsets)
    counts = np.diff(of_text)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first_passage = np.concatenate([[0], np.cumsum(passages)])
    total = int(first_passage[-1])
    features = np.zeros((total, FEATURES), np.float32)
    if len(starts) == 0:
        return features, first_passage
    text_of_word = np.repeat(np.arange(len(counts)), counts)
    passage = first_passage[text_of_word] + (np.arange(len(starts)) - of_text[text_of_word]) // PASSAGE_WORDS
    size = np.maximum(1, np.bincount(passage, minlength=total)).astype(np.float32)

    classes = _CLASS[data]
    turns = np.ones(len(data), bool)
    turns[1:] = classes[1:] != classes[:-1]
    turns[starts] = True
    place = np.concatenate([[0], np.cumsum(turns)])
    shape = span_hash(prefix_hash(classes[turns]), place[starts], place[ends])
    word = span_hash(prefix_hash(data, fold=True), starts, ends)
    for values, width, at in ((shape, SHAPES, 0), (word, FORMS, SHAPES)):
        cells = passage * width + (values % np.uint64(width)).astype(np.int64)
        table = np.bincount(cells, minlength=total * width).reshape(total, width)
        features[:, at : at + width] = np.sqrt(table / size[:, None])

    follows = np.zeros(len(word), np.float32)
    follows[1:] = (word[1:] == word[:-1]) & (passage[1:] == passage[:-1])
    order = np.argsort(word ^ (passage.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    fresh = np.ones(len(word), np.float32)
    fresh[order[1:]] = (word[order[1:]] != word[order[:-1]]) | (passage[order[1:]] != passage[order[:-1]])
    length = (ends - starts).astype(np.float32)
    for i, values in enumerate((follows, fresh, np.log1p(length), length > 20, length < 3)):
        features[:, SHAPES + FORMS + i] = np.bincount(passage, weights=values, minlength=total) / size
    features[:, -1] = np.log1p(np.bincount(passage, minlength=total)) / 4
    return features, first_passage


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class AttentionNetwork:
    """Passage encoder, gated attention and document score, fitted with Adam."""

    def __init__(self, seed: int = 3) -> None:
        random = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.fitted = False
        self.mean, self.scale = np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)
        self.parameters = {
            "encode": weights(FEATURES, HIDDEN), "encode_bias": np.zeros(HIDDEN, np.float32),
            "V": weights(HIDDEN, HIDDEN), "U": weights(HIDDEN, HIDDEN), "w": weights(HIDDEN),
            "score": np.zeros(HIDDEN, np.float32), "bias": np.zeros(1, np.float32),
        }

    def _forward(self, features: np.ndarray, bags: np.ndarray) -> dict[str, np.ndarray]:
        p = self.parameters
        x = (features - self.mean) / self.scale
        h = np.maximum(0, x @ p["encode"] + p["encode_bias"])
        gate, value = _sigmoid(h @ p["U"]), np.tanh(h @ p["V"])
        logits = (gate * value) @ p["w"]
        bag_of = np.repeat(np.arange(len(bags) - 1), np.diff(bags))
        raised = np.exp(logits - np.maximum.reduceat(logits, bags[:-1])[bag_of])
        attention = raised / segment_sums(raised, bags)[bag_of]
        pooled = segment_sums(attention[:, None] * h, bags)
        return {"x": x, "h": h, "gate": gate, "value": value, "bag_of": bag_of, "attention": attention,
                "pooled": pooled, "p": _sigmoid(pooled @ p["score"] + p["bias"])}

    def scores(self, features: np.ndarray, bags: np.ndarray) -> np.ndarray:
        return self._forward(features, bags)["p"]

    def _gradients(self, features: np.ndarray, bags: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.parameters, self._forward(features, bags)
        error = (f["p"] - labels) / len(labels)
        to_pooled = (error[:, None] * p["score"])[f["bag_of"]]
        to_attention = (to_pooled * f["h"]).sum(axis=1)
        average = segment_sums(f["attention"] * to_attention, bags)[f["bag_of"]]
        to_logits = f["attention"] * (to_attention - average)
        to_gated = to_logits[:, None] * p["w"]
        to_gate = to_gated * f["value"] * f["gate"] * (1 - f["gate"])
        to_value = to_gated * f["gate"] * (1 - f["value"] ** 2)
        to_h = f["attention"][:, None] * to_pooled + to_gate @ p["U"].T + to_value @ p["V"].T
        to_h *= f["h"] > 0
        return {"encode": f["x"].T @ to_h, "encode_bias": to_h.sum(axis=0), "V": f["h"].T @ to_value,
                "U": f["h"].T @ to_gate, "w": (f["gate"] * f["value"]).T @ to_logits,
                "score": f["pooled"].T @ error, "bias": error.sum(keepdims=True)}

    def fit(self, features: np.ndarray, bags: np.ndarray, labels: np.ndarray, epochs: int = 30) -> AttentionNetwork:
        self.fitted = True
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 0.02
        random = np.random.default_rng(5)
        first = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        second = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for at in range(0, len(order), 64):
                chosen = order[at : at + 64]
                rows = np.concatenate([np.arange(bags[i], bags[i + 1]) for i in chosen])
                own_bags = np.concatenate([[0], np.cumsum(bags[chosen + 1] - bags[chosen])])
                step += 1
                for k, g in self._gradients(features[rows], own_bags, labels[chosen]).items():
                    g = g + 1e-4 * self.parameters[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    rate = 0.005 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    self.parameters[k] = (self.parameters[k] - rate * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
        return self


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            features, bags = passage_features(data, offsets)
            packed = [features[a:b].tobytes() for a, b in zip(bags, bags[1:])]
            rows = len(packed)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, rows), batch.column(2).slice(first, rows), pa.array(packed, pa.binary())],
                names=["doc_id", "label", "features"],
            )


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> AttentionNetwork:
    """Fit the network on at most ``sample`` labelled documents, whose passages come to the driver."""
    rows = (
        labelled_sample(docs, labels, label, sample)
        .mapInArrow(_described, "doc_id long, label int, features binary").toArrow().sort_by("doc_id")
    )
    network = AttentionNetwork()
    if rows.num_rows == 0:
        return network
    bags = [np.frombuffer(x.as_buffer(), np.float32).reshape(-1, FEATURES) for x in rows["features"]]
    ends = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return network.fit(np.concatenate(bags), ends, (rows["label"].to_numpy() > 0).astype(np.float32))


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    scored = _with_scores(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), fit_quality(docs, labels, label, sample))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def _text_scores(texts: pa.Array, network: AttentionNetwork) -> np.ndarray:
    parts = [network.scores(*passage_features(data, offsets)) for _, data, offsets in text_slices(texts)]
    return (np.concatenate(parts) if parts else np.zeros(0)).astype(np.float64)


def _with_scores(rows: DataFrame, network: AttentionNetwork) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _text_scores(batch.column(1), network)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return rows.mapInArrow(score, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """The documents predicted to be of good quality, with all their columns."""
    network = fit_quality(docs, labels, label, sample)
    if not network.fitted:
        return docs
    text = docs.columns.index("text")

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_text_scores(batch.column(text), network) >= THRESHOLD))

    return docs.mapInArrow(good, docs.schema)


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from ``labels.quality``."""
    return quality_scores(
        spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "labels"))
    )
