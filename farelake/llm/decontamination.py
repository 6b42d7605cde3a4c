"""Finding benchmark passages in documents, also when they were paraphrased.

Latent semantic retrieval in four steps:

1. Document frequencies of all words are counted over the whole corpus, in
   ``BUCKETS`` hashed buckets.
2. A randomised singular value decomposition finds the latent space of the benchmark's
   passages: ``DIMENSIONS`` directions that hold most of their TF-IDF vectors. Tasks multiply
   their passages with a random matrix, and with the result again, so that only the sums
   leave them.
3. Every window of every document whose words can belong to a benchmark passage is
   projected into this space and compared with all passages by cosine. Both sides are scaled
   to their length within the space, so a copy has a cosine of one whatever the space leaves out.
4. Near each close window the longest common subsequence of words with the passage is
   measured. In reworded passages the words of the answer are looked up as well: the
   passage's last sentence unless the benchmark has an ``answer`` column.

A pass over the documents searches for about ``BLOCK_PASSAGES`` passages, so the part that
every task holds has a fixed size however long the benchmark is.

Defined results: null and empty texts contain nothing; benchmark items without words match
nothing; items of fewer than ``MIN_WORDS`` words are only found as a whole, word for word;
repeated rows are reported once; an empty table on either side gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.storage import stored
from farelake.llm.tokens import word_hashes
from farelake.sources.tables import table_path

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 192
# Each step sharpens the space towards the strongest directions.
POWER_STEPS = 2
BLOCK_PASSAGES = 4096
PASSAGE_WORDS = 48
MIN_WORDS = 8
WIDTHS = (8, 16, 32, 48)
# A window is looked at when benchmark words hold this share of its IDF weight.
MIN_SHARE = 0.45
MIN_COSINE = 0.5
MIN_COMMON = 0.6
MIN_ANSWER = 0.5


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        for _, words, of_text in word_hashes(batch.column(0)):
            of_word = np.repeat(np.arange(len(of_text) - 1), np.diff(of_text))
            pairs = np.unique(of_word << BUCKET_BITS | _buckets(words))
            counts[:BUCKETS] += np.bincount(pairs & (BUCKETS - 1), minlength=BUCKETS)
            counts[BUCKETS] += len(of_text) - 1
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "documents"])


def inverse_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """IDF weight of each hashed word bucket over all documents; the array has a fixed size."""
    counted = docs.select(text_col).mapInArrow(_count_documents, "bucket long, documents long")
    rows = counted.groupBy("bucket").agg(F.sum("documents").alias("documents")).toArrow()
    counts = np.zeros(BUCKETS + 1, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["documents"].to_numpy()
    return np.log((counts[BUCKETS] + 1) / (counts[:BUCKETS] + 1)).astype(np.float32) + np.float32(0.05)


def benchmark_passages(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id, passage, text, answer``: items cut into passages of at most 48 words."""
    words = F.filter(F.split(F.coalesce(text_col, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col(id_col).alias("item_id"), words.alias("words"), answer.alias("answer")).distinct()
    # Passages of nearly equal length; none is a short rest.
    parts = F.greatest(F.lit(1), F.ceil(F.size("words") / PASSAGE_WORDS)).cast("int")
    length = F.ceil(F.size("words") / parts).cast("int")
    return items.filter(F.size("words") > 0).select(
        "item_id", "answer", "words", length.alias("length"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")
    ).select(
        "item_id", F.xxhash64("item_id", "words", "part").alias("passage"),
        F.array_join(F.slice("words", F.col("part") * F.col("length") + 1, F.col("length")), " ").alias("text"),
        "answer",
    )


def _sparse(words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and unit-length TF-IDF weights of one passage."""
    buckets, times = np.unique(_buckets(words), return_counts=True)
    weights = times * idf[buckets]
    return buckets, weights / max(1e-9, float(np.sqrt((weights**2).sum())))


def _passage_words(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, words, of_text in word_hashes(texts):
        yield from (words[a:b] for a, b in zip(of_text, of_text[1:]))


def _times_gram(idf: np.ndarray, directions: np.ndarray | None):
    """Multiplies the passages' matrix, transposed times itself, with ``directions`` (at first random ones)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right = np.random.default_rng(3).standard_normal((BUCKETS, DIMENSIONS), np.float32) if directions is None else directions
        product: dict[int, np.ndarray] = {}
        for batch in batches:
            for words in _passage_words(batch.column(0)):
                buckets, weights = _sparse(words, idf)
                along = weights @ right[buckets]
                for bucket, weight in zip(buckets.tolist(), weights):
                    product[bucket] = product.get(bucket, 0) + weight * along
        rows = sorted(product)
        for at in range(0, len(rows), 1024):
            part = rows[at : at + 1024]
            values = [product[bucket].astype(np.float32).tobytes() for bucket in part]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(values, pa.binary())], ["bucket", "product"])

    return run


def _sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up consecutive rows of one bucket."""
    bucket, total = None, None
    for batch in batches:
        done = []
        for number, product in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            row = np.frombuffer(product, np.float32)
            if number != bucket:
                done += [] if bucket is None else [(bucket, total)]
                bucket, total = number, row
            else:
                total = total + row
        yield _row_batch(done)
    if bucket is not None:
        yield _row_batch([(bucket, total)])


def _row_batch(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([b for b, _ in rows], pa.int32()), pa.array([r.tobytes() for _, r in rows], pa.binary())], ["bucket", "product"]
    )


def latent_space(passages: DataFrame, idf: np.ndarray) -> np.ndarray:
    """Orthonormal directions, one column each, that hold most of the passages' TF-IDF vectors.

    The result has a row for each of the ``BUCKETS``, so its size doesn't depend on the benchmark.
    """
    directions = None
    for _ in range(POWER_STEPS):
        products = passages.select("text").mapInArrow(_times_gram(idf, directions), "bucket int, product binary")
        summed = products.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_sum_rows, "bucket int, product binary").toArrow()
        directions = np.zeros((BUCKETS, DIMENSIONS), np.float32)
        if len(summed) == 0:
            break
        found = np.stack([np.frombuffer(row, np.float32) for row in summed["product"].to_pylist()])
        # Weak directions are noise when there are fewer passages than dimensions.
        left, strength, _ = np.linalg.svd(found.astype(float), full_matrices=False)
        left = left * (strength > 1e-5 * strength.max(initial=0.0))
        directions[summed["bucket"].to_numpy(), : left.shape[1]] = left
    return directions


def common_length(passage: np.ndarray, region: np.ndarray) -> int:
    """Length of the longest common subsequence of two word sequences, by bit-parallel steps."""
    places: dict[int, int] = {}
    for i, word in enumerate(passage.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row = full
    for word in region.tolist():
        hits = row & places.get(word, 0)
        row = ((row + hits) | (row - hits)) & full
    return len(passage) - row.bit_count()


class PassageSearch:
    """Benchmark passages in their latent space, ready to be searched for in any text."""

    def __init__(self, rows: list, idf: np.ndarray, space: np.ndarray) -> None:
        self.idf = idf
        self.items = [row["item_id"] for row in rows]
        self.words = list(_passage_words(pa.array([row["text"] for row in rows], pa.string())))
        answers = pa.array([row["answer"] or _last_sentence(row["text"]) for row in rows], pa.string())
        self.answers = [np.unique(words) for words in _passage_words(answers)]
        used = np.flatnonzero(space.any(axis=1))
        # Row of each bucket in the basis; row 0 is empty and stands for all other words.
        self.row = np.zeros(BUCKETS, np.int32)
        self.row[used] = np.arange(1, len(used) + 1)
        self.basis = np.concatenate([np.zeros((1, space.shape[1]), np.float32), space[used]])
        self.latent = np.zeros((len(rows), space.shape[1]), np.float32)
        for i, words in enumerate(self.words):
            buckets, weights = _sparse(words, idf)
            self.latent[i] = weights @ self.basis[self.row[buckets]]
        self.latent /= np.maximum(1e-9, np.linalg.norm(self.latent, axis=1))[:, None]
        lengths = np.array([len(w) for w in self.words])
        nearest = np.abs(np.log(np.array(WIDTHS)[None, :] / np.maximum(lengths, 1)[:, None])).argmin(axis=1)
        self.by_width = {w: np.flatnonzero(nearest == i) for i, w in enumerate(WIDTHS) if (nearest == i).any()}

    def matches(self, words: np.ndarray, of_text: np.ndarray) -> dict[tuple[int, int], tuple[float, float]]:
        """``(text, passage) -> (cosine, common share)`` for the passages found in a slice of texts."""
        found: dict[tuple[int, int], tuple[float, float]] = {}
        if len(words) == 0:
            return found
        buckets = _buckets(words)
        weight = self.idf[buckets]
        total = np.concatenate([[0.0], np.cumsum(weight, dtype=np.float64)])
        known = np.concatenate([[0.0], np.cumsum(weight * (self.row[buckets] > 0), dtype=np.float64)])
        of_word = np.repeat(np.arange(len(of_text) - 1), np.diff(of_text))
        within = np.arange(len(words)) - of_text[of_word]
        for width, passages in self.by_width.items():
            starts = np.flatnonzero(within % (width // 4) == 0)
            ends = np.minimum(starts + width, of_text[of_word[starts] + 1])
            close = known[ends] - known[starts] >= MIN_SHARE * (total[ends] - total[starts])
            starts, ends = starts[close], ends[close]
            for at in range(0, len(starts), 2048):
                self._compare(words, buckets, of_text, of_word, starts[at : at + 2048], ends[at : at + 2048], width, passages, found)
        return found

    def _compare(self, words, buckets, of_text, of_word, starts, ends, width, passages, found) -> None:
        # Windows overlap: each consists of four steps, which are projected once.
        step = width // 4
        steps = starts[:, None] + step * np.arange(4)
        inside = steps < ends[:, None]
        firsts = np.unique(steps[inside])
        text_ends = of_text[of_word[firsts] + 1]
        parts = np.zeros((len(firsts), self.basis.shape[1]), np.float32)
        for i in range(step):
            chosen = buckets[np.minimum(firsts + i, len(words) - 1)]
            parts += (self.idf[chosen] * (firsts + i < text_ends))[:, None] * self.basis[self.row[chosen]]
        latent = np.zeros((len(starts), self.basis.shape[1]), np.float32)
        for i in range(4):
            latent += inside[:, i, None] * parts[np.minimum(np.searchsorted(firsts, steps[:, i]), len(firsts) - 1)]
        latent /= np.maximum(1e-9, np.linalg.norm(latent, axis=1))[:, None]
        cosines = latent @ self.latent[passages].T
        for window, column in zip(*np.nonzero(cosines >= MIN_COSINE)):
            passage, text = int(passages[column]), int(of_word[starts[window]])
            cosine = float(cosines[window, column])
            if (text, passage) in found:
                continue
            length = len(self.words[passage])
            reach = length // 2 + width // 4
            region = words[max(of_text[text], starts[window] - reach) : min(of_text[text + 1], starts[window] + length + reach)]
            share = common_length(self.words[passage], region) / length
            if share == 1 or (length >= MIN_WORDS and share >= MIN_COMMON and self._answered(passage, region)):
                found[text, passage] = cosine, share

    def _answered(self, passage: int, region: np.ndarray) -> bool:
        answer = self.answers[passage]
        return len(answer) == 0 or np.isin(answer, region).mean() >= MIN_ANSWER


def _last_sentence(text: str) -> str:
    return [s for s in re.split(r"(?<=[.?!])\s+", text) if s.strip()][-1]


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, item_id, cosine, common_share`` for every benchmark item found in a document."""
    spark = docs.sparkSession
    passages = stored(benchmark_passages(benchmark), "benchmark-passages")
    blocks = max(1, -(-passages.count() // BLOCK_PASSAGES))
    idf = inverse_frequencies(docs, text_col)
    space = latent_space(passages, idf)
    schema = f"doc_id long, item_id {passages.schema['item_id'].dataType.simpleString()}, cosine double, common_share double"
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    result = None
    for block in range(blocks):
        part = passages.filter(F.pmod("passage", F.lit(blocks)) == block)
        search = PassageSearch(part.collect(), idf, space)
        found = rows.mapInArrow(_searching(spark.sparkContext.broadcast(search)), schema)
        result = found if result is None else result.unionByName(found)
    return result.groupBy("doc_id", "item_id").agg(
        F.max("cosine").alias("cosine"), F.max("common_share").alias("common_share")
    )


def _searching(search):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, words, of_text in word_hashes(batch.column(1)):
                found = search.value.matches(words, of_text)
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.take(pa.array([first + text for text, _ in found])),
                            pa.array([search.value.items[passage] for _, passage in found]),
                            pa.array([cosine for cosine, _ in found.values()]),
                            pa.array([share for _, share in found.values()]),
                        ],
                        names=["doc_id", "item_id", "cosine", "common_share"],
                    )

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents without any benchmark passage, with all their columns.

    Texts are told apart by their hash, so rows that share an id or have none are judged by their own text.
    """
    text_hash = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    found = stored(
        contaminated_documents(docs.select(text_hash.alias("hash"), text_col), benchmark, "hash", text_col)
        .select(F.col("doc_id").alias("found_hash")).distinct(),
        "contaminated",
    )
    return docs.join(found, text_hash == F.col("found_hash"), "left_anti")


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated_documents(
        spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "benchmark"))
    )
