"""A text quality classifier made of word and character n-gram vectors.

Words and runs of bytes are hashed to rows of one table of vectors. A text is
the average of its rows, and a softmax layer turns that into class
probabilities. Table and layer are learned together from labelled texts by
stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.hashing import Chunk, chunks, range_hashes

#: Rows of the vector table as a power of two, and numbers in each row.
TABLE_BITS = 18
DIMENSIONS = 8
#: Lengths in bytes of the character n-grams; they run across words.
NGRAMS = (3, 5)
#: The row shared by all words that repeat the word before them.
REPEAT_ROW = 1
#: Labelled texts that are learned from at most. The classifier no longer gains from more.
SAMPLE_ROWS = 6_000
EPOCHS = 6
RATE = 0.3


def _buckets(chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Table rows of a chunk's words, then of its n-grams, with each text's first and last position among them."""
    sums = chunk.prefix_sums()
    shift = np.uint64(64 - TABLE_BITS)
    starts, ends, first = chunk.words()
    words = range_hashes(sums, starts, ends)
    repeats = np.zeros(len(words), bool)
    repeats[1:] = words[1:] == words[:-1]
    yield np.where(repeats, np.uint64(REPEAT_ROW), words >> shift), first[:-1], first[1:]
    for n in NGRAMS:
        at = np.arange(max(0, len(chunk.data) - n + 1))
        hashes = range_hashes(sums, at, at + n) + np.uint64(n)
        yield hashes >> shift, chunk.bounds[:-1], np.maximum(chunk.bounds[:-1], chunk.bounds[1:] - n + 1)


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the table rows it uses and the share of each in its average."""
    for chunk in chunks(texts):
        parts = list(_buckets(chunk))
        for i in range(len(chunk.bounds) - 1):
            rows, counts = np.unique(np.concatenate([b[first[i] : last[i]] for b, first, last in parts]), return_counts=True)
            yield rows.astype(np.int64), (counts / max(1, counts.sum())).astype(np.float32)


def train(texts: pa.Array, labels: np.ndarray, classes: int = 2, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Learn the vector table, the output weights and the output biases."""
    random = np.random.default_rng(seed)
    table = random.uniform(-0.5, 0.5, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights = random.normal(0, 0.5, (classes, DIMENSIONS)).astype(np.float32)
    bias = np.zeros(classes, np.float32)
    features = list(text_features(texts))
    steps, done = EPOCHS * len(features), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(features)):
            rows, shares = features[i]
            rate = RATE * (1 - done / steps)
            done += 1
            average = shares @ table[rows]
            logits = weights @ average + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = error @ weights
            weights -= rate * np.outer(error, average)
            bias -= rate * 0.1 * error
            # Each row moves by its share relative to the largest, so that common rows don't drown rare ones.
            table[rows] -= rate * np.outer(np.sqrt(shares / shares.max()) if len(shares) else shares, back)
    return table, weights, bias


def scored(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: the probability that ``label`` is 1, from the text alone.

    Learns from up to ``sample_rows`` rows of ``labels`` (``doc_id`` and the
    label, 0 or 1) chosen by hash; rows without a label or document are
    skipped, and of repeated ones one counts. The driver holds that sample.
    With two classes the softmax needs only the difference of the classes'
    outputs, a single number per table row, so scoring reads one small table.

    All rows and columns of ``docs`` stay, but for one of that name. Null and empty texts get the score
    of an average without vectors. Without any labelled text all scores are 0.5.
    """
    chosen = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label")).where("label IN (0, 1) AND labelled_id IS NOT NULL")
    chosen = chosen.groupBy("labelled_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample_rows)
    # At most sample_rows pairs of numbers.
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    found = sample.select("doc_id", "text", "label").toArrow().combine_chunks().sort_by("doc_id")
    texts = found.column("text").combine_chunks() if found.num_rows else pa.array([], pa.string())
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks)
    table, weights, bias = train(texts, found.column("label").to_numpy())
    values = (table @ (weights[1] - weights[0])).astype(np.float32) if found.num_rows else np.zeros(1 << TABLE_BITS, np.float32)
    offset = float(bias[1] - bias[0])

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for chunk in chunks(texts):
            total, count = np.zeros(len(chunk.bounds) - 1), np.zeros(len(chunk.bounds) - 1)
            for buckets, first, last in _buckets(chunk):
                upto = np.concatenate([[0.0], np.cumsum(values[buckets], dtype=np.float64)])
                total += np.where(last > first, upto[np.minimum(last, len(buckets))] - upto[np.minimum(first, len(buckets))], 0)
                count += last - first
            scores.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + offset))))
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return docs.withColumn(name, score(F.col("text").cast("string")))
