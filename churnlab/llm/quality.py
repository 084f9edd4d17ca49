"""Text quality scores from random-indexing word vectors.

Every word has a fixed sparse random vector.  A word's vector is that plus
the sum of the random vectors of the words around it in all texts, so words
used alike get vectors alike without any matrix factorisation.  A document is
pooled to the mean and the spread of its words' vectors, and the shares of
words whose vector comes again a few words later.  A two-layer network turns
them into a score, and a temperature fitted on texts that the network has not
seen makes the score a probability.

The network is trained on a bounded sample of labelled texts.  Scoring reads
every text whole and needs only the model.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from churnlab.session import materialize

# Words share this many vectors by hash, so the model has a fixed size.
VECTORS, DIMENSIONS, NONZERO = 1 << 14, 64, 6
# Neighbours on either side that shape a word's vector.
WINDOW = 2
HIDDEN = 32
# Distances at which repeated words are looked for.
REPEATS = range(1, 9)
# Most labelled texts that the network is trained on.
TRAINING_ROWS = 8000
# Parts of the vector table that are summed on their own.
PARTS = 64
# Most words of a text that are pooled in one step.
STRETCH = 1 << 15

_words = re.compile(r"\w+|[^\w\s]+").findall


def word_rows(text: str | None) -> np.ndarray:
    """Table rows of the words and punctuation runs of a text, in order."""
    hashes = [zlib.crc32(word.encode("utf-8", "surrogatepass")) for word in _words(text or "")]
    return np.array(hashes, np.int64) % VECTORS


def random_vectors(seed: int = 3) -> np.ndarray:
    """The fixed vectors: a few entries of +1 or -1, all others 0."""
    rng = np.random.default_rng(seed)
    out = np.zeros((VECTORS, DIMENSIONS), np.float32)
    places = rng.random((VECTORS, DIMENSIONS)).argsort(axis=1)[:, :NONZERO]
    np.put_along_axis(out, places, rng.choice([-1.0, 1.0], places.shape).astype(np.float32), axis=1)
    return out


def pool(text: str | None, table: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors, and shares of repeated
    words; zeros without words."""
    rows = word_rows(text)
    sums, squares = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    for at in range(0, len(rows), STRETCH):
        vectors = table[rows[at : at + STRETCH]]
        sums += vectors.sum(axis=0)
        squares += np.einsum("ij,ij->j", vectors, vectors)
    mean = sums / max(1, len(rows))
    spread = np.sqrt(np.maximum(squares / max(1, len(rows)) - mean**2, 0))
    repeated = [np.count_nonzero(rows[gap:] == rows[:-gap]) / max(1, len(rows) - gap) for gap in REPEATS]
    return np.concatenate([mean, spread, repeated])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Vector table learned from the column ``text``.

    Each task makes one partial table of fixed size, and their sum is
    returned.  Sums are whole numbers, so their order does not matter."""
    base = random_vectors()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = np.zeros(base.shape, np.int64)
        for batch in batches:
            for text in batch.column(0):
                rows = word_rows(text.as_py())
                for at in range(0, len(rows), STRETCH):
                    part = rows[at : at + STRETCH]
                    vectors = base[part]
                    around = np.zeros_like(vectors)
                    for gap in range(1, WINDOW + 1):
                        around[:-gap] += vectors[gap:]
                        around[gap:] += vectors[:-gap]
                    order = np.argsort(part, kind="stable")
                    ordered = part[order]
                    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
                    context[ordered[first]] += np.add.reduceat(around[order], first).astype(np.int64)
        yield tables({i: part for i, part in enumerate(np.split(context, PARTS)) if part.any()})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, context in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(context.as_py(), np.int64)
        yield tables(sums)

    def tables(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        columns = [pa.array(list(parts), pa.int32()), pa.array([p.tobytes() for p in parts.values()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["part", "context"])

    schema = "part int, context binary"
    context = np.zeros((PARTS, VECTORS // PARTS, DIMENSIONS))
    for row in texts.select("text").mapInArrow(run, schema).repartition("part").mapInArrow(add, schema).collect():
        context[row.part] = np.frombuffer(row.context, np.int64).reshape(context.shape[1:])
    context = context.reshape(base.shape)
    length = np.linalg.norm(context, axis=1, keepdims=True)
    return (base / np.sqrt(NONZERO) + context / np.maximum(length, 1)).astype(np.float32)


@dataclass
class QualityModel:
    """Word vectors, input scaling, network weights and temperature."""

    table: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return (np.maximum((pooled - self.center) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def _loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, np.where(labels == 1, -logits, logits))))


def fit_network(
    table: np.ndarray, pooled: np.ndarray, labels: np.ndarray, epochs: int = 150, rate: float = 0.003, seed: int = 1
) -> QualityModel:
    """Train on four fifths of the rows; the rest chooses the epoch and the
    temperature.  With a single class all scores lean to that class."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    x, y = pooled[used], labels[used].astype(float)
    width = pooled.shape[1]
    weights = [
        rng.normal(0, np.sqrt(2 / width), (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, (HIDDEN, 1)), np.zeros(1)
    ]
    model = QualityModel(table, x.mean(axis=0), x.std(axis=0) + 1e-3, weights)
    x = (x - model.center) / model.scale
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    best, kept, step = np.inf, [w.copy() for w in weights], 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(y)), max(1, len(y) // 128)):
            w1, b1, w2, b2 = weights
            inner = np.maximum(x[batch] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -30, 30))) - y[batch, None]) / len(batch)
            back = error @ w2.T * (inner > 0)
            gradients = [x[batch].T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0)]
            step += 1
            for i, (w, g) in enumerate(zip(weights, gradients)):
                g = g + 1e-4 * w
                first, second = moments[i]
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        if len(held) and (loss := _loss(model.logits(pooled[held]), labels[held])) < best:
            best, kept = loss, [w.copy() for w in weights]
    model.weights = kept if len(held) else weights
    if len(held):
        logits = model.logits(pooled[held])
        model.temperature = min(np.geomspace(0.25, 8, 61), key=lambda t: _loss(logits / t, labels[held])).item()
    return model


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rows: int = TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Learn word vectors from all ``docs``, and fit the network on at most
    ``rows`` labelled texts, chosen by a hash of their ids.

    Rows of ``labels`` with a NULL id or label are ignored.  Without a labelled
    text nothing is learned, and every text scores one half."""
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sample = materialize(texts.join(F.broadcast(chosen), "id").select("label", "text"), "labelled-texts")
    table = word_vectors(texts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = [pool(text.as_py(), table) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pooled)], names=["label", "pooled"])

    found = sample.mapInArrow(run, "label int, pooled array<double>").toArrow()
    if not found.num_rows:
        width = len(pool("", table))
        silent = [np.zeros(shape) for shape in ((width, 1), 1, (1, 1), 1)]
        return QualityModel(table, np.zeros(width), np.ones(width), silent)
    found = found.combine_chunks()
    pooled = np.array(found["pooled"].to_pylist())
    labelled = found["label"].to_numpy()
    # Spark returns the rows in any order; training must not depend on it.
    order = np.lexsort(np.column_stack([pooled[:, :8], labelled]).T)
    return fit_network(table, pooled[order], labelled[order])


def add_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``score``, the probability of good quality.

    Only the text is used.  NULL and empty texts share one score, that of a
    text without words.  A column named ``score`` is replaced."""
    own = [c for c in docs.columns if c != "score"]
    schema = docs.select(*own).schema.add("score", DoubleType())
    names = schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = np.array([pool(text.as_py(), model.table) for text in batch.column(own.index(text_col))])
            scores = model.probabilities(pooled.reshape(-1, len(model.center)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=names)

    return docs.select(*own).mapInArrow(run, schema)
