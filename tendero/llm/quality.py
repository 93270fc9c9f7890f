"""Score document quality with a small byte-level convolutional network.

Learned filters run over overlapping chunks of a text's UTF-8 bytes, from its
first to its last; each filter keeps its strongest response (max pooling) and a
logistic layer turns those into one probability. Beside its value, each byte
carries whether the four bytes from it also stood a few bytes earlier, so that
filters can tell stuttering text. Training takes a bounded sample of labelled
rows; scoring reads every whole text, in runs of about half a megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.texts import byte_view, runs

SAMPLE_ROWS = 4000
SAMPLE_BYTES = 1 << 16  # longest text that is learned from; longer ones are scored like all others
ACCEPTED = 0.3
STEP = 8  # a chunk is two steps long, so neighbours overlap by half
REACH = 40  # how far back repeated bytes are noticed
WIDTH = 8
FILTERS = 32


@dataclass
class Network:
    """Byte embeddings, the filters' weights for both halves of a chunk, and the output layer."""

    symbols: np.ndarray
    left: np.ndarray
    right: np.ndarray
    shift: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.symbols, self.left, self.right, self.shift, self.out, self.bias]


def new_network(rng: np.random.Generator) -> Network:
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    return Network(draw(512, WIDTH, scale=0.5), draw(STEP * WIDTH, FILTERS, scale=0.15),
                   draw(STEP * WIDTH, FILTERS, scale=0.15), np.zeros(FILTERS, np.float32),
                   draw(FILTERS, scale=0.1), np.zeros(1, np.float32))


def lay_out(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts in rows of ``STEP``, each text's first row and its number of chunks.

    Zeros follow each text, enough that nothing in one text can be compared with another.
    """
    sizes = np.diff(offsets)
    chunks = np.maximum(1, -(-sizes // STEP))
    rows = chunks + 1 + REACH // STEP
    firsts = np.cumsum(rows) - rows + REACH // STEP
    flat = np.zeros((rows.sum() + REACH // STEP) * STEP + 3, np.uint8)
    flat[np.arange(len(data)) + np.repeat(firsts * STEP - offsets[:-1], sizes)] = data
    four = np.ndarray(len(flat) - 3, "<u4", flat, strides=(1,)).copy()
    again = np.zeros(len(four), bool)
    for back in range(1, REACH + 1):
        again[back:] |= four[back:] == four[:-back]
    symbols = flat[:-3] + (again * np.uint16(256))
    return symbols.reshape(-1, STEP), firsts, chunks


def responses(net: Network, symbols: np.ndarray) -> np.ndarray:
    """Every filter's response to the chunk that starts at each row but the last."""
    values = net.symbols[symbols].reshape(len(symbols), -1)
    return (values @ net.left)[:-1] + (values @ net.right)[1:]


def score(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability of good quality of each text."""
    symbols, firsts, chunks = lay_out(data, offsets)
    found = responses(net, symbols)
    bounds = np.column_stack([firsts, firsts + chunks]).ravel()
    pooled = np.maximum.reduceat(found, bounds)[::2]
    return _sigmoid(np.maximum(pooled + net.shift, 0) @ net.out + net.bias)


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def _gradients(net: Network, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss; only each filter's strongest chunk of a text takes part."""
    symbols, firsts, chunks = lay_out(data, offsets)
    found = responses(net, symbols)
    best = np.stack([first + found[first:first + count].argmax(axis=0)
                     for first, count in zip(firsts, chunks)])
    pooled = np.maximum(np.take_along_axis(found, best, 0) + net.shift, 0)
    error = (_sigmoid(pooled @ net.out + net.bias) - labels) / len(labels)
    inner = (error[:, None] * net.out * (pooled > 0)).astype(np.float32)
    grads = [np.zeros_like(net.symbols)]
    for half, weights in ((0, net.left), (1, net.right)):
        chosen = symbols[best + half]
        values = net.symbols[chosen].reshape(*best.shape, -1)
        grads.append(np.einsum("df,dfv->vf", inner, values))
        back = (inner[:, :, None] * weights.T).reshape(-1, WIDTH)
        np.add.at(grads[0], chosen.ravel(), back)
    return [*grads, inner.sum(0), pooled.T @ error, error.sum(keepdims=True)]


def train(texts: list[str | None], labels: list[int], epochs: int = 8, batch: int = 64,
          rate: float = 0.01, seed: int = 7) -> Network:
    """Fit by Adam on whole texts. Without both labels present, every score is the labels' mean,
    moved towards one half."""
    rng = np.random.default_rng(seed)
    net = new_network(rng)
    target = np.asarray(labels, np.float32)
    if len(set(labels)) < 2:
        share = (target.sum() + 1) / (len(target) + 2)
        net.out[:], net.bias[:] = 0, np.log(share / (1 - share))
        return net
    column = pa.array(texts, pa.large_string())
    first, second = ([np.zeros_like(p) for p in net.parts()] for _ in range(2))
    step = 0
    total = epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            data, offsets = byte_view(column.take(pa.array(rows)))
            step += 1
            pace = rate * (1 - step / (total + 1))
            for part, grad, mean, square in zip(
                    net.parts(), _gradients(net, data, offsets, target[rows]), first, second):
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad * grad - square)
                part -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-7)
    return net


def held_out(doc_id: str | Column) -> Column:
    """One fifth of the documents, by a checksum of their id; never used to learn."""
    return F.crc32(F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(-1))
                   .cast("string")) % 5 == 0


def fit(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Network:
    """Learn from at most ``rows`` labelled documents outside the held-out fifth.

    The sample is drawn by a hash of the id, so repeated fits agree; labels other than 0 and 1
    and NULL ids are passed over, and so are texts of more than ``SAMPLE_BYTES``. The driver holds
    these texts while it trains, at most ``rows * SAMPLE_BYTES``.
    """
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(rows))
    short = F.coalesce(F.octet_length("text"), F.lit(0)) <= SAMPLE_BYTES
    found = (documents.select("doc_id", "text").where(short).join(F.broadcast(sample), "doc_id")
             .orderBy(F.xxhash64("doc_id"), "quality", "text").limit(rows).collect())
    return train([r.text for r in found], [r.quality for r in found])


def with_scores(documents: DataFrame, net: Network, text: str = "text", column: str = "score") -> DataFrame:
    """The rows with their score in ``column`` (replaced if it exists).

    NULL counts as empty text. Every row is scored, repeated ones alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch.column(text))
            found = [score(net, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                     for a, b in runs(offsets)]
            scores = np.concatenate(found).astype(np.float64) if found else np.zeros(0)
            yield batch.set_column(batch.schema.get_field_index(column), column, pa.array(scores))

    wide = documents.withColumn(column, F.lit(None).cast("double"))
    return wide.mapInArrow(run, wide.schema)


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it was held out of training, its score and the decision."""
    scored = with_scores(documents.select("doc_id", "text"), fit(documents, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents scored at least ``ACCEPTED``, with their own columns.

    A NULL text is scored as an empty one; equal rows stay or go together.
    """
    marked = documents.select(F.struct("*").alias("row"), "text")
    return with_scores(marked, fit(documents, labels)).where(F.col("score") >= ACCEPTED).select("row.*")
