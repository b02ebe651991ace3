"""Scoring text quality with a byte-level convolutional network.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it.  Learned filters
slide over each chunk, the strongest response of each filter is kept, and the chunks' mean
responses become one probability.  The network is trained in numpy on a bounded sample of
labelled documents; scoring runs on all documents in parallel.

Defined results for odd rows: a null text counts as empty and gets the score of an empty text;
labels without a value are ignored and repeated labels count repeatedly; repeated rows are
scored one by one; without labels of both kinds every document scores 0.5; an empty table gives
an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetcourt.llm.batches import small_batches

FOLDS = 4
HELD_OUT_FOLD = 2
ACCEPTED_SCORE = 0.7
#: Labelled documents that the network is trained on at most.
TRAINING_DOCUMENTS = 4_000

STRIDE = 4
STEP_BYTES = 1_020
CHUNK_BYTES = STEP_BYTES + STRIDE
#: Share of training texts that are shortened.
SHORTENED = 0.25
#: Chunks that are evaluated at a time.
BLOCK_CHUNKS = 256
#: Texts that are scored at a time.
TEXTS_AT_A_TIME = 64


def chunks_of(text: str | None) -> np.ndarray:
    """The bytes of ``text`` in overlapping rows of CHUNK_BYTES, the last one padded with zeros."""
    data = (text or "").encode()
    rows = max(1, -(-(len(data) - STRIDE) // STEP_BYTES))
    padded = np.zeros(rows * STEP_BYTES + STRIDE, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[::STEP_BYTES]


class ByteNetwork:
    """Byte vectors, filters over two neighbouring strides, and a logistic output."""

    def __init__(self, filters: int = 48, width: int = 4, seed: int = 7):
        random = np.random.default_rng(seed)
        self.filters, self.width = filters, width
        self.weights = {
            "bytes": random.normal(0, 0.5, (256, width)),
            "filters": random.normal(0, 0.2, (2 * STRIDE * width, filters)),
            "shift": np.zeros(filters),
            "output": np.zeros(filters),
            "bias": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def responses(self, chunks: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's strongest response in each chunk, and where it is if ``places``."""
        half = STRIDE * self.width
        sides = np.concatenate([self.weights["filters"][:half], self.weights["filters"][half:]], axis=1)
        best = np.empty((len(chunks), self.filters), np.float32)
        where = np.empty((len(chunks), self.filters), np.int64) if places else None
        for first in range(0, len(chunks), BLOCK_CHUNKS):
            block = slice(first, first + BLOCK_CHUNKS)
            vectors = self.weights["bytes"][chunks[block]].reshape(-1, half)
            both = (vectors @ sides).reshape(-1, CHUNK_BYTES // STRIDE, 2 * self.filters)
            response = both[:, :-1, : self.filters] + both[:, 1:, self.filters :]
            best[block] = response.max(1)
            if where is not None:
                where[block] = response.argmax(1)
        return best + self.weights["shift"], where

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is of good quality."""
        chunks = [chunks_of(text) for text in texts]
        pooled, _ = self.responses(np.concatenate(chunks)) if chunks else (np.zeros((0, self.filters)), None)
        sizes = np.array([len(c) for c in chunks], np.int64)
        starts = np.cumsum(sizes) - sizes
        mean = np.add.reduceat(np.tanh(pooled), starts) / sizes[:, None] if len(sizes) else pooled
        return 1 / (1 + np.exp(-(mean @ self.weights["output"] + self.weights["bias"]).astype(np.float64)))

    def fit(self, texts: list[str | None], labels: np.ndarray, steps: int = 1_200, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on the logistic loss.

        Some texts are shortened to a random piece in each step, so that a short text is judged
        by what it holds and not by its length.
        """
        chunks = [chunks_of(text) for text in texts]
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        random = np.random.default_rng(11)
        for step in range(1, steps + 1):
            picked = random.integers(len(texts), size=batch)
            seen = [self._piece(chunks[i], random) if random.random() < SHORTENED else chunks[i] for i in picked]
            for name, slope in self._slopes(seen, labels[picked]).items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                size = rate * (1 - step / (steps + 1)) / (1 - 0.9**step) * np.sqrt(1 - 0.999**step)
                self.weights[name] -= (size * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)

    @staticmethod
    def _piece(chunks: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """Some bytes from the start of one of ``chunks``, as the only chunk of a short text."""
        piece = chunks[[random.integers(len(chunks))]].copy()
        piece[0, int(np.exp(random.uniform(np.log(12), np.log(CHUNK_BYTES)))) :] = 0
        return piece

    def _slopes(self, chunks: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean loss of some documents."""
        sizes = np.array([len(c) for c in chunks])
        rows = np.concatenate(chunks)
        document = np.repeat(np.arange(len(chunks)), sizes)
        pooled, where = self.responses(rows, places=True)
        active = np.tanh(pooled)
        mean = np.add.reduceat(active, np.cumsum(sizes) - sizes) / sizes[:, None]
        score = 1 / (1 + np.exp(-(mean @ self.weights["output"] + self.weights["bias"])))
        error = (score - labels) / len(labels)
        slope = (error / sizes)[document, None] * self.weights["output"] * (1 - active**2)
        span = where[:, :, None] * STRIDE + np.arange(2 * STRIDE)
        bytes_there = rows[np.arange(len(rows))[:, None, None], span]
        windows = self.weights["bytes"][bytes_there].reshape(len(rows), self.filters, -1)
        back = (slope[:, :, None] * self.weights["filters"].T).reshape(-1, self.width)
        spots = bytes_there.ravel()
        return {
            "bytes": np.stack([np.bincount(spots, back[:, i], 256) for i in range(self.width)], axis=1),
            "filters": np.einsum("cf,cfw->wf", slope, windows),
            "shift": slope.sum(0),
            "output": error @ mean,
            "bias": error.sum(keepdims=True),
        }


def fold_of(id_column: str) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("null")).cast("binary")), F.lit(FOLDS))


def train(
    docs: DataFrame, labels: DataFrame, most_documents: int = TRAINING_DOCUMENTS, id_column: str = "doc_id", text_column: str = "text"
) -> ByteNetwork:
    """A network trained on at most ``most_documents`` labelled documents outside the held-out fold."""
    picked = (
        labels.select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & (fold_of("labelled_id") != HELD_OUT_FOLD))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(most_documents)
    )
    texts = docs.select(F.col(id_column).alias("labelled_id"), F.col(text_column).alias("text"))
    sample = texts.join(F.broadcast(picked), "labelled_id").orderBy("labelled_id", "text", "label").limit(most_documents).toArrow()
    network = ByteNetwork()
    known = np.array(sample.column("label").to_pylist(), np.float32)
    if 0 < known.sum() < len(known):
        network.fit(sample.column("text").to_pylist(), known)
    return network


def quality_scores(docs: DataFrame, network: ByteNetwork, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted (1: good)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, TEXTS_AT_A_TIME):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(network.scores(batch.column("text").to_pylist()))],
                names=["doc_id", "held_out", "score"],
            )

    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        (fold_of(id_column) == HELD_OUT_FOLD).alias("held_out"),
        F.col(text_column).alias("text"),
    )
    scored = texts.mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def keep_good(docs: DataFrame, network: ByteNetwork, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that the network accepts, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, TEXTS_AT_A_TIME):
            yield batch.filter(pa.array(network.scores(batch.column(text_column).to_pylist()) >= ACCEPTED_SCORE))

    return docs.mapInArrow(keep, docs.schema)

