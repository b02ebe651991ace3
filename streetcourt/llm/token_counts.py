"""Token counts of whole texts under a SentencePiece model.

Ordinary texts are encoded at once.  A huge text is encoded in overlapping chunks, so that
memory stays bounded, and the chunks are spliced where both encodings agree.

A splice point must be *stable*: the two characters around it never stand side by side
inside any piece of the vocabulary.  Byte-pair merging only ever forms vocabulary pieces, so
no merge can cross such a point, whatever text surrounds it, and the tokens on either side
are those of the whole text.  When an overlap holds no stable common boundary (say, one
letter repeated for pages), the earlier chunk is encoded again with a wider overlap.

Defined results for odd rows: a null text counts as empty and has 0 tokens; repeated rows are
counted one by one; an empty table gives an empty table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetcourt.llm.batches import small_batches

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500


class PieceCounter:
    """Counts the tokens of texts of any length under one model."""

    def __init__(self, model_path: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_path)
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.joined = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        short = [t for t in texts if len(t) <= self.chunk_chars]
        found = iter(map(len, self.model.encode(short, num_threads=1)) if short else ())
        return [next(found) if len(t) <= self.chunk_chars else self.long_count(t) for t in texts]

    def long_count(self, text: str) -> int:
        """Number of tokens of a text that is encoded in overlapping chunks."""
        total, start, splice, stop = 0, 0, 0, self.chunk_chars
        begins = self._token_begins(text, start, stop)
        while stop < len(text):
            width = self.overlap_chars
            following = stop - width
            while True:
                next_stop = following + max(self.chunk_chars, 2 * width)
                next_begins = self._token_begins(text, following, next_stop)
                at = self._common_boundary(text, begins, next_begins, following)
                if at is not None or stop >= len(text):
                    break
                width *= 2
                stop = following + width
                begins = self._token_begins(text, start, stop)
            if at is None:
                break
            total += int(np.count_nonzero((begins >= splice) & (begins < at)))
            start, splice, stop, begins = following, at, next_stop, next_begins
        return total + int(np.count_nonzero(begins >= splice))

    def _token_begins(self, text: str, start: int, stop: int) -> np.ndarray:
        """Where each token of ``text[start:stop]`` begins, as character positions in ``text``."""
        chunk = text[start:stop]
        starts_char = (np.frombuffer(chunk.encode(), np.uint8) & 0xC0) != 0x80
        chars_before = np.concatenate([[0], np.cumsum(starts_char)])
        encoded = self.model.encode(chunk, return_type="proto")
        return start + chars_before[[piece.begin for piece in encoded.pieces]]

    def _common_boundary(self, text: str, begins: np.ndarray, next_begins: np.ndarray, after: int) -> int | None:
        """The first stable position beyond ``after`` where both encodings begin a token."""
        for at in np.intersect1d(begins, next_begins):
            if at > after and text[at - 1 : at + 1].replace(" ", "▁") not in self.joined:
                return int(at)
        return None


@lru_cache(maxsize=2)
def _counter(model_path: str | None) -> PieceCounter:
    """One counter per Python worker and model."""
    return PieceCounter(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def token_counts(
    docs: DataFrame,
    model_path: str | None = None,
    limit: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and whether it is over ``limit`` tokens.

    ``model_path`` is read on every executor; by default it is the model file in the folder
    that the environment variable TOKENIZER_DIR names there.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path)
        for batch in small_batches(batches):
            tokens = counter.counts(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text")
    ).withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
