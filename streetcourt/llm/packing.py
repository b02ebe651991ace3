"""Packing documents into training sequences of a fixed number of tokens.

The plan is made on the histogram of piece lengths, never on the pieces themselves:

1. lengths are put into classes, and every pattern of up to three classes that fills a
   sequence is listed;
2. non-negative least squares says how often each pattern should be used so that the
   patterns together use up the histogram; the counts are rounded down;
3. each use of a pattern takes exact lengths from its classes;
4. what is left over goes, longest first, where it leaves the least room.

The plan has a few rows per length, however many documents there are.  Spark numbers the
pieces of each length and looks their places up in the plan.

Defined results for odd rows: a null text counts as empty and becomes a piece that holds only
the closing id; repeated rows are packed one by one; an empty table gives an empty table.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetcourt.llm.batches import sized_batches
from streetcourt.llm.durable import durable
from streetcourt.llm.words import split_words

if TYPE_CHECKING:
    from tokenizers import Tokenizer

MODEL_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
#: Classes of lengths that patterns are made of.
CLASSES = 256
CLOSING_ID = 0
#: Pieces of one length are numbered in this many groups, so no length fills a single task.
NUMBERING_GROUPS = 256
#: Words whose ids a Python worker remembers at most.
REMEMBERED_WORDS = 1_000_000
WORDS_AT_A_TIME = 1_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Encodes the distinct words of many texts and remembers their ids.

    The tokenizer lower-cases, splits at white space and between a letter and punctuation, and
    only then merges.  So the ids of a text are those of its words in order, and the ids of a
    word with closing punctuation are those of its lower-case letters and of the punctuation.
    """

    #: Closing punctuation; the characters of special tokens (<, |, >) and apostrophes stay.
    CLOSING = ".,;:!?$#%&*"
    ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

    def __init__(self, model_path: str, remembered: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

        self.model = Tokenizer.from_file(model_path)
        # Words of common lower-case letters need no normalising, and white space alone splits them.
        self.plain_model = Tokenizer.from_file(model_path)
        self.plain_model.normalizer, self.plain_model.pre_tokenizer = None, WhitespaceSplit()
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        #: How the vocabulary spells the letters beyond a to z.
        self.spelled = {ord(letter): spell(letter)[0][0] for letter in self.ACCENTED}
        self.remembered = remembered
        self.known, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())
        vocabulary = self.model.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words, which, ends = split_words(pa.array(texts, pa.string()))
        encoded = self._encode_words(words).cast(pa.large_binary()).take(pa.array(which))
        _, offsets, ids = encoded.buffers()
        places = np.frombuffer(offsets, np.int64)[[0, *ends]].tolist()
        return [ids[i:j].to_pybytes() for i, j in pairwise(places)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word, from those of its letters and of its closing punctuation."""
        special = pc.match_substring(words, "<")
        words = pc.if_else(special, words, pc.ascii_lower(words))
        letters = pc.ascii_rtrim(words, characters=self.CLOSING)
        closed = pc.and_not(pc.match_substring_regex(letters, r"\p{L}$"), special)
        _, offsets, text = words.buffers()
        begins = np.frombuffer(offsets, np.int32)[words.offset :][: len(words) + 1]
        cuts = np.empty(2 * len(words) + 1, np.int32)
        cuts[::2] = begins
        cuts[1::2] = begins[:-1] + pc.binary_length(pc.if_else(closed, letters, words)).to_numpy()
        parts = pa.Array.from_buffers(pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts), text]).dictionary_encode()
        _, offsets, ids = self._recall(parts.dictionary).take(parts.indices).buffers()
        ends = np.frombuffer(offsets, np.int32)[: len(cuts) : 2].copy()
        return pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), ids])

    def _recall(self, parts: pa.Array) -> pa.Array:
        """The ids of each of the distinct ``parts``; those not known yet are learned."""
        places = pc.index_in(parts, value_set=self.known)
        if places.null_count:
            unseen = parts.filter(places.is_null())
            if len(self.known) + len(unseen) > self.remembered:
                self.known, self.ids, unseen = self.known[:0], self.ids[:0], parts
            self._learn(unseen)
            places = pc.index_in(parts, value_set=self.known)
        return self.ids.take(places)

    def _learn(self, parts: pa.Array) -> None:
        plain = pc.match_substring_regex(parts, f"^[a-z{self.ACCENTED}]+$")
        letters, a_to_z = pc.utf8_is_alpha(parts), pc.string_is_ascii(parts)
        groups = [
            (self.plain_model, pc.and_(plain, a_to_z)),
            (self.plain_model, pc.and_not(plain, a_to_z)),
            (self.model, pc.and_not(letters, plain)),
            (None, pc.invert(letters)),
        ]
        known, ids = [self.known], [self.ids]
        for model, chosen in groups:
            group = parts.filter(chosen)
            for first in range(0, len(group), WORDS_AT_A_TIME):
                known.append(group.slice(first, WORDS_AT_A_TIME))
                words = known[-1].to_pylist()
                ids.append((model and self._encode_together(model, words)) or self._encode_each(words))
        self.known, self.ids = pa.concat_arrays(known), pa.concat_arrays(ids)

    def _encode_together(self, model: Tokenizer, words: list[str]) -> pa.Array | None:
        """The ids of words of letters from one text that holds them all.

        Each of them ends with the only id in it that ends a word.  A letter whose lower case
        is more than a letter breaks this, and the result is None.
        """
        text = " ".join(words)
        if model is self.plain_model and not text.isascii():
            text = text.translate(self.spelled)
        ids = np.array(model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):
            return None
        offsets = 4 * np.concatenate([[0], ends]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])

    def _encode_each(self, words: list[str]) -> pa.Array:
        encodings = self.model.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([np.array(encoding.ids, "<u4").tobytes() for encoding in encodings], pa.binary())


@lru_cache(maxsize=2)
def _encoder(model_path: str | None) -> WordEncoder:
    """One encoder per Python worker and model."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def token_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each document's ids plus the closing id, cut into pieces of ``sequence_tokens`` at most.

    Columns: doc_id, piece, start (ids before it), length, ids_crc32.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path)
        closing = np.array([CLOSING_ID], "<u4").tobytes()
        size = 4 * sequence_tokens
        for batch in sized_batches(batches):
            rows = []
            doc_ids, texts = (column.to_pylist() for column in batch.columns)
            for doc_id, encoded in zip(doc_ids, encoder.encode(texts), strict=True):
                ids = encoded + closing
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at : at + size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    return texts.mapInArrow(cut, PIECE_SCHEMA)


def fill_patterns(classes: int) -> np.ndarray:
    """Every way to fill ``classes`` units with one, two or three whole numbers (rows, 0 = none)."""
    rows = [(classes, 0, 0)]
    rows += [(classes - b, b, 0) for b in range(1, classes // 2 + 1)]
    rows += [
        (classes - b - c, b, c) for c in range(1, classes // 3 + 1) for b in range(c, (classes - c) // 2 + 1)
    ]
    return np.array(rows)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int) -> np.ndarray:
    """``x >= 0`` with the least ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-6 * (1 + np.abs(b).max()):
            break
        active[best] = True
        while True:
            solved = np.zeros_like(x)
            solved[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            negative = active & (solved <= 0)
            if not negative.any():
                break
            step = np.min(x[negative] / np.maximum(x[negative] - solved[negative], 1e-300))
            x += step * (solved - x)
            active &= x > 1e-9
            x[~active] = 0
        x = solved
    return x


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in order, how many such sequences) that use up ``histogram``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    class_width = max(1, capacity // CLASSES)
    classes = -(-capacity // class_width)
    plan: list[tuple[tuple[int, ...], int]] = []
    if capacity % class_width == 0 and left.sum():
        class_of = -(-np.arange(capacity + 1) // class_width)
        totals = np.bincount(class_of, left, classes + 1)
        patterns = fill_patterns(classes)
        uses = np.zeros((classes + 1, len(patterns)))
        for part in patterns.T:
            np.add.at(uses, (part, np.arange(len(patterns))), 1)
        repeats = nonnegative_least_squares(uses[1:], totals[1:].astype(float), rounds=3 * classes)
        for pattern, count in zip(patterns, np.floor(repeats + 1e-6).astype(int).tolist(), strict=True):
            parts = [int(p) for p in pattern if p]
            for p in set(parts):
                count = min(count, int(left[class_of == p].sum()) // parts.count(p))
            plan += _exact_uses(left, class_of, parts, count)
    return _place_rest(left, plan, capacity)


def _exact_uses(left: np.ndarray, class_of: np.ndarray, parts: list[int], count: int) -> list[tuple[tuple[int, ...], int]]:
    """``count`` uses of a class pattern with the exact lengths they take from ``left``."""
    plan = []
    while count > 0:
        lengths: list[int] = []
        for part in parts:
            own = np.flatnonzero((class_of == part) & (left > np.bincount(lengths, minlength=len(left))))
            lengths.append(int(own[-1]))
        uses = min([count, *(int(left[n]) // lengths.count(n) for n in set(lengths))])
        for n in lengths:
            left[n] -= uses
        plan.append((tuple(lengths), uses))
        count -= uses
    return plan


def _place_rest(left: np.ndarray, plan: list[tuple[tuple[int, ...], int]], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first: each remaining length goes where it leaves the least room."""
    by_room: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for lengths, count in plan:
        by_room[capacity - sum(lengths)].append((lengths, count))
    for length in range(capacity, 0, -1):
        room = length
        while left[length]:
            while room <= capacity and not by_room[room]:
                room += 1
            if room > capacity:
                fit = capacity // length
                full, rest = divmod(int(left[length]), fit)
                for size, count in ((fit, full), (rest, 1)):
                    if size and count:
                        by_room[capacity - size * length].append(((length,) * size, count))
                left[length] = 0
                break
            lengths, count = by_room[room].pop()
            used = min(count, int(left[length]))
            if used < count:
                by_room[room].append((lengths, count - used))
            by_room[room - length].append(((*lengths, length), used))
            left[length] -= used
            room = length
    return [use for uses in by_room for use in uses]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first number, last number, first sequence, offset) that cover every piece."""
    rows, numbered, sequence = [], {}, 0
    for lengths, count in plan:
        offset = 0
        for length in lengths:
            first = numbered.get(length, 0)
            rows.append((length, first, first + count - 1, sequence, offset))
            numbered[length] = first + count
            offset += length
        sequence += count
    return rows


def pack(docs: DataFrame, model_path: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the documents of ``docs`` into sequences of at most ``sequence_tokens`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset, its
    place in the sequence.  Texts are encoded once; the pieces are kept in the shared
    checkpoint folder because both the histogram and the numbering read them.
    """
    spark = docs.sparkSession
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(NUMBERING_GROUPS)).cast("int")
    pieces = durable(token_pieces(docs, model_path, sequence_tokens).withColumn("group", group))

    sizes = pieces.groupBy("length", "group").count()
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(
        _places(plan_sequences(histogram, sequence_tokens)),
        "length long, first long, last long, first_sequence long, offset long",
    )

    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = (
        pieces.withColumn("number", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), ["length", "group"])  # at most lengths x groups rows
        .withColumn("number", F.col("number") + F.col("before"))
    )
    here = (numbered["length"] == places["length"]) & F.col("number").between(F.col("first"), F.col("last"))
    return numbered.join(F.broadcast(places), here).select(  # a few rows per length
        "doc_id",
        "piece",
        "start",
        numbered["length"],
        "ids_crc32",
        (F.col("first_sequence") + F.col("number") - F.col("first")).alias("sequence_id"),
        "offset",
    )
