"""Removing passages that documents with smaller ids already have, word for word.

A passage repeats when a window of 50 consecutive words also starts in an earlier document.

1. Every window is represented by one phrase inside it, the one with the smallest hash, so
   equal windows have equal phrases.  Grouping the phrases by hash confirms which recur.
2. The recurring phrases of each group of documents are compiled into an Aho-Corasick
   automaton of its own, and the group's documents stream through it.  This locates every
   occurrence, and with it the windows that can repeat.
3. Only these windows are hashed, and grouped to find the first document of each.

Which phrases recur is sent to all tasks as a bitmap of fixed size.  Phrases that share a bit
with a recurring one only add windows to compare; results do not depend on it.

Defined results for odd rows: a null text has no words; a null doc_id comes before all others;
a passage repeated inside one document, or in rows with the same doc_id, stays; an empty table
gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetcourt.llm.batches import small_batches
from streetcourt.llm.exact_dedup import known_id

WINDOW_WORDS = 50
PHRASE_WORDS = 20
#: Bits of the map of recurring phrases: 16 MB, whatever the size of the corpus.
MAP_BITS = 2**27
#: Documents whose windows are compared before any are shuffled.
DOCUMENTS_COMPARED = 1_024
_LARGEST = np.uint64(2**64 - 1)


def _rolled(values: np.ndarray, length: int, base: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values, joined from hashes of their halves."""
    if length == 1:
        return values
    half, size = length // 2, len(values) - length + 1
    left = _rolled(values, half, base)
    right = left if length % 2 == 0 else _rolled(values, length - half, base)
    return left[:size] * np.uint64(pow(base, length - half, 2**64)) + right[half : half + size]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    least, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


class WordRun:
    """The words of several documents in one row, with hashes of their phrases and windows."""

    def __init__(self, texts: list[str | None], window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS):
        from xxhash import xxh3_64_intdigest

        self.words = [(text or "").encode().split() for text in texts]
        self.window, self.phrase = window, phrase
        sizes = np.array([len(w) for w in self.words], np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        total = int(sizes.sum())
        self.hashes = np.fromiter((h for w in self.words for h in map(xxh3_64_intdigest, w)), np.uint64, total)
        self.document = np.repeat(np.arange(len(texts)), sizes)
        places = np.arange(max(total - window + 1, 0))
        #: First words of the windows that lie in one document.
        self.windows = places[places + window <= self.ends[self.document[places]]]
        mixed = _rolled(self.hashes, phrase, 0x9E3779B97F4A7C15) if total >= window else self.hashes[:0]
        self.phrases = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        self.chosen = _least(self.phrases, window - phrase + 1) if total >= window else self.phrases

    def recurring_windows(self, recurs: np.ndarray) -> np.ndarray:
        """First words of the windows whose phrase is marked in the map ``recurs`` of recurring phrases."""
        candidates = self.chosen[self.windows]
        bits = candidates % np.uint64(MAP_BITS)
        known = (recurs[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1
        wanted = np.unique(candidates[known.astype(bool)])
        if not len(wanted):
            return self.windows[:0]
        located = np.zeros(len(self.phrases), bool)
        located[self._occurrences(np.flatnonzero(np.isin(self.phrases, wanted)))] = True
        found = _least(np.where(located, self.phrases, _LARGEST), self.window - self.phrase + 1)
        return self.windows[found[self.windows] == candidates]

    def _occurrences(self, examples: np.ndarray) -> np.ndarray:
        """First words of every occurrence of the phrases that start at ``examples``."""
        from ahocorasick import Automaton

        automaton = Automaton()
        for at in examples:
            words = self.words[self.document[at]]
            first = at - self.starts[self.document[at]]
            if first + self.phrase <= len(words):
                automaton.add_word(f" {b' '.join(words[first : first + self.phrase]).decode()} ", 0)
        if not len(automaton):
            return examples[:0]
        automaton.make_automaton()
        places = []
        for document in np.unique(self.document[examples]):
            words = b" ".join(self.words[document]).decode()
            ends = np.fromiter((end for end, _ in automaton.iter(f" {words} ")), np.int64)
            if len(ends):
                # the space after word i stands where the i-th gap of the padded text is
                gaps = np.cumsum([len(w) + 1 for w in words.split(" ")])
                places.append(self.starts[document] + np.searchsorted(gaps, ends) - self.phrase + 1)
        return np.concatenate(places) if places else examples[:0]


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        known_id(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text")
    )


def recurring_phrases(texts: DataFrame) -> np.ndarray:
    """A bitmap of the phrases that stand in windows of two or more documents."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            run = WordRun(batch.column("text").to_pylist())
            ids = batch.column("id").to_numpy()
            chosen = run.chosen[run.windows]
            documents = run.document[run.windows]
            new = np.ones(len(chosen), bool)
            new[1:] = (chosen[1:] != chosen[:-1]) | (documents[1:] != documents[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(chosen[new].view(np.int64)), pa.array(ids[documents[new]])], names=["phrase", "id"]
            )

    phrases = texts.select("id", "text").mapInArrow(choose, "phrase long, id long")
    recurring = phrases.groupBy("phrase").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    bit = F.col("phrase").bitwiseAND(F.lit(MAP_BITS - 1)) + 1
    parts = recurring.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    found = np.zeros(MAP_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        at = (row["part"] - 1) * len(row["bits"])
        found[at : at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return found


def _later_here(first: np.ndarray, second: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows (two hashes, document id) also stand in a document with a smaller id among these."""
    order = np.lexsort((ids, second, first))
    new = np.ones(len(order), bool)
    new[1:] = (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1])
    later = np.zeros(len(order), bool)
    later[order] = ids[order] > ids[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    return later


def repeated_windows(texts: DataFrame) -> DataFrame:
    """One row per document with repeated windows: id, text_hash, starts (first words of the windows).

    Windows are compared among the documents at hand first.  Those found to repeat there are
    settled, so of a window that a third of all documents share, each group of documents sends
    one row on.  Rows are dealt out by phrase: neighbouring windows travel together and take
    little room.
    """
    recurs = texts.sparkSession.sparkContext.broadcast(recurring_phrases(texts))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, DOCUMENTS_COMPARED):
            run = WordRun(batch.column("text").to_pylist())
            at = run.recurring_windows(recurs.value)
            documents = run.document[at]
            ids = batch.column("id").to_numpy()[documents]
            first, second = (
                _rolled(run.hashes, WINDOW_WORDS, base)[at] if len(at) else run.hashes[:0]
                for base in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
            )
            second = (second >> np.uint64(32)).astype(np.uint32).view(np.int32)
            settled = _later_here(first, second, ids) if len(at) else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.where(settled, ids, run.chosen[at].view(np.int64))),
                    pa.array(np.where(settled, 0, first.view(np.int64))),
                    pa.array(np.where(settled, 0, second).astype(np.int32)),
                    pa.array(ids),
                    pa.array(batch.column("text_hash").to_numpy()[documents]),
                    pa.array((at - run.starts[documents]).astype(np.int32)),
                    pa.array(settled),
                ],
                names=["dealt_by", "window", "check", "id", "text_hash", "start", "settled"],
            )

    schema = "dealt_by long, window long, check int, id long, text_hash long, start int, settled boolean"
    same = Window.partitionBy("dealt_by", "window", "check")
    windows = texts.mapInArrow(locate, schema).repartition("dealt_by").withColumn("first_id", F.min("id").over(same))
    repeated = windows.where("settled OR id > first_id")
    return repeated.groupBy("id", "text_hash").agg(F.collect_set("start").alias("starts"))


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the words that are left, joined by spaces."""
    texts = _keyed(docs, id_column, text_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, removed, left = [], [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist(), strict=True):
                words = (text or "").encode().split()
                if starts:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, np.array(starts) + WINDOW_WORDS, -1)
                    keep = np.flatnonzero(np.cumsum(change)[:-1] == 0)
                    kept = [words[i] for i in keep]
                else:
                    kept = words
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                left.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(left, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    marked = texts.join(repeated_windows(texts), ["id", "text_hash"], "left")
    doc_id = F.when(F.col("id") != -(2**63), F.col("id")).alias("doc_id")
    return marked.select(doc_id, "text", "starts").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
