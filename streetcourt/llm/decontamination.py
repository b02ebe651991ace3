"""Benchmark decontamination: which words of which documents also stand in benchmark items.

An item is known by its windows of ten consecutive words (a shorter item is one window).
Windows of one length are searched together by Wu and Manber's method, over words instead of
letters: a shift table says how far a pair of words can be from the end of any window, so most
positions of a document are never looked at; where a window may end, the pair selects the
bucket of windows that end with it, and comparing the words themselves settles the match.

Items are shipped to the executors in blocks of bounded size, and every document meets every
block.

Defined results for odd rows: a null text has no words; items without words are ignored and
items without an id count as the item "null"; repeated rows are judged one by one; an empty
benchmark contaminates nothing.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetcourt.llm.batches import DOCUMENTS_AT_A_TIME, small_batches

WINDOW_WORDS = 10
#: Benchmark text that is searched at a time, in bytes.
BLOCK_BYTES = 16_000_000

#: Letters A-Z become lower case, and all ASCII characters but letters and digits separate words.
_WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte >= 128 else 32
    for byte in range(256)
)

HIT_SCHEMA = (
    "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
    "contaminated boolean, item_ids array<string>"
)


def words_of(text: str | None) -> list[bytes]:
    """The lower-case words of ``text``."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class WindowSearch:
    """Finds windows of one length, each standing for the items that hold it."""

    def __init__(self, length: int, items_of: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.items_of = items_of
        self.block = min(2, length)
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = defaultdict(list)
        for window in items_of:
            for end in range(self.block, length + 1):
                pair = window[end - self.block : end]
                self.shifts[pair] = min(self.shifts.get(pair, length), length - end)
            self.buckets[window[-self.block :]].append(window)

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(start, items) of every window that occurs in ``words``."""
        length, block, shifts = self.length, self.block, self.shifts
        jump = length - block + 1
        end, last = length, len(words)
        while end <= last:
            pair = tuple(words[end - block : end])
            shift = shifts.get(pair, jump)
            if shift:
                end += shift
                continue
            here = tuple(words[end - length : end])
            for window in self.buckets[pair]:
                if window == here:
                    yield end - length, self.items_of[window]
            end += 1


def searches(items: list[tuple[str, str | None]], window_words: int) -> list[WindowSearch]:
    """One search for each window length among ``items`` (id, text)."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of(text)
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[start : start + length])].add(item_id)
    return [WindowSearch(length, dict(items_of)) for length, items_of in sorted(by_length.items())]


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of about ``block_bytes``."""
    block, size = [], 0
    items = benchmark.select(F.coalesce(F.col(id_column).cast("string"), F.lit("null")), F.col(text_column))
    for item_id, text in items.where(F.col(text_column).isNotNull()).toLocalIterator():
        block.append((item_id, text))
        size += len(text.encode())
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _shipped(benchmark: DataFrame, id_column: str, text_column: str, block_bytes: int) -> list[Broadcast]:
    """The benchmark's blocks, each sent to the executors on its own."""
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(block) for block in _blocks(benchmark, id_column, text_column, block_bytes)]


def _hits(
    batches: Iterator[pa.RecordBatch], text_column: str, blocks: list[Broadcast], window_words: int
) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, set[int], set[str]]]]]:
    """Each batch with, per text, its number of words, the places hit and the items found.

    The search tables of one block exist at a time, and the words of a few texts.
    """
    kept = searches(blocks[0].value, window_words) if len(blocks) == 1 else None
    for batch in small_batches(batches) if kept or not blocks else batches:
        found: list[tuple[int, set[int], set[str]]] = [(0, set(), set()) for _ in range(len(batch))]
        for block in blocks or [None]:
            tables = kept or (searches(block.value, window_words) if block else [])
            for first in range(0, len(batch), DOCUMENTS_AT_A_TIME):
                texts = batch.column(text_column).slice(first, DOCUMENTS_AT_A_TIME).to_pylist()
                for at, text in enumerate(texts, start=first):
                    words = words_of(text)
                    _, hit, items = found[at]
                    found[at] = len(words), hit, items
                    for table in tables:
                        for start, owners in table.matches(words):
                            hit.update(range(start, start + table.length))
                            items |= owners
        yield batch, found


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, item_ids.

    ``n_hit`` counts the words inside occurrences of benchmark windows.  ``items_sha256`` is
    the hash of the sorted, comma-joined ids of the items found.
    """
    blocks = _shipped(benchmark, item_column, text_column, block_bytes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _hits(batches, "text", blocks, window_words):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "doc_id": doc_id,
                        "n_words": n_words,
                        "n_hit": len(hit),
                        "n_items": len(items),
                        "items_sha256": hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
                        "contaminated": bool(hit),
                        "item_ids": sorted(items),
                    }
                    for doc_id, (n_words, hit, items) in zip(batch.column("doc_id").to_pylist(), found, strict=True)
                ],
                schema=_HIT_ARROW,
            )

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(find, HIT_SCHEMA)


_HIT_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("n_items", pa.int64()),
        ("items_sha256", pa.string()),
        ("contaminated", pa.bool_()),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """The rows of ``docs`` without a word inside a benchmark window, with all their columns."""
    blocks = _shipped(benchmark, item_column, text_column, block_bytes)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _hits(batches, text_column, blocks, window_words):
            yield batch.filter(pa.array([not hit for _, hit, _ in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
