"""Scoring texts with a word bigram model and deleted interpolation.

A word's probability mixes two estimates, with weights that depend on how often the word
before it was seen (words are put into frequency buckets):

* word after word: the relative frequency of the pair, over all pairs of the training documents;
* word after class: the probability of the word's class after the class before it, times that of
  the word within its class.  The most frequent words are classes of their own; the others share
  classes by their ending.  This estimate covers pairs and words never seen.

One fold of the training documents is held out of these counts, and expectation-maximisation
finds the weights under which the others predict it best.  All counts and weights come from
every word and pair of the training documents.

Pairs of the most frequent words are counted together with the classes.  The other pair counts
grow with the corpus and stay distributed.  Documents are read in blocks, whose
word pairs are dealt by hash to buckets of bounded size.  A bucket holds every occurrence of its
pairs, so it counts them and scores them at once, and only sums for each document go on.  Counts
of the most frequent words are sent to all tasks.  Pairs with a rarer word are dealt by that word,
which makes its count known in the bucket; if both words are rare, the count of the first is joined.

Defined results for odd rows: a null text is an end token only; repeated rows are scored one by
one; a null doc_id counts as the text "null" when folds are dealt; without any training document
every count is zero; an empty table gives an empty table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetcourt.llm.batches import DOCUMENTS_AT_A_TIME, sized_batches
from streetcourt.llm.durable import durable, shuffles_removed
from streetcourt.llm.words import split_words

FOLDS = 10
HELD_OUT_FOLD = 0
TUNING_FOLD = 1
#: Classes shared by the words that have none of their own; they come first.
SHARED_CLASSES = 24
#: Words whose counts every task holds; the counts of the others are joined.
FREQUENT_WORDS = 200_000
SMOOTHING = 0.1
EM_ROUNDS = 60
#: Word pairs that a task counts at a time.
PAIRS_IN_BUCKET = 3_000_000
#: Frequency buckets of the word before.
LEVELS = 64

END = b"\n"  # white space, so no word equals it
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def tokens_of(text: str | None) -> list[bytes]:
    """The lower-case words of ``text`` and one end token."""
    return [*(text or "").encode().translate(_LOWER).split(), END]


def read_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """``tokens_of`` each text: the distinct tokens, the place of every token among them, and where each text ends."""
    words, which, ends = split_words(pc.ascii_lower(texts))
    tokens = pa.concat_arrays([words.cast(pa.binary()), pa.array([END], pa.binary())])
    return tokens, np.insert(which, ends, len(words)), ends + np.arange(1, len(ends) + 1)


def shared_classes(words: pa.Array) -> np.ndarray:
    """The classes of words that have none of their own: words that end alike share one."""
    endings = pc.binary_slice(words, -2).dictionary_encode()
    classes = [zlib.crc32(ending) % SHARED_CLASSES for ending in endings.dictionary.to_pylist()]
    return np.array(classes, np.int64)[endings.indices.to_numpy()]


def word_hashes(words: pa.Array) -> np.ndarray:
    """64 bits that stand for each word."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def own_classes(train_tokens: int) -> int:
    """How many of the most frequent words get a class of their own."""
    return round(100 * train_tokens ** (1 / 8))


def _with_fold(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    key = F.coalesce(F.col(id_column).cast("string"), F.lit("null")).cast("binary")
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.pmod(F.crc32(key), F.lit(FOLDS)).cast("int").alias("fold"),
        F.col(text_column).alias("text"),
    )


def word_counts(training: DataFrame) -> DataFrame:
    """word, its hash, n (in training documents), tuning (of these, in the tuning fold), kind (shared class)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches):
            words, which, ends = read_tokens(batch.column("text"))
            tuning = np.repeat(batch.column("fold").to_numpy() == TUNING_FOLD, np.diff(ends, prepend=0))
            yield pa.RecordBatch.from_arrays(
                [
                    words,
                    pa.array(np.bincount(which, minlength=len(words))),
                    pa.array(np.bincount(which[tuning], minlength=len(words))),
                    pa.array(shared_classes(words), pa.int32()),
                    pa.array(word_hashes(words).view(np.int64)),
                ],
                names=["word", "n", "tuning", "kind", "hash"],
            )

    counted = training.select("fold", "text").mapInArrow(count, "word binary, n long, tuning long, kind int, hash long")
    return counted.groupBy("word", "kind", "hash").agg(F.sum("n").alias("n"), F.sum("tuning").alias("tuning"))


def frequent_words(counts: DataFrame, most: int = FREQUENT_WORDS) -> list[tuple[bytes, int, int]]:
    """The most frequent words with their counts (in all and in the tuning fold), most frequent first; at most ``most``.

    Words are taken by whole bins of similar counts, so that no task has to sort them all.
    """
    level = F.floor(8 * F.log2("n"))
    lowest, taken = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            break
        lowest = row["level"]
    if lowest is None:
        return []
    found = counts.where(level >= lowest).select("word", "n", "tuning").toArrow()
    words = zip(*(found.column(c).to_pylist() for c in ("word", "n", "tuning")), strict=True)
    return sorted(words, key=lambda word: (-word[1], word[0]))


class Vocabulary:
    """Counts and classes of the most frequent words, the first ``own`` of which have a class each."""

    def __init__(self, words: list[tuple[bytes, int, int]], own: int):
        self.own = [word for word, *_ in words[:own]]
        self.size = SHARED_CLASSES + len(self.own)
        self.words = pa.array([word for word, *_ in words], pa.binary())
        self.counts = np.array([n for _, n, _ in words] or [0], np.float64)
        self.tuning = np.array([n for _, _, n in words] or [0], np.float64)
        self.classes = self._with_own(np.arange(len(words)), shared_classes(self.words)) if words else np.zeros(1, np.int64)

    def _with_own(self, places: np.ndarray, shared: np.ndarray) -> np.ndarray:
        return np.where((places >= 0) & (places < len(self.own)), SHARED_CLASSES + places, shared)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word in the vocabulary (-1: none) and its class."""
        places = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().astype(np.int64)
        return places, self._with_own(places, shared_classes(words))


def _before(which: np.ndarray) -> np.ndarray:
    """The token before each; a text starts after an end token, as the text before it ends with one."""
    return np.concatenate([which[-1:], which[:-1]])


def class_pair_counts(training: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """How often each class follows each class: in all training documents, and in the tuning fold."""
    size = vocabulary.size
    shared = training.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size * size), np.int64)
        for batch in sized_batches(batches):
            words, which, ends = read_tokens(batch.column("text"))
            classes = shared.value.look_up(words)[1][which]
            pairs = _before(classes) * size + classes
            tuning = np.repeat(batch.column("fold").to_numpy() == TUNING_FOLD, np.diff(ends, prepend=0))
            for part, found in enumerate((pairs[~tuning], pairs[tuning])):
                counts[part] += np.bincount(found, minlength=size * size)
        seen = np.flatnonzero(counts.sum(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(counts.sum(0)[seen]), pa.array(counts[1][seen])], names=["pair", "n", "tuning"]
        )

    sums = (
        training.select("fold", "text")
        .mapInArrow(count, "pair long, n long, tuning long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"), F.sum("tuning").alias("tuning"))
    )
    found = sums.toArrow()  # at most classes x classes rows
    total, tuning = np.zeros(size * size), np.zeros(size * size)
    total[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    tuning[found.column("pair").to_numpy()] = found.column("tuning").to_numpy()
    return total.reshape(size, size), tuning.reshape(size, size)


def mixture_weights(estimates: np.ndarray, held_out: np.ndarray, rounds: int = EM_ROUNDS) -> np.ndarray:
    """Weights of the estimates (one per row) that make the held-out counts likeliest."""
    weights = np.full(len(estimates), 1 / len(estimates))
    if held_out.sum() == 0:
        return weights
    for _ in range(rounds):
        parts = weights[:, None] * estimates
        weights = (parts / np.maximum(parts.sum(0), 1e-300) * held_out).sum(1)
        weights = np.maximum(weights / weights.sum(), 1e-6)
        weights /= weights.sum()
    return weights


def _shares(counts: np.ndarray) -> np.ndarray:
    """Each row's relative frequencies; a row without counts stays zero."""
    return counts / np.maximum(counts.sum(-1, keepdims=True), 1)


def class_log_probabilities(total: np.ndarray, tuning: np.ndarray, with_tuning: bool = True) -> np.ndarray:
    """log10 of the probability of each class (column) after each class (row).

    The weights always come from the tuning fold; its counts are left out unless ``with_tuning``.
    """
    size, rest = len(total), total - tuning
    uniform = np.full(size, 1 / size)
    unigram, bigram = _shares(total.sum(0)), _shares(total)
    rest_unigram, rest_bigram = _shares(rest.sum(0)), _shares(rest)
    if not with_tuning:
        total, unigram, bigram = rest, rest_unigram, rest_bigram
    buckets = np.log2(rest.sum(1) + 1).astype(int)
    mixed = np.empty_like(bigram)
    for bucket in np.unique(buckets):
        rows = np.flatnonzero(buckets == bucket)
        cells = (len(rows), size)
        known = [rest_bigram[rows], np.broadcast_to(rest_unigram, cells), np.broadcast_to(uniform, cells)]
        weights = mixture_weights(np.stack([k.ravel() for k in known]), tuning[rows].ravel())
        mixed[rows] = weights[0] * bigram[rows] + weights[1] * unigram + weights[2] * uniform
        unseen = rows[total[rows].sum(1) == 0]
        mixed[unseen] = (weights[1] * unigram + weights[2] * uniform) / max(weights[1] * unigram.sum() + weights[2], 1e-300)
    return np.log10(mixed)


def word_shares(counts: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """For each class (a, b): a word seen n times has probability a * n + b within its class.

    The second result holds for counts without the tuning fold.
    """
    shares = np.zeros((vocabulary.size, 2))
    shares[:, 1] = 1
    rest_shares = shares.copy()
    rest = F.col("n") - F.col("tuning")
    groups = (
        counts.where(~F.col("word").isin(vocabulary.own))
        .groupBy("kind", F.floor(4 * F.log2(rest + 1)).alias("bin"))
        .agg(F.count("*").alias("words"), F.sum("n").alias("n"), F.sum(rest).alias("rest"), F.sum("tuning").alias("tuning"))
        .toPandas()  # a few rows for each shared class
    )
    for kind, rows in groups.groupby("kind"):
        seen = rows["rest"] > 0
        words = rows["words"].to_numpy(float)
        relative = rows["rest"].to_numpy(float) / words / max(rows["rest"].sum(), 1)
        uniform = np.full(len(rows), 1 / (words[seen].sum() + 1))
        weights = mixture_weights(np.stack([relative, uniform]), rows["tuning"].to_numpy(float))
        shares[kind] = weights[0] / max(rows["n"].sum(), 1), weights[1] / (words.sum() + 1)
        rest_shares[kind] = weights[0] / max(rows["rest"].sum(), 1), weights[1] / (words[seen].sum() + 1)
    return shares, rest_shares


class Model:
    """What every task knows: counts of frequent words, class probabilities and the weights of pair counts."""

    def __init__(self, vocabulary: Vocabulary, counts: np.ndarray, transitions: np.ndarray, shares: np.ndarray, whole: float):
        self.vocabulary, self.counts, self.transitions, self.shares, self.whole = vocabulary, counts, transitions, shares, whole
        self.in_class = np.log10(np.maximum(shares[vocabulary.classes, 0] * counts + shares[vocabulary.classes, 1], 1e-300))
        self.base = np.log10((counts + SMOOTHING) / whole)
        self.weights = np.zeros(LEVELS)

    def settle(self, pairs: np.ndarray) -> None:
        """Mix the counts of pairs of words with classes of their own into ``transitions``.

        There a pair of classes is a pair of words, so ``pairs`` has its count already.
        """
        own = slice(SHARED_CLASSES, None)
        n = self.counts[: len(self.vocabulary.own)]
        weight = self.weights[level_of(n)][:, None]
        seen = pairs[own, own] / np.maximum(n, 1)[:, None]
        self.transitions[own, own] = np.log10(weight * seen + (1 - weight) * 10 ** self.transitions[own, own])


def level_of(n: np.ndarray) -> np.ndarray:
    """The frequency bucket of words seen ``n`` times."""
    return np.log2(n + 1).astype(np.uint8)


#: A pair with a rare word: the hash by which it is dealt, the other word, log10 of what is known of
#: its class estimate, the count of the word before (-1: rare too), the second word's shared class
#: (-1: only the first word is rare), and the document's place in its block.
RARE = np.dtype([("key", "u8"), ("other", "u4"), ("chance", "f4"), ("n_before", "f4"), ("kind", "i1"), ("place", "u1")])

_DEALT = pa.schema(
    [
        ("bucket", pa.int64()),
        ("block", pa.int64()),
        *((c, pa.binary()) for c in ("counted", "scored", "low", "high", "times", "place", "ratio", "level", "rare", "before")),
        ("doc_id", pa.list_(pa.int64())),
        ("held_out", pa.list_(pa.bool_())),
        ("sums", pa.list_(pa.float64())),
    ]
)
_DEALT_SCHEMA = (
    "bucket long, block long, counted binary, scored binary, low binary, high binary, times binary, place binary, ratio binary, "
    "level binary, rare binary, before binary, doc_id array<long>, held_out array<boolean>, sums array<double>"
)


def _pair_hash(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = before * np.uint64(0x9E3779B97F4A7C15) + word
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def _deal_block(
    model: Model,
    docs: pa.RecordBatch,
    number: int,
    sizes: np.ndarray,
    known: tuple[np.ndarray, np.ndarray, np.ndarray],
    word: np.ndarray,
    before: np.ndarray,
    buckets: int,
    fit: bool,
) -> pa.RecordBatch:
    """The rows of one block: ``word`` and ``before`` are places in ``known``, the places, classes and hashes of words."""
    places, classes, hashes = (of[word] for of in known)
    places_before, classes_before, hashes_before = (of[before] for of in known)
    fold = docs.column("fold").to_numpy()
    counted = fold != (TUNING_FOLD if fit else HELD_OUT_FOLD)
    scored = ~counted if fit else np.ones(len(fold), bool)
    doc = np.repeat(np.arange(len(docs)), sizes)
    frequent, frequent_before = places >= 0, places_before >= 0
    plain = frequent & frequent_before
    settled = plain & (np.minimum(classes, classes_before) >= SHARED_CLASSES)
    chance = model.transitions[classes_before, classes] + np.where(frequent, model.in_class[places], 0)
    n_before = model.counts[places_before]
    levels = level_of(model.counts)[places_before]
    add = lambda values: np.bincount(doc, values, len(docs))
    sums = np.stack(
        [
            sizes,
            add(frequent),
            add(np.where(frequent, model.base[places], 0)),
            add(np.where(plain, chance + np.where(settled, 0, np.log10(1 - model.weights)[levels]), 0)),
        ]
    )
    # Buckets are ranges of keys, so one sort puts pairs into buckets and equal pairs side by side.
    dealt = np.flatnonzero(~settled)
    keys = np.where(frequent, hashes_before, hashes)
    keys[plain] = _pair_hash(hashes_before[plain], hashes[plain])
    dealt = dealt[np.argsort(keys[dealt])]
    pairs, others = dealt[plain[dealt]], dealt[~plain[dealt]]
    first = np.flatnonzero(np.diff(keys[pairs], prepend=~keys[pairs[:1]]))
    one = pairs[first]
    ratio = (model.weights / (1 - model.weights) if not fit else np.ones(LEVELS))[levels[one]]
    ratio = ratio / np.maximum(n_before[one], 1) * np.exp(-np.log(10) * chance[one])
    rare = np.zeros(len(others), RARE)
    rare["key"], rare["chance"], rare["place"] = keys[others], chance[others], doc[others]
    rare["other"] = np.where(frequent[others], hashes[others], hashes_before[others]) & np.uint64(0xFFFFFFFF)
    rare["n_before"] = np.where(frequent_before[others], n_before[others], -1)
    rare["kind"] = np.where(frequent[others], -1, classes[others])
    both = others[~frequent[others] & ~frequent_before[others]]

    ends = lambda at: np.searchsorted(_bucket_of(keys[at], buckets), np.arange(buckets + 1))
    cut = lambda values, kind, ends: [values[i:j].astype(kind).tobytes() for i, j in pairwise(ends)]
    of_one, of_pairs, of_others = ends(one), ends(pairs), ends(others)
    columns = [
        range(buckets),
        [number] * buckets,
        [counted.tobytes()] * buckets,
        [scored.tobytes()] * buckets,
        cut(keys[one], np.uint32, of_one),
        cut(keys[one] >> np.uint64(32), np.uint16, of_one),
        cut(np.diff(first, append=len(pairs)), np.uint32, of_one),
        cut(doc[pairs], np.uint8, of_pairs),
        cut(ratio, np.float32, of_one),
        cut(levels[one], np.uint8, of_one) if fit else [b""] * buckets,
        cut(rare, RARE, of_others),
        cut(hashes_before[both], np.uint64, ends(both)),
        [docs.column("doc_id").to_pylist(), *[None] * (buckets - 1)],
        [(fold == HELD_OUT_FOLD).tolist(), *[None] * (buckets - 1)],
        [sums.ravel(), *[None] * (buckets - 1)],
    ]
    rows = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _DEALT, strict=True)], schema=_DEALT)
    used = (np.diff(of_pairs) > 0) | (np.diff(of_others) > 0)
    used[0] = True  # it has the sums
    return rows.filter(pa.array(used))


def deal_pairs(texts: DataFrame, model: Model, buckets: int, fit: bool = False) -> DataFrame:
    """The word pairs of each block of documents, packed into one row for each bucket.

    Pairs of two words with classes of their own are the most frequent ones.  They are settled
    at once and not dealt, so no bucket has to hold all their occurrences.  To ``fit`` weights,
    only the tuning fold is scored, by counts of the others.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in sized_batches(batches):
            words, which, ends = read_tokens(batch.column("text"))
            known = (*shared.value.vocabulary.look_up(words), word_hashes(words))
            before, ends = _before(which), np.concatenate([[0], ends])
            for first in range(0, len(batch), DOCUMENTS_AT_A_TIME):
                docs = batch.slice(first, DOCUMENTS_AT_A_TIME)
                bounds = ends[first : first + len(docs) + 1]
                here = slice(bounds[0], bounds[-1])
                yield _deal_block(shared.value, docs, number, np.diff(bounds), known, which[here], before[here], buckets, fit)
                number += 1

    return texts.mapInArrow(deal, _DEALT_SCHEMA)


def _times(keys: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """For each key, how many of its occurrences are counted."""
    _, which = np.unique(keys, return_inverse=True)
    return np.bincount(which, counted).astype(float)[which]


class Bucket:
    """The pairs of one bucket, from all blocks, with their counts."""

    def __init__(self, rows: pa.Table, model: Model):
        read = lambda name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
        sizes = lambda name, kind: [len(v) // np.dtype(kind).itemsize for v in rows.column(name).to_pylist()]
        first = np.arange(len(rows)) * DOCUMENTS_AT_A_TIME
        flags = lambda name: np.frombuffer(b"".join(v.ljust(DOCUMENTS_AT_A_TIME, b"\0") for v in rows.column(name).to_pylist()), bool)
        counted, scored = flags("counted"), flags("scored")

        self.place = np.repeat(first, sizes("place", "u1")) + read("place", "u1")
        keys = read("high", "u2").astype(np.uint64) << np.uint64(32) | read("low", "u4")
        pair = np.repeat(np.arange(len(keys), dtype=np.int32), read("times", "u4"))
        self.scored = scored[self.place]
        _, same = np.unique(keys, return_inverse=True)  # blocks list a pair once each
        times = np.bincount(same[pair], counted[self.place], len(keys))
        self.ratio = (read("ratio", "f4") * times[same])[pair]
        self.level = read("level", "u1")[pair] if any(rows.column("level").to_pylist()) else None

        rare = read("rare", RARE)
        self.rare_place = np.repeat(first, sizes("rare", RARE)) + rare["place"]
        self.rare_scored = scored[self.rare_place]
        known = counted[self.rare_place]
        self.second = rare["kind"] >= 0
        _, key = np.unique(rare["key"], return_inverse=True)
        self.n = np.bincount(key, known & self.second).astype(float)[key]
        self.seen = _times(key.astype(np.uint64) << np.uint64(33) | self.second.astype(np.uint64) << np.uint64(32) | rare["other"], known)
        slope, floor = model.shares[np.maximum(rare["kind"], 0)].T
        self.chance = 10 ** rare["chance"].astype(float) * np.where(self.second, slope * self.n + floor, 1)
        self.both = self.second & (rare["n_before"] < 0)
        self.n_before = np.where(self.second, np.maximum(rare["n_before"], 0), self.n)


def _binned(level: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """One number for a frequency bucket and how much likelier the pair counts make a word than its class does."""
    step = np.where(ratio > 0, np.round(8 * np.log2(np.maximum(ratio, 1e-30))), -1000).astype(np.int64)
    return level.astype(np.int64) * 4096 + step + 2048


def own_pair_bins(model: Model, total: np.ndarray, tuning: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bins of the pairs of words with classes of their own, and how often the tuning fold has them."""
    own = slice(SHARED_CLASSES, None)
    n, found = model.counts[: len(model.vocabulary.own), None], tuning[own, own]
    ratio = (total - tuning)[own, own] / np.maximum(n, 1) / 10 ** model.transitions[own, own]
    return _binned(np.broadcast_to(level_of(n), found.shape), ratio)[found > 0], found[found > 0]


def fit_pair_weights(texts: DataFrame, model: Model, tokens: int, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each frequency bucket of the word before, the weight of the pair counts, fitted on all pairs of the tuning fold.

    ``pairs`` are the class pair counts, in all training documents and in the tuning fold.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def compare(rows: pa.Table) -> pa.Table:
        found = Bucket(rows, shared.value)
        told = found.rare_scored & ~found.both
        ratio = np.append(found.ratio[found.scored], (found.seen / np.maximum(found.n_before, 1) / found.chance)[told])
        level = np.append([] if found.level is None else found.level[found.scored], level_of(found.n_before[told]))
        bins, n = np.unique(_binned(level, ratio), return_counts=True)
        return pa.table({"bin": bins, "n": n})

    with shuffles_removed(texts.sparkSession):
        dealt = deal_pairs(texts, model, -(-tokens // PAIRS_IN_BUCKET) or 1, fit=True)
        compared = dealt.groupBy("bucket").applyInArrow(compare, "bin long, n long")
        bins = compared.groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    own_bins, own_n = own_pair_bins(model, *pairs)
    level, step = np.divmod(np.append(bins.column("bin").to_numpy(), own_bins), 4096)
    n, ratio = np.append(bins.column("n").to_numpy(), own_n).astype(float), np.where(step == 1048, 0, 2 ** ((step - 2048) / 8))
    weights = np.zeros(LEVELS)
    for known in np.unique(level[level > 0]):
        at = level == known
        weights[known] = mixture_weights(np.stack([ratio[at], np.ones(at.sum())]), n[at])[0]
    seen = np.flatnonzero(weights)
    if len(seen):  # words may be more frequent, or of other buckets, once the tuning fold counts too
        weights[1:] = np.interp(np.arange(1, LEVELS), seen, weights[seen])
    return weights


def score_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", most_frequent: int = FREQUENT_WORDS
) -> DataFrame:
    """One row per document with its log10 probability under a model of the training folds.

    Columns: doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (a unigram model with additive smoothing) and score.
    """
    spark = docs.sparkSession
    texts = _with_fold(docs, id_column, text_column)
    training = texts.where(F.col("fold") != HELD_OUT_FOLD)
    counts = durable(word_counts(training))
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = Vocabulary(frequent_words(counts, most_frequent), own_classes(train_tokens))
    pairs = class_pair_counts(training, vocabulary)
    shares, rest_shares = word_shares(counts, vocabulary)
    whole = train_tokens + SMOOTHING * (distinct + 1)
    rest = Model(vocabulary, vocabulary.counts - vocabulary.tuning, class_log_probabilities(*pairs, with_tuning=False), rest_shares, whole)
    model = Model(vocabulary, vocabulary.counts, class_log_probabilities(*pairs), shares, whole)
    model.weights = fit_pair_weights(training, rest, train_tokens, pairs)
    model.settle(pairs[0])
    shared = spark.sparkContext.broadcast(model)

    def score(rows: pa.Table) -> pa.Table:
        model = shared.value
        found = Bucket(rows, model)
        add = lambda place, values: np.bincount(place, values, len(rows) * DOCUMENTS_AT_A_TIME).reshape(len(rows), -1)
        weight = model.weights[level_of(found.n_before)]
        mixed = np.log10(weight * found.seen / np.maximum(found.n_before, 1) + (1 - weight) * found.chance)
        scores = add(found.place, np.log10(1 + found.ratio)) + add(found.rare_place, np.where(found.both, 0, mixed))
        base = add(found.rare_place, np.where(found.second, np.log10((found.n + SMOOTHING) / model.whole), 0))
        known = add(found.rare_place, found.second & (found.n > 0))
        both = found.both
        ends = np.searchsorted(found.rare_place[both] // DOCUMENTS_AT_A_TIME, np.arange(len(rows) + 1))
        before = np.frombuffer(b"".join(rows.column("before").to_pylist()), np.int64)
        open_pairs = pa.StructArray.from_arrays(
            [before, found.rare_place[both] % DOCUMENTS_AT_A_TIME, found.seen[both], found.chance[both]],
            names=["hash", "place", "seen", "chance"],
        )
        return pa.table(
            {
                "block": rows.column("block"),
                "scores": pa.array([r.astype(np.float32).tobytes() for r in scores], pa.binary()),
                "base": pa.array([r.tobytes() for r in base], pa.binary()),
                "known": pa.array([r.astype(np.uint32).tobytes() for r in known], pa.binary()),
                "open": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), open_pairs),
                **{c: rows.column(c) for c in ("doc_id", "held_out", "sums")},
            }
        )

    def add_up(rows: pa.Table) -> pa.Table:
        own = next(row for row in rows.select(["doc_id", "held_out", "sums"]).to_pylist() if row["doc_id"] is not None)
        size = len(own["doc_id"])
        total = lambda name, kind: sum(np.frombuffer(v, kind)[:size].astype(float) for v in rows.column(name).to_pylist())
        tokens, known, base, scores = np.array(own["sums"]).reshape(4, size)
        return pa.table(
            {
                "block": np.repeat(rows.column("block")[0].as_py(), size),
                "place": np.arange(size),
                "doc_id": pa.array(own["doc_id"], pa.int64()),
                "held_out": pa.array(own["held_out"], pa.bool_()),
                "n_tokens": tokens.astype(np.int64),
                "n_known": (known + total("known", np.uint32)).astype(np.int64),
                "base_score": base + total("base", np.float64),
                "score": scores + total("scores", np.float32),
            }
        )

    scored = durable(
        deal_pairs(texts, model, -(-train_tokens // PAIRS_IN_BUCKET) or 1)
        .groupBy("bucket")
        .applyInArrow(
            score,
            "block long, scores binary, base binary, known binary, "
            "open array<struct<hash: long, place: long, seen: double, chance: double>>, "
            "doc_id array<long>, held_out array<boolean>, sums array<double>",
        )
    )
    each = scored.drop("open").groupBy("block").applyInArrow(
        add_up,
        "block long, place long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double",
    )
    n_before = F.coalesce("n", F.lit(0))
    weight = F.element_at(F.lit(model.weights.tolist()), F.floor(F.log2(n_before + 1)).cast("int") + 1)
    mixed = F.log10(weight * F.col("seen") / F.greatest(n_before, F.lit(1)) + (1 - weight) * F.col("chance"))
    rest_scores = (
        scored.select("block", F.inline("open"))
        .join(counts.select("hash", "n"), "hash", "left")
        .groupBy("block", "place")
        .agg(F.sum(mixed).alias("rest_score"))
    )
    return each.join(rest_scores, ["block", "place"], "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("score") + F.coalesce("rest_score", F.lit(0.0))).alias("score"),
    )
