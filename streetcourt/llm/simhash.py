"""SimHash near-duplicates: documents whose fingerprints differ in a few bits.

A fingerprint bit is set when most of the document's word shingles have it set in their hash.
Pairs of close fingerprints are found by the general pigeonhole principle.  The 64 bits are
split into partitions, bits that vary together sharing one, and partition *i* gets a threshold
t_i, where the thresholds add up to ``distance - partitions + 1``.  Two fingerprints within
``distance`` bits then differ in at most t_i bits of some partition *i*, so looking up every
partition's value with up to t_i bits flipped finds them all.  Dynamic programming picks the
thresholds for which lookups and expected candidates cost least; each candidate is verified.

Copies share a fingerprint and are looked up once.

Defined results for odd rows: a null or blank text has fingerprint zero and links like any
other; repeated rows share a component; rows without a doc_id never name a component that has
one with it; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb, exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetcourt.llm.batches import small_batches
from streetcourt.llm.components import connected_components
from streetcourt.llm.durable import durable
from streetcourt.llm.exact_dedup import known_id

BITS = 64
SHINGLE_WORDS = 3
DISTANCE = 2
HASH_SEED = 42
MOST_PARTITIONS = 4

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of ``text`` as an unsigned 64-bit number."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i : len(words) - width + 1 + i] for i in range(width)), strict=True))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=HASH_SEED), shingles), "<u8", len(words) - width + 1)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(majority, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str, text_column: str) -> DataFrame:
    """One row per document: doc_id, fingerprint (the 64 bits as a signed long), text_hash."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
            bits = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), bits, batch.column("text_hash")], names=["doc_id", "fingerprint", "text_hash"]
            )

    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).alias("text"),
        F.xxhash64(text_column).alias("text_hash"),
    )
    return texts.mapInArrow(compute, "doc_id long, fingerprint long, text_hash long")


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set, as a 64 x 64 matrix over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        cells = pa.array(range(BITS * BITS), pa.int32())
        yield pa.RecordBatch.from_arrays([cells, pa.array(total.ravel())], names=["cell", "n"])

    sums = prints.select("fingerprint").mapInArrow(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    together = np.zeros(BITS * BITS)
    for row in sums.collect():
        together[row["cell"]] = row["n"]
    return together.reshape(BITS, BITS)


def group_bits(together: np.ndarray, rows: int, partitions: int) -> list[list[int]]:
    """The bits in groups of equal size, each grown from bits that vary together."""
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, groups = set(range(BITS)), []
    for i in range(partitions):
        size = BITS // partitions + (i < BITS % partitions)
        group = [max(left, key=lambda b: related[b, sorted(left)].max())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: related[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def close_share(bits: list[int], together: np.ndarray, rows: int, threshold: int) -> float:
    """Expected share of pairs that differ in at most ``threshold`` of ``bits``.

    The mean and variance of the distance follow from the counts of single bits and pairs of
    bits; a beta-binomial distribution with these moments gives the share.
    """
    if threshold < 0:
        return 0.0
    n, one = len(bits), np.diag(together)[bits] / max(rows, 1)
    both = together[np.ix_(bits, bits)] / max(rows, 1)
    neither = 1 - one[:, None] - one[None, :] + both
    first_only = one[:, None] - both
    differ = 2 * one * (1 - one)
    differ_both = 2 * (both * neither + first_only * first_only.T)
    np.fill_diagonal(differ_both, differ)
    mean = min(max(differ.sum(), 1e-6), n - 1e-6)
    variance = max(differ_both.sum() - differ.sum() ** 2, 1e-9)
    p = mean / n
    excess = (variance / (n * p * (1 - p)) - 1) / max(n - 1, 1)
    if excess <= 1e-6:
        return float(sum(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(threshold + 1)))
    a, b = p * (1 / min(excess, 0.999) - 1), (1 - p) * (1 / min(excess, 0.999) - 1)
    return float(sum(exp(log(comb(n, k)) + _log_beta(k + a, n - k + b) - _log_beta(a, b)) for k in range(threshold + 1)))


def _log_beta(x: float, y: float) -> float:
    return lgamma(x) + lgamma(y) - lgamma(x + y)


def allocate(together: np.ndarray, rows: int, distance: int, most_partitions: int = MOST_PARTITIONS) -> list[tuple[list[int], int]]:
    """The (bits, threshold) of each partition that is looked up, at the least expected cost.

    Costs are rows: one for each lookup or indexed value, and one for each candidate pair.
    """
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for partitions in range(1, most_partitions + 1):
        groups = group_bits(together, rows, partitions)
        total = distance - partitions + 1
        # cheapest[s]: cost and thresholds of the partitions so far whose thresholds add up to s
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in groups:
            following: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in cheapest.items():
                for threshold in range(-1, distance + 1):
                    lookups = sum(comb(len(bits), k) for k in range(threshold + 1))
                    candidates = rows**2 / 2 * close_share(bits, together, rows, threshold)
                    new = cost + rows * (lookups + (threshold >= 0)) + candidates
                    at = spent + threshold
                    if new < following.get(at, (float("inf"),))[0]:
                        following[at] = (new, [*chosen, threshold])
            cheapest = following
        if total in cheapest and cheapest[total][0] < best[0]:
            cost, chosen = cheapest[total]
            best = (cost, [(bits, t) for bits, t in zip(groups, chosen, strict=True) if t >= 0])
    return best[1]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    """A signed 64-bit number with ``bits`` set."""
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_pairs(prints: DataFrame, partitions: list[tuple[list[int], int]], distance: int) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints in ``prints`` that differ in at most ``distance`` bits."""

    def values(flipped: bool) -> Column:
        """(partition, value of its bits) of a fingerprint, with up to its threshold of bits flipped."""
        return F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("partition"),
                        F.col("fingerprint").bitwiseAND(F.lit(_mask(bits))).bitwiseXOR(F.lit(_mask(flip))).alias("value"),
                    )
                    for i, (bits, threshold) in enumerate(partitions)
                    for k in range(threshold * flipped + 1)
                    for flip in combinations(bits, k)
                ]
            )
        )

    indexed = prints.select(values(False).alias("at"), F.col("fingerprint").alias("a")).select("at.*", "a")
    lookups = prints.select(values(True).alias("at"), F.col("fingerprint").alias("b")).select("at.*", "b")
    candidates = indexed.join(lookups, ["partition", "value"]).where("a < b")
    return candidates.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).select("a", "b").distinct()


def _linked(docs: DataFrame, shingle_words: int, distance: int, id_column: str, text_column: str) -> DataFrame:
    """One row per document: doc_id, fingerprint, text_hash, its component's root fingerprint and component_id."""
    prints = durable(fingerprints(docs, shingle_words, id_column, text_column))
    distinct = durable(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    rows = distinct.count()
    partitions = allocate(bit_counts(distinct), rows, distance)
    roots = connected_components(close_pairs(distinct, partitions, distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(firsts, "root").select("fingerprint", "component_id", "root")
    return prints.join(components, "fingerprint")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id, text_hash.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id that links lead to.
    """
    return _linked(docs, shingle_words, distance, id_column, text_column).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "text_hash",
    )


def keep_one_of_each(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: of each component the smallest doc_id.

    Of a component without any doc_id one text stays.
    """
    linked = _linked(docs, shingle_words, distance, id_column, text_column)
    first = linked.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    survivors = (
        first.groupBy("root", known_id("component_id").alias("id")).agg(F.min("text_hash").alias("text_hash")).drop("root")
    )
    rows = docs.select(
        F.struct("*").alias("row"), known_id(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )
    repeats = Window.partitionBy("id", "text_hash").orderBy("id")  # as the join deals the rows out
    return (
        rows.join(survivors, ["id", "text_hash"], "left_semi")
        .withColumn("repeat", F.row_number().over(repeats))
        .where("repeat = 1")
        .select("row.*")
    )
