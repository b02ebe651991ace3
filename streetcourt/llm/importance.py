"""Importance resampling: the documents that look most like a target corpus.

Every word falls into one of a fixed number of buckets.  A bucket's gain is the logarithm of how
much likelier it is in the target corpus than in the documents, and a document's weight is the sum
of its words' gains, looked up in one array.  Adding Gumbel noise to the weights and keeping the
highest sums draws documents without replacement, each in proportion to its weight's exponential.

The lowest sum that is still drawn is found without sorting all documents.  A quantile sketch gives
a bracket around it; exact counts of the documents above and inside prove that it holds the cutoff,
or the next wider one is taken; only the documents inside are sorted.

Defined results for odd rows: a null or blank text has no features and weighs 0; rows without a
doc_id are drawn like others and come last among ties; repeated rows get the same noise and are
drawn one by one; with no document long enough, or none to draw, every rank is null; an empty
target corpus makes rare buckets gain; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetcourt.llm.durable import durable
from streetcourt.llm.ordering import numbered

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
#: Gains and noise are rounded down to thousandths.
SCALE = 1_000
#: The quantile sketch errs by at most one document in so many.
SKETCH_ACCURACY = 10_000
#: Text that is cut into words at a time, in bytes.
PIECE_BYTES = 1 << 20
LOWEST, HIGHEST = -(2**63), 2**63 - 1
#: Words are runs of ASCII letters and digits and of all other characters; A-Z become a-z.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def word_buckets(text: bytes | None, buckets: int) -> Iterator[np.ndarray]:
    """The bucket of every word of ``text``, a piece of the text at a time."""
    data = (text or b"").translate(LETTERS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        yield np.fromiter(map(crc32, words), np.int64, len(words)) % buckets
        start = end


def bucket_counts(texts: DataFrame, text_column: str, buckets: int) -> np.ndarray:
    """How many words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found in word_buckets(text.as_py(), buckets):
                    total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array(total)], names=["bucket", "n"])

    sums = texts.select(F.col(text_column).cast("binary")).mapInArrow(count, "bucket int, n long")
    counts = np.zeros(buckets, np.int64)
    for row in sums.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, from its counts in both corpora, every bucket seen once more."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array(
        [floor(SCALE * log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def weights(docs: DataFrame, gains: np.ndarray, id_column: str, text_column: str) -> DataFrame:
    """One row per document: doc_id, n_features, weight."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, sums = [], []
            for text in batch.column("text"):
                found = 0, 0
                for buckets in word_buckets(text.as_py(), len(gains)):
                    found = found[0] + len(buckets), found[1] + int(gains[buckets].sum())
                features.append(found[0])
                sums.append(found[1])
            arrays = [batch.column("doc_id"), pa.array(features, pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_features", "weight"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    return texts.mapInArrow(weigh, "doc_id long, n_features long, weight long")


def bracket(scores: DataFrame, wanted: int, rows: int) -> tuple[int, int, int]:
    """(low, high, above): the ``wanted``-th highest of ``rows`` scores lies from low to high, and ``above`` are higher.

    Each pair of quantiles is farther from the wanted one than the last.  They come from one
    pass; a pair counts only once exact counts have shown that the wanted score is between them.
    """
    share = 1 - wanted / rows
    margins = [2 / SKETCH_ACCURACY * 8**step for step in range(5)]
    points = [min(max(share + side * margin, 0.0), 1.0) for margin in margins for side in (-1, 1)]
    found = scores.agg(F.percentile_approx("score", points, SKETCH_ACCURACY)).first()[0]
    for low, high in [*zip(found[::2], found[1::2], strict=True), (LOWEST, HIGHEST)]:
        above, inside = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            return low, high, above
    raise ValueError(f"{wanted} of {rows} scores cannot be drawn")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, rank (1 for the highest score drawn).

    ``percent`` of the documents with at least ``least_words`` words are drawn; the others have
    no rank.
    """
    gains = bucket_gains(bucket_counts(docs, text_column, buckets), bucket_counts(target, text_column, buckets))
    noise_hash = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-SCALE * F.log(-F.log((noise_hash.cast("double") + 0.5) / 2**32)))
    scored = durable(
        weights(docs, gains, id_column, text_column)
        .withColumn("score", F.col("weight") + noise)
        .withColumn("row", F.monotonically_increasing_id())
    )
    long_enough = scored.where(F.col("n_features") >= least_words)
    rows = long_enough.count()
    wanted = rows * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(*columns, undrawn)
    low, high, above = bracket(long_enough, wanted, rows)
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    inside = numbered(long_enough.where(F.col("score").between(low, high)), *order)
    last = inside.where(F.col("place") == wanted - above - 1).first()

    def position(score: object, doc_id: object, row: object) -> object:
        return F.struct((-score).alias("a"), F.coalesce(doc_id, F.lit(HIGHEST)).alias("b"), row.alias("c"))

    cutoff = position(F.lit(last["score"]), F.lit(last["doc_id"]).cast("long"), F.lit(last["row"]).cast("long"))
    drawn = (F.col("n_features") >= least_words) & (position(F.col("score"), F.col("doc_id"), F.col("row")) <= cutoff)
    ranked = numbered(scored.where(drawn), *order).select(*columns, (F.col("place") + 1).alias("rank"))
    return ranked.union(scored.where(~drawn).select(*columns, undrawn))
