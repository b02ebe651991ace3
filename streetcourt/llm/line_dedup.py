"""Removing passages of several lines that other documents already have.

A rolling hash over every two neighbouring lines tells where text recurs.  Chunks are defined by it:
a chunk starts and ends where the recurrence does, so text inserted before or after a shared
passage does not hide it.  Of each two neighbouring lines that occur again, the first occurrence stays
(smallest doc_id, then first place), and chunks made of later occurrences are removed.  The text of
all lines with the same hash is compared byte by byte before anything goes; lines whose hash stands
for different texts stay.

Everything here is a DataFrame expression.

Defined results for odd rows: a null text has no lines and stays null; a null doc_id comes
before all others; rows that repeat both doc_id and text are one document and are treated
alike; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetcourt.llm.durable import durable

DOCUMENT = ("doc_id", "text_hash")
#: Hashes that stand for several texts are sent to all tasks up to this number; there are hardly any.
FEW_HASHES = 1_000_000


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text")
    )


def _joined(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``texts`` with the columns of ``found``, which has at most one row for each document."""
    other = found.withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    return texts.join(other, texts["doc_id"].eqNullSafe(other["id"]) & (texts["text_hash"] == other["hash"]), how).drop("id", "hash")


def repeated_pairs(texts: DataFrame) -> DataFrame:
    """(doc_id, text_hash, place, pair, again) of every two neighbouring lines whose hash recurs.

    ``place`` counts the first of both lines from 0; ``again`` is false at the first occurrence.
    """
    hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    rolling = F.zip_with(F.slice("hashes", 1, F.size("hashes") - 1), F.slice("hashes", 2, F.size("hashes")), lambda a, b: F.xxhash64(a, b))
    several = texts.select(*DOCUMENT, hashes.alias("hashes")).where(F.size("hashes") > 1)
    pairs = several.select(*DOCUMENT, F.posexplode(rolling).alias("place", "pair"))
    occurrence = F.struct(*DOCUMENT, "place")
    recurring = pairs.groupBy("pair").agg(F.min(occurrence).alias("first"), F.count("*").alias("times")).where("times > 1")
    return pairs.join(recurring, "pair").select(*DOCUMENT, "place", "pair", (occurrence != F.col("first")).alias("again"))


def _ambiguous(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """The hashes in ``repeated`` that stand for more than one text."""
    places = repeated.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("place", "pair")).alias("places"))
    lines = F.split("text", "\n")
    held = _joined(texts, places, "inner").withColumn("lines", lines)
    both = held.select(F.explode(F.transform("places", lambda p: F.struct(p["pair"].alias("pair"), F.slice("lines", p["place"] + 1, 2).alias("both")))))
    return both.select("col.*").distinct().groupBy("pair").agg(F.count("*").alias("texts")).where("texts > 1").select("pair")


def drop_repeated_chunks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed (lines) and the text that is left."""
    texts = _texts(docs, id_column, text_column)
    repeated = durable(repeated_pairs(texts))
    ambiguous = durable(_ambiguous(texts, repeated))
    if ambiguous.count() <= FEW_HASHES:  # spares the shuffle by hash, in which frequent lines meet in one task
        ambiguous = F.broadcast(ambiguous)
    gone = (
        repeated.where("again")
        .join(ambiguous, "pair", "left_anti")
        .groupBy(*DOCUMENT)
        .agg(F.collect_set("place").alias("places"))
        .select(*DOCUMENT, F.array_distinct(F.concat("places", F.transform("places", lambda p: p + 1))).alias("gone"))
    )
    lines = F.split("text", "\n")
    n_lines = F.coalesce(F.size(lines), F.lit(0)).cast("long")
    n_removed = F.coalesce(F.size("gone"), F.lit(0)).cast("long")

    def stays(line: Column, place: Column) -> Column:
        return ~F.array_contains("gone", place)

    left = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    return _joined(texts, gone, "left").select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(n_lines).alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(n_removed).alias("n_removed"),
        left.alias("text"),
    )
