"""Exact duplicates: texts that are equal once all white space is removed.

Rows are grouped by the 128-bit MD5 of the squeezed text.  The grouping key also holds the
squeezed text itself, so Spark compares bytes inside each hash group.  Where two texts share a
hash, their rows find their groups by the text too, so texts that merely collide never merge.
Everything here is a DataFrame expression.

Defined results for odd rows: a null text counts as empty; a null ``doc_id`` never beats a
known one; rows that repeat both ``doc_id`` and text are copies of each other and only one
of them stays; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetcourt.llm.durable import durable

WHITE_SPACE = " \t\n\x0b\x0c\r"


def squeeze(text: Column) -> Column:
    """``text`` without its ASCII white space; null gives an empty string."""
    return reduce(
        lambda rest, space: F.replace(rest, F.lit(space), F.lit("")),
        WHITE_SPACE,
        F.coalesce(text, F.lit("")),
    )


def known_id(id_column: str) -> Column:
    """The id as a number, with the smallest number standing for null, so that rows join on it."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))


def _hashed(docs: DataFrame, id_column: str, text_column: str, *more: Column) -> DataFrame:
    """One row per document: id, length of the original text, squeezed text and its hashes."""
    squeezed = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.char_length(text_column), F.lit(0)).alias("n_chars"),
        squeeze(F.col(text_column)).alias("squeezed"),
        *more,
    )
    return squeezed.withColumns({"md5": F.md5("squeezed"), "text_sha256": F.sha2("squeezed", 256)})


def _grouped(rows: DataFrame) -> DataFrame:
    """One row per distinct squeezed text: its hashes, keep_id, keep_chars and group_size.

    The longest original text stays, then the smallest id.  Each map task sends a text once
    however many copies it read, so a text that fills a third of the table stays cheap.
    """
    best_first = F.struct((-F.col("n_chars")).alias("shorter"), F.isnull("doc_id").alias("unknown"), "doc_id")
    return (
        rows.groupBy("md5", "squeezed")
        .agg(F.min(best_first).alias("best"), F.count("*").alias("group_size"))
        .select("md5", "squeezed", F.col("best.doc_id").alias("keep_id"), (-F.col("best.shorter")).alias("keep_chars"), "group_size")
    )


def _by_text(rows: DataFrame, judge: Callable[[DataFrame, DataFrame, list[str]], DataFrame]) -> DataFrame:
    """``judge(rows, groups, keys)``, where ``keys`` tell to which group of equal texts a row belongs.

    A hash that stands for one text is key enough.  The rows of hashes that several texts share,
    if there are any, are grouped again and matched by the texts themselves.
    """
    groups = durable(_grouped(rows).drop("squeezed"))
    shared = durable(groups.groupBy("md5").agg(F.count("*").alias("texts")).where("texts > 1").select("md5"))
    if shared.isEmpty():
        return judge(rows, groups, ["md5"])
    alone = judge(rows.join(shared, "md5", "left_anti"), groups, ["md5"])
    unsure = rows.join(shared, "md5", "left_semi")
    return alone.union(judge(unsure, _grouped(unsure), ["md5", "squeezed"]))


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Rows are joined to the groups by text alone: both sides are then shuffled for the join
    itself, which lets adaptive execution split the partition of a hot text.
    """

    def judge(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
        repeats = Window.partitionBy(*keys, "doc_id").orderBy(F.desc("n_chars"))
        marked = rows.select(*keys, "doc_id", "n_chars", "text_sha256").withColumn("repeat", F.row_number().over(repeats))
        kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
        return marked.join(groups, keys).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")

    return _by_text(_hashed(docs, id_column, text_column), judge)


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""

    def judge(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
        same = [*keys, "id", "n_chars"]
        survivors = groups.select(*keys, known_id("keep_id").alias("id"), F.col("keep_chars").alias("n_chars"))
        repeats = Window.partitionBy(*same).orderBy("id")  # as the join deals the rows out
        return (
            rows.select(*keys, known_id("doc_id").alias("id"), "n_chars", "row")
            .join(survivors, same, "left_semi")
            .withColumn("repeat", F.row_number().over(repeats))
            .where("repeat = 1")
            .select("row.*")
        )

    return _by_text(_hashed(docs, id_column, text_column, F.struct("*").alias("row")), judge)
