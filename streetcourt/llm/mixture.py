"""Mixing sources to target weights, by Sainte-Laguë apportionment of equal blocks of words.

Every source has a weight, and the mix is as long as all documents together.  A source never
repeats more than ``most_repeats`` times; what it cannot fill goes to the others by weight.

The documents of a source are dealt to shards of bounded size and stand there in a seeded random
order, cut into blocks of equally many words.  The blocks of the whole mix are dealt to the shards by
highest quotients (a shard's target over 2 * its blocks so far + 1), which gives each a whole
number of blocks.  A shard takes all its blocks as often as this number allows, and the rest from a
seeded starting block onwards, so nearly all documents are taken whole.

Blocks are counted and never listed, so short blocks cost nothing.

Defined results for odd rows: a null or blank text has no words and takes none; documents without
a source form a source of their own, the last one; repeated rows are taken one by one; rows that
share their doc_id also share their shard; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetcourt.llm.durable import durable
from streetcourt.llm.ordering import numbered, with_columns_of

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEED = 2024
BLOCK_WORDS = 16
#: A shard holds about so many words, each document counting one more.
SHARD_WORDS = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"


def with_targets(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: their shares of all words by weight, none above its limit.

    Sources above their limit stop there and the rest is shared anew, until none is above.  Only
    the words for each unit of weight reach the driver.
    """
    limit = F.lit(most_repeats) * F.col("source_size")
    level, before = 0.0, -1
    while True:
        above = limit <= F.lit(level) * F.col("weight")
        stopped, left, open_weight = sources.agg(
            F.count_if(above),
            F.sum("source_size") - F.coalesce(F.sum(F.when(above, limit)), F.lit(0)),
            F.sum(F.when(~above, F.col("weight"))),
        ).first()
        if stopped == before or not open_weight:
            return sources.withColumn("target", F.least(limit.cast("double"), F.lit(level) * F.col("weight")))
        level, before = left / open_weight, stopped


def apportion(parts: DataFrame, seats: int) -> DataFrame:
    """``parts`` (number, shard, weight) with ``quota``: ``seats`` seats dealt by highest quotients.

    By this method a part gets its weight over some divisor, rounded.  The divisors at which all
    parts together get too few and too many seats are known beforehand, so only about one
    quotient for each part is put in order.
    """
    total, count = parts.agg(F.sum("weight"), F.count("*")).first()
    if not total:
        return parts.withColumn("quota", F.lit(0).cast("long"))
    few, many = max(seats - count / 2 - 1, 0) / total, (seats + count / 2 + 1) / total
    sure = F.floor(F.col("weight") * F.lit(few) + 0.5)
    possible = F.floor(F.col("weight") * F.lit(many) + 0.5)
    dealt = parts.withColumn("sure", sure)
    open_seats = seats - dealt.agg(F.sum("sure")).first()[0]
    quotients = (
        dealt.where(possible > F.col("sure"))
        .select("number", "shard", "weight", F.explode(F.sequence(F.col("sure") + 1, possible)).alias("seat"))
        .withColumn("quotient", F.col("weight") / (2 * F.col("seat") - 1))
    )
    highest = numbered(quotients, F.desc("quotient"), "number", "shard", "seat").where(F.col("place") < open_seats)
    more = highest.groupBy("number", "shard").agg(F.count("*").alias("more"))
    return dealt.join(more, ["number", "shard"], "left").withColumn(
        "quota", F.col("sure") + F.coalesce("more", F.lit(0))
    ).drop("sure", "more")


def _shared(start: Column, end: Column, first: Column, last: Column) -> Column:
    """The words from ``start`` to ``end`` that lie from ``first`` to ``last``, as (first, last) in the document."""
    return F.struct((F.greatest(start, first) - start).alias("first"), (F.least(end, last) - start).alias("last"))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    seed: int = SEED,
    block_words: int = BLOCK_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, copies, spans.

    Sources in order of their names get ``weights`` in turn.  The mix takes the whole document
    ``copies`` times and the words of each of its ``spans`` (first, last) once more, ``taken``
    words in all.
    """
    sized = durable(
        docs.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.col(source_column).cast("string").alias("source"),
            F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = durable(numbered(sizes, F.asc_nulls_last("source")).withColumn("weight", weight))
    shards = F.ceil((F.col("source_size") + F.col("documents")) / SHARD_WORDS)
    described = with_targets(sources, most_repeats).select(
        "source", F.col("place").alias("number"), "source_size", "target", shards.alias("shards")
    )
    placed = with_columns_of(sized, described, "source").withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("shards"))
    )
    blocks = F.ceil(F.col("words") / block_words)
    # in blocks of which the last one may be short
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    parts = durable(
        placed.groupBy("number", "shard", share.alias("share"))
        .agg(F.sum("size").alias("words"))
        .select("number", "shard", blocks.alias("blocks"), (F.col("share") * blocks).alias("weight"))
    )
    seats = round(parts.agg(F.sum("weight")).first()[0] or 0)
    quotas = apportion(parts, seats).withColumn("quota", F.least("quota", most_repeats * F.col("blocks")))

    in_order = Window.partitionBy("number", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    rows = placed.withColumn("end", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).join(
        quotas.select("number", "shard", "blocks", "quota"), ["number", "shard"]
    )
    start, end = F.col("end") - F.col("size"), F.col("end")
    first = F.pmod(F.xxhash64(F.lit(seed + 2), "number", "shard"), F.greatest("blocks", F.lit(1)))
    more = F.when(F.col("blocks") > 0, F.col("quota") % F.col("blocks")).otherwise(0)
    rows = rows.withColumns({"start": start, "first": first * block_words, "last": (first + more) * block_words})
    around = F.col("last") - F.col("blocks") * block_words
    spans = F.filter(
        F.array(_shared(F.col("start"), end, F.col("first"), F.col("last")), _shared(F.col("start"), end, F.lit(0), around)),
        lambda span: span["first"] < span["last"],
    )
    copies = F.when(F.col("blocks") > 0, F.floor(F.col("quota") / F.col("blocks"))).otherwise(0)
    extra = F.aggregate("spans", F.lit(0).cast("long"), lambda words, span: words + span["last"] - span["first"])
    return (
        rows.withColumns({"copies": copies, "spans": spans})
        .withColumn("taken", F.col("copies") * F.col("size") + extra)
        .select("doc_id", "size", "source_size", "target", "taken", "copies", "spans")
    )


def taken_texts(docs: DataFrame, mixed: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text) of every passage that ``mixed`` takes from ``docs``, whose ids must be unique.

    A whole document keeps its white space; the words of a span are joined by one blank.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows = texts.join(mixed.where("taken > 0"), "doc_id")
    words = F.regexp_extract_all("text", F.lit(WORD), 0)
    whole = F.array_repeat("text", F.col("copies").cast("int"))
    cut = F.transform(
        "spans",
        lambda span: F.array_join(F.slice(words, (span["first"] + 1).cast("int"), (span["last"] - span["first"]).cast("int")), " "),
    )
    return rows.select("doc_id", F.explode(F.concat(whole, cut)).alias("text"))
