"""Ticket clusters on chosen streets: color encoding, feature vectors and k-means.

Features are the color's indicator slots, the three street codes and the hour, unscaled, so five-digit street codes dominate the distances.  Rows whose time or
color cannot be read are dropped before fitting instead of failing the job.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetcourt.functions.colors import normalize_color
from streetcourt.functions.numbers import parse_int
from streetcourt.functions.times import ticket_hour
from streetcourt.operators import cleaning, clustering
from streetcourt.plans.tickets import tickets

TICKET_SEED = 20250421
CODE_COLUMNS = cleaning.STREET_COLUMNS
#: Tickets that one task clusters, about; a vector takes some 200 bytes.
TICKETS_IN_PARTITION = 200_000


def kept_street_tickets(raw: DataFrame, codes: Sequence[str] = cleaning.DEFAULT_STREET_CODES) -> DataFrame:
    """Target-street tickets with hour, normalized color and integer street codes.

    The street filter runs on the raw text (it reaches the Parquet scan); rows with a
    null in any of the five cleaned columns or an empty color are dropped.
    """
    on_streets = cleaning.filter_any_in_list(
        raw.select("summons_number", "loaded_at", "violation_time", "vehicle_color", *CODE_COLUMNS), CODE_COLUMNS, codes
    )
    cleaned = on_streets.select(
        "summons_number",
        "loaded_at",
        *[F.col(c).alias(f"raw_{c}") for c in CODE_COLUMNS],
        ticket_hour("violation_time").alias("hour"),
        normalize_color("vehicle_color").alias("color"),
        *[parse_int(c).alias(c) for c in CODE_COLUMNS],
    )
    ok = F.col("hour").isNotNull() & F.col("color").isNotNull() & (F.col("color") != "")
    for c in CODE_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    return cleaned.where(ok)


def color_index(kept: DataFrame) -> DataFrame:
    """Distinct colors numbered by descending frequency, ties in code-point order, from 0.

    The ranking runs over the distinct colors only (one row each), never over tickets.
    """
    counts = kept.groupBy("color").agg(F.count(F.lit(1)).alias("tickets"))
    rank = Window.orderBy(F.desc("tickets"), F.asc("color"))
    return counts.withColumn("color_idx", (F.row_number().over(rank) - 1).cast("int"))


def one_hot(indexed: DataFrame, n_colors: int) -> DataFrame:
    """Add ``color_encoded``: n-1 slots with a 1.0 at ``color_idx``; the last color is all zeros."""
    if n_colors < 2:
        return indexed.withColumn("color_encoded", F.array().cast("array<double>"))
    slots = F.sequence(F.lit(0), F.lit(n_colors - 2))
    encoded = F.transform(slots, lambda slot: (slot == F.col("color_idx")).cast("double"))
    return indexed.withColumn("color_encoded", encoded)


def encoded_street_tickets(raw: DataFrame, codes: Sequence[str] = cleaning.DEFAULT_STREET_CODES) -> DataFrame:
    """Kept tickets with ``color_idx``, and ``color_encoded`` and ``features`` as full lists."""
    kept = kept_street_tickets(raw, codes)
    index = color_index(kept).select("color", "color_idx")
    encoded = one_hot(kept.join(F.broadcast(index), "color"), index.count())
    numbers = F.array(*[F.col(c).cast("double") for c in (*CODE_COLUMNS, "hour")])
    return encoded.withColumn("features", F.concat("color_encoded", numbers))


@dataclass
class TicketClusters:
    """Clustered tickets; ``centers`` and ``sizes`` are in the order of the cluster numbers.

    A center lists the three street codes, the hour and the color slots.
    """

    assigned: DataFrame
    centers: list[list[float]]
    sizes: list[int]

    def silhouette(self) -> float | None:
        if sum(size > 0 for size in self.sizes) < 2:
            return None
        return ClusteringEvaluator(featuresCol="vector", predictionCol="cluster").evaluate(self.assigned)


def fit_ticket_clusters(
    raw: DataFrame,
    codes: Sequence[str] = cleaning.DEFAULT_STREET_CODES,
    k: int = 4,
    seed: int = TICKET_SEED,
    max_iter: int = 300,
) -> TicketClusters:
    """Cluster the target-street tickets; clusters are numbered by street codes.

    A ticket's color is one entry of a sparse vector, so the work per ticket does not grow
    with the number of colors.  Many tickets are spread over as many tasks as they need, since
    the files they come from may be few and large.  Without tickets there are no clusters.
    """
    kept = kept_street_tickets(raw, codes)
    colors = color_index(kept).persist(StorageLevel.MEMORY_AND_DISK)
    rows = colors.agg(F.sum("tickets")).first()[0] or 0
    if rows > TICKETS_IN_PARTITION:
        kept = kept.repartition(max(-(-rows // TICKETS_IN_PARTITION), kept.rdd.getNumPartitions()))
    # Sent to every task: a join by color would gather all tickets of the most frequent color in one.
    indexed = kept.join(F.broadcast(colors.select("color", "color_idx")), "color").persist(StorageLevel.MEMORY_AND_DISK)
    if indexed.isEmpty():
        return TicketClusters(indexed.withColumn("cluster", F.lit(0)), [], [])
    numbers = [*CODE_COLUMNS, "hour"]
    several = indexed.where("color_idx > 0").limit(1).count() > 0
    if several:
        encoder = OneHotEncoder(inputCol="color_idx", outputCol="color_slots").fit(indexed)
        indexed, numbers = encoder.transform(indexed), [*numbers, "color_slots"]
    points = VectorAssembler(inputCols=numbers, outputCol="vector").transform(indexed)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=clustering.SETTLED, featuresCol="vector", predictionCol="found").fit(points)
    if model.summary.numIter >= max_iter:
        warnings.warn(f"k-means has not settled after {max_iter} rounds", stacklevel=2)
    centers = [[float(x) for x in center] for center in model.clusterCenters()]
    order = sorted(range(len(centers)), key=centers.__getitem__)
    number = F.element_at(F.array(*[F.lit(order.index(j)) for j in range(len(order))]), F.col("found") + 1)
    sizes = model.summary.clusterSizes
    return TicketClusters(
        model.transform(points).withColumn("cluster", number), [centers[j] for j in order], [int(sizes[j]) for j in order]
    )


def color_index_report(
    spark: SparkSession, tables_dir: str, codes: Sequence[str] = cleaning.DEFAULT_STREET_CODES
) -> DataFrame:
    """Colors of the kept target-street tickets with their counts and frequency index."""
    return color_index(kept_street_tickets(tickets(spark, tables_dir), codes)).select("color", "tickets", "color_idx")


def color_one_hot(
    spark: SparkSession, tables_dir: str, codes: Sequence[str] = cleaning.DEFAULT_STREET_CODES
) -> DataFrame:
    """Each kept target-street ticket's color as indicator slots, the last color dropped."""
    encoded = encoded_street_tickets(tickets(spark, tables_dir), codes)
    return encoded.select("summons_number", "loaded_at", "color", "color_encoded")


def ticket_feature_vectors(
    spark: SparkSession, tables_dir: str, codes: Sequence[str] = cleaning.DEFAULT_STREET_CODES
) -> DataFrame:
    """Each kept target-street ticket's unscaled feature vector."""
    encoded = encoded_street_tickets(tickets(spark, tables_dir), codes)
    return encoded.select("summons_number", "loaded_at", "features")


def street_ticket_clusters(
    spark: SparkSession,
    tables_dir: str,
    codes: Sequence[str] = cleaning.DEFAULT_STREET_CODES,
    k: int = 4,
    seed: int = TICKET_SEED,
    color: str = "BLACK",
    fitted: TicketClusters | None = None,
) -> DataFrame:
    """Per ticket cluster: tickets, tickets for ``color`` cars, and the silhouette."""
    fitted = fitted or fit_ticket_clusters(tickets(spark, tables_dir), codes, k, seed)
    score = fitted.silhouette()
    per_cluster = fitted.assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("color") == color).alias("black_tickets"),
    )
    return per_cluster.select(
        F.col("cluster").cast("int"), "tickets", "black_tickets", F.lit(score).cast("double").alias("silhouette")
    )


def cluster_street_counts(
    spark: SparkSession,
    tables_dir: str,
    codes: Sequence[str] = cleaning.DEFAULT_STREET_CODES,
    k: int = 4,
    seed: int = TICKET_SEED,
    fitted: TicketClusters | None = None,
) -> DataFrame:
    """Tickets per cluster and target street code; a ticket counts once per distinct code it carries."""
    fitted = fitted or fit_ticket_clusters(tickets(spark, tables_dir), codes, k, seed)
    code_list = F.array(*[F.lit(c) for c in codes])
    carried = F.array_distinct(
        F.filter(F.array(*[F.col(f"raw_{c}") for c in CODE_COLUMNS]), lambda x: F.array_contains(code_list, x))
    )
    return (
        fitted.assigned.select(F.col("cluster").cast("int"), F.explode(carried).alias("street_code"))
        .groupBy("cluster", "street_code")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def ticket_cluster_centers(
    spark: SparkSession,
    tables_dir: str,
    codes: Sequence[str] = cleaning.DEFAULT_STREET_CODES,
    k: int = 4,
    seed: int = TICKET_SEED,
    fitted: TicketClusters | None = None,
) -> DataFrame:
    """Fitted ticket-cluster centers: street codes, hour, color slots and sizes."""
    fitted = fitted or fit_ticket_clusters(tickets(spark, tables_dir), codes, k, seed)
    rows = [(j, *center[:4], center[4:], size) for j, (center, size) in enumerate(zip(fitted.centers, fitted.sizes))]
    schema = T.StructType(
        [T.StructField("cluster", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in (*CODE_COLUMNS, "hour")]
        + [T.StructField("color_slots", T.ArrayType(T.DoubleType())), T.StructField("tickets", T.LongType())]
    )
    return spark.createDataFrame(rows, schema)
