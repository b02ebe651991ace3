"""Ready-made vectors: LIBSVM lines parsed, quarantined and clustered."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetcourt.operators import clustering
from streetcourt.sources.libsvm import parse_libsvm_lines
from streetcourt.sources.tables import read_table, shared_work_dir
from streetcourt.sources.versioned import VersionedTable

LINES = "vector_lines"


def load_libsvm_vectors(
    spark: SparkSession, tables_dir: str, num_features: int = 12, quarantine_path: str | None = None
) -> DataFrame:
    """Valid LIBSVM lines as ``(line_id, label, features)``; invalid lines go to a quarantine table.

    The quarantine (line_id, line, reason) is written as Parquet under the shared
    checkpoint folder unless ``quarantine_path`` names another place.
    """
    parsed = parse_libsvm_lines(read_table(spark, tables_dir, LINES), num_features)
    quarantine = VersionedTable(spark, quarantine_path or shared_work_dir(spark, "libsvm_quarantine"))
    quarantine.replace(parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason"))
    return parsed.where(F.col("reason").isNull()).select("line_id", "label", "features")


def vector_clusters(spark: SparkSession, tables_dir: str, k: int = 2, seed: int = 1, num_features: int = 12) -> DataFrame:
    """Cluster the valid vectors; clusters numbered by their centers compared coordinate by coordinate."""
    parsed = parse_libsvm_lines(read_table(spark, tables_dir, LINES), num_features)
    points = parsed.where(F.col("reason").isNull()).select("features")
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = clustering.fit_kmeans(points, k, seed, tuple)
        assigned = fit.assign(points)
        stats = fit.stats
        if stats is None:
            stats, _ = clustering.cluster_stats(assigned, num_features, F.col("cluster"))
        score = clustering.silhouette_from_stats(assigned, stats, "cluster")
        rows = [(j, int(stats.count.get(j, 0)), score, [float(x) for x in c]) for j, c in enumerate(fit.centers)]
    finally:
        points.unpersist()
    schema = T.StructType(
        [
            T.StructField("cluster", T.IntegerType()),
            T.StructField("size", T.LongType()),
            T.StructField("silhouette", T.DoubleType()),
            T.StructField("center", T.ArrayType(T.DoubleType())),
        ]
    )
    return spark.createDataFrame(rows, schema)
