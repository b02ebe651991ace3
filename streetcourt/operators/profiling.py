"""Table profiles: missing values, value ranges, shapes and previews.

Each profile is one aggregation pass over the table that produces one row of counters,
then an ``unpivot`` into one row per column, so the cost is a single scan however wide
the table is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Empty text or text of only Unicode white space.
_BLANK = r"(?U)^\s*$"


def _unpivot(row_df: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row frame with columns ``<i>_<field>`` into one row per name."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("column_name"), *[F.col(f"c{i}_{f}").alias(f) for f in fields])
                for i, name in enumerate(names)
            ]
        )
    ).alias("_p")
    return row_df.select(stacked).select("_p.*")


def null_profile(df: DataFrame, blank_columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: ``nulls`` and ``blanks`` (empty or white-space-only text; 0 for non-strings)."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    if blank_columns is not None:
        string_cols &= set(blank_columns)
    aggs = []
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"c{i}_nulls"))
        blank = F.count_if(F.col(c).rlike(_BLANK)) if c in string_cols else F.lit(0).cast("long")
        aggs.append(blank.alias(f"c{i}_blanks"))
    return _unpivot(df.agg(*aggs), df.columns, ["nulls", "blanks"])


def missing_profile(df: DataFrame, missing_text: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Per column: ``missing``, nulls plus, for listed columns, values equal to listed text."""
    missing_text = missing_text or {}
    aggs = []
    for i, c in enumerate(df.columns):
        cond: Column = F.col(c).isNull()
        tokens = list(missing_text.get(c, ()))
        if tokens:
            cond = cond | F.col(c).isin(tokens)
        aggs.append(F.count_if(cond).alias(f"c{i}_missing"))
    return _unpivot(df.agg(*aggs), df.columns, ["missing"])


def range_profile(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Per measure: ``min_value`` and ``max_value`` as doubles, ignoring nulls and NaN."""
    names = list(measures)
    aggs = []
    for i, name in enumerate(names):
        v = measures[name].cast("double")
        v = F.when(~F.isnan(v), v)
        aggs.append(F.min(v).alias(f"c{i}_min_value"))
        aggs.append(F.max(v).alias(f"c{i}_max_value"))
    return _unpivot(df.agg(*aggs), names, ["min_value", "max_value"])


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table name, rows, columns, cells and the column names in code-point order."""
    names = sorted(df.columns, key=lambda s: [ord(ch) for ch in s])
    ncols = len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"),
        F.col("row_count"),
        F.lit(ncols).cast("int").alias("column_count"),
        (F.col("row_count") * F.lit(ncols)).cast("long").alias("cell_count"),
        F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("column_names"),
    )


def preview_rows(df: DataFrame, n: int, order_by: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` ascending; Spark plans this as a top-k, not a full sort."""
    out = df.select(*cols) if cols else df
    return out.orderBy(*order_by).limit(n)
