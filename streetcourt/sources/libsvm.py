"""LIBSVM text parsing with native expressions.

Each line is ``label index:value ...`` with 1-based, strictly ascending indices.
Spark's own ``libsvm`` reader fails the whole job on one bad line; this parser keeps
the job running and sets bad lines aside with a reason instead.  A whole-line pattern
check plus array functions (no per-token lambdas) keep the parse in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_LABEL = rf"^{_NUMBER}(?:\s|$)"
_PAIRS = rf"^{_NUMBER}(?:\s+[0-9]+:{_NUMBER})*$"
_INF = float("inf")


def _not_finite(c: Column) -> Column:
    return c.isNull() | F.isnan(c) | (F.abs(c) == _INF)


def parse_libsvm_lines(
    lines: DataFrame,
    num_features: int = 12,
    id_col: str = "line_id",
    text_col: str = "line",
) -> DataFrame:
    """Parse LIBSVM lines into ``label`` and a dense ``features`` array of doubles.

    Returns every non-empty, non-comment line with columns ``line_id``, ``line``,
    ``label``, ``features`` and ``reason`` (null for a valid line, then ``features``
    holds ``num_features`` doubles).  Blanks at both ends are stripped; empty lines and
    lines starting with ``#`` are skipped.  A valid line has a decimal label followed
    by ``i:v`` tokens with ``1 <= i <= num_features`` strictly ascending and finite v.
    Reasons: ``bad_label``, ``bad_feature`` (malformed token, index out of range or
    value not finite) and ``unsorted_index``.
    """
    text = F.col("_text")
    stripped = lines.select(
        F.col(id_col), F.col(text_col), F.regexp_replace(F.col(text_col), r"^\s+|\s+$", "").alias("_text")
    ).where((F.col("_text") != "") & ~F.col("_text").startswith("#"))
    parsed = stripped.select(
        id_col,
        text_col,
        F.when(text.rlike(_LABEL), F.regexp_extract(text, rf"^({_NUMBER})", 1).try_cast("double")).alias("_label"),
        text.rlike(_PAIRS).alias("_well_formed"),
        F.regexp_extract_all(text, F.lit(rf"\s([0-9]+):{_NUMBER}"), 1).try_cast("array<int>").alias("_idx"),
        F.regexp_extract_all(text, F.lit(rf"\s[0-9]+:({_NUMBER})"), 1).try_cast("array<double>").alias("_val"),
    )
    idx, val = F.col("_idx"), F.col("_val")
    in_range = F.coalesce((F.array_min(idx) >= 1) & (F.array_max(idx) <= num_features), F.lit(True))
    complete = (F.size(F.array_compact(idx)) == F.size(idx)) & (F.size(F.array_compact(val)) == F.size(val))
    finite = complete & ~F.array_contains(val, _INF) & ~F.array_contains(val, -_INF)
    ascending = (F.array_sort(idx) == idx) & (F.size(F.array_distinct(idx)) == F.size(idx))
    reason = (
        F.when(_not_finite(F.col("_label")), F.lit("bad_label"))
        .when(~F.col("_well_formed") | ~in_range | ~finite, F.lit("bad_feature"))
        .when(~ascending, F.lit("unsorted_index"))
    )
    # The map is built only for valid lines, whose indices are unique.
    by_index = F.map_from_arrays(idx, val)
    dense = F.array(*[F.coalesce(F.try_element_at(by_index, F.lit(i)), F.lit(0.0)) for i in range(1, num_features + 1)])
    return parsed.select(
        F.col(id_col),
        F.col(text_col),
        F.col("_label").alias("label"),
        F.when(reason.isNull(), dense).alias("features"),
        reason.alias("reason"),
    )


def read_libsvm_text(spark: SparkSession, path: str, num_features: int = 12) -> DataFrame:
    """Read LIBSVM text files (a file or a folder) and parse them as :func:`parse_libsvm_lines`.

    Each line gets a unique ``line_id`` (increasing within a file, not a line number);
    the result keeps bad lines with their ``reason`` so callers can quarantine them.
    """
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    return parse_libsvm_lines(lines, num_features)
