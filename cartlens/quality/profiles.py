"""Column profiling: null counts, exact statistics and value frequencies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    stddev_samp,
    struct,
    when,
)

from cartlens.operators.quantiles import exact_quantiles
from cartlens.operators.reshape import explode_named_rows, union_with_labels
from cartlens.schemas import CLEANED_COLUMNS

_QUARTILES = {"25%": 0.25, "50%": 0.5, "75%": 0.75}
_NUMERIC_PROFILE_COLUMNS = {
    "price_stats": "price",
    "session_duration_stats": "session_duration_minutes",
}


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count (``value``) for each column (``item``)."""
    counts_df = df.agg(
        *[count_if(col(name).isNull()).alias(name) for name in df.columns]
    )
    return counts_df.unpivot([], df.columns, "item", "value")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the row count (``value``) for each non-null value (``item``) in a column."""
    non_null_df = df.filter(col(column).isNotNull())
    return non_null_df.groupBy(col(column).alias("item")).agg(
        F.count("*").alias("value")
    )


def numeric_profile(df: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles as ``item``/``value`` rows.

    ``metrics`` maps each ``metric`` name in the result to the column it describes.
    """
    quartiles = exact_quantiles(df, list(metrics.values()), list(_QUARTILES.values()))
    agg_exprs = []
    for metric, column in metrics.items():
        numeric_col = col(column).cast("double")
        quartile_values = [float(quartile.exact) for quartile in quartiles[column]] or [
            None
        ] * len(_QUARTILES)
        stats = {
            "count": F.count(numeric_col),
            "mean": avg(numeric_col),
            "std": stddev_samp(numeric_col),
            "min": F.min(numeric_col),
            **dict(zip(_QUARTILES, map(lit, quartile_values))),
            "max": F.max(numeric_col),
        }
        stats_map = map_from_arrays(lit(list(stats)), array(*stats.values()))
        agg_exprs.append(stats_map.alias(metric))
    metric_rows = explode_named_rows(
        "metric", {metric: {"items": col(metric)} for metric in metrics}
    )
    profiles_df = df.agg(*agg_exprs).select(metric_rows)
    return profiles_df.select("metric", explode("items").alias("item", "value"))


def select_profile_inputs(cleaned_df: DataFrame) -> DataFrame:
    """Select the inputs to ``quality_profile``, reducing most columns to a true-or-null flag."""
    value_columns = [*_NUMERIC_PROFILE_COLUMNS.values(), "device_type"]
    flag_columns = [name for name in CLEANED_COLUMNS if name not in value_columns]
    return cleaned_df.selectExpr(
        *value_columns,
        *[f"nvl2({name}, true, NULL) AS {name}" for name in flag_columns],
    )


def quality_profile(cleaned_df: DataFrame) -> DataFrame:
    """Return null counts, price and duration statistics, and device counts in long format.

    Each part scans a few columns of ``cleaned_df`` separately, so materialize it first.
    """
    counts = {
        "null_count": null_profile(cleaned_df.select(*CLEANED_COLUMNS)),
        "device_type_distribution": value_counts(cleaned_df, "device_type"),
    }
    counts_df = union_with_labels("metric", counts).withColumn(
        "value", col("value").cast("double")
    )
    return counts_df.unionByName(numeric_profile(cleaned_df, _NUMERIC_PROFILE_COLUMNS))


def text_profile(df: DataFrame) -> DataFrame:
    """Compute each string column's null count, exact distinct count and mode in a single scan."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    grouped_values = df.unpivot([], string_columns, "column_name", "value").groupBy(
        "column_name", "value"
    )
    # Add a zero-count row per column so every column appears even when the table is empty.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(string_columns)).alias("column_name"), lit(0).alias("count")
    )
    counts_df = grouped_values.count().unionByName(
        placeholder_df, allowMissingColumns=True
    )
    value, count = col("value"), col("count")
    return counts_df.groupBy("column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.min(when(value.isNotNull(), struct(-count, value)))["value"].alias(
            "top_value"
        ),
        F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
    )
