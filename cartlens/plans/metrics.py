"""Daily snapshots of cleaning and data quality metrics."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cartlens.cleaning.losses import cleaning_audit
from cartlens.quality.profiles import quality_profile
from cartlens.session import run_concurrently
from cartlens.sources.partitioned import replace_partitions

# Quality profile entries included in the overview, as (metric, item) pairs.
HEADLINE_METRICS = {
    "cleaned_records": ("price_stats", "count"),
    "mean_price": ("price_stats", "mean"),
    "median_price": ("price_stats", "50%"),
    "mean_session_minutes": ("session_duration_stats", "mean"),
}


@dataclass(frozen=True)
class MetricsStore:
    """The cleaning audits and quality profiles of all runs, in one partition per ``run_date``."""

    spark: SparkSession
    root: str

    def record(self, run_date: date, raw_df: DataFrame, cleaned_df: DataFrame) -> None:
        """Audit ``raw_df``, profile materialized ``cleaned_df`` and overwrite the day's snapshot."""
        run_date_col = lit(run_date.isoformat()).cast("date")

        def write_snapshot(name: str, metrics_df: DataFrame) -> None:
            snapshot_df = metrics_df.withColumn("run_date", run_date_col)
            replace_partitions(snapshot_df, f"{self.root}/{name}", "run_date")

        run_concurrently(
            self.spark,
            lambda: write_snapshot("cleaning", cleaning_audit(raw_df)),
            lambda: write_snapshot("quality", quality_profile(cleaned_df)),
        )

    def audits(self) -> DataFrame:
        """Read the cleaning audits for all run dates."""
        return self.spark.read.parquet(f"{self.root}/cleaning")

    def profiles(self) -> DataFrame:
        """Read the full quality profiles for all run dates."""
        return self.spark.read.parquet(f"{self.root}/quality")

    def overview(self) -> DataFrame:
        """Return one row per run date with its audit and headline profile metrics."""
        metric = col("metric")
        item = col("item")
        value = col("value")
        agg_exprs = [
            F.max(when((metric == key[0]) & (item == key[1]), value)).alias(name)
            for name, key in HEADLINE_METRICS.items()
        ]
        daily_df = self.audits().join(
            self.profiles().groupBy("run_date").agg(*agg_exprs), "run_date"
        )
        return daily_df.withColumn(
            "cleaned_records", col("cleaned_records").cast("long")
        )
