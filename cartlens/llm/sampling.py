"""Deterministic, size-bounded training samples that are independent of input partitioning."""

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from cartlens.sources.workspace import materialize

MAX_STRATA = 256


def bounded_sample(
    df: DataFrame, size: int, stratum_col: str | None = None
) -> DataFrame:
    """Sample up to ``size`` distinct rows per ``stratum_col`` value, taking the lowest hashes.

    Rows are filtered map-side, so only about twice the sample size is shuffled. If duplicates
    leave a stratum with too few rows, the table is rescanned with a higher sampling rate. Rows
    with a null stratum are excluded, and more than ``MAX_STRATA`` strata raise ``ValueError``.
    The sample is materialised.
    """
    keyed = df.withColumn("_stratum", col(stratum_col) if stratum_col else lit(True))
    strata = keyed.filter("_stratum IS NOT NULL").groupBy("_stratum").count()
    rates = {
        key: 2 * size / count for key, count in strata.limit(MAX_STRATA + 1).collect()
    }
    if len(rates) > MAX_STRATA:
        raise ValueError(f"{stratum_col} has more than {MAX_STRATA} values")
    if not rates:
        return df.limit(0)

    uniform_hash = shiftrightunsigned(xxhash64(*df.columns), 11) / 2.0**53
    rank = row_number().over(Window.partitionBy("_stratum").orderBy(uniform_hash))
    while True:
        rate = create_map(*map(lit, chain.from_iterable(rates.items())))[
            col("_stratum")
        ]
        ranked = keyed.filter(uniform_hash < rate).distinct().withColumn("_rank", rank)
        sample = materialize(ranked.filter(col("_rank") <= size), "sample")
        counts = dict(sample.groupBy("_stratum").count().collect())
        undersampled = [
            key for key in rates if counts.get(key, 0) < size and rates[key] < 1
        ]
        if not undersampled:
            return sample.select(*df.columns)
        rates |= {
            key: rates[key] * 2 * size / (counts.get(key, 0) + 1)
            for key in undersampled
        }
