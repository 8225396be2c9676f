"""Deduplication operators. Both aggregate map-side, so duplicates do not skew the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import min_by, struct

from cartlens.functions.keys import row_digest


def deduplicate_by_key(
    df: DataFrame, key: Column, order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by the ``order_by`` columns, which must be jointly unique.

    Null keys form one group. ``dropDuplicates`` would keep an arbitrary row instead.
    """
    first_row = min_by(struct(*df.columns), struct(*order_by))
    return (
        df.groupBy(key.alias("_key")).agg(first_row.alias("_first")).select("_first.*")
    )


def deduplicate_rows(df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    """Deduplicate on all columns and return ``output_cols`` plus each row's digest.

    The remaining columns are shuffled only as the 16-byte digest.
    """
    digest = row_digest(df.columns)
    return df.withColumns(digest).select(*output_cols, *digest).distinct()
