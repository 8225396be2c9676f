"""Surrogate keys, identifiers and row hashes derived from record fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, md5, xxhash64

from cartlens.functions.times import compact_text

# Placeholder for nulls in hashed keys. It matches the placeholder in dbt's surrogate keys,
# so these keys can be joined to those of a warehouse built by dbt.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

DIGEST_COLUMNS = ["digest_high", "digest_low"]


def key_text(name: str) -> Column:
    """Cast a column to string for hashing, replacing nulls with ``NULL_KEY_TEXT``."""
    return coalesce(col(name).cast("string"), lit(NULL_KEY_TEXT))


def surrogate_key(*col_names: str) -> Column:
    """Return the hex MD5 of the columns concatenated with hyphens; never null."""
    return md5(concat_ws("-", *map(key_text, col_names)))


def session_keys(user_col: str = "user_id") -> dict[str, Column]:
    """Return the warehouse keys for a session (user, login) and a transaction (plus product)."""
    return {
        "session_id": surrogate_key(user_col, "login_time"),
        "transact_id": surrogate_key(user_col, "login_time", "product_name"),
    }


def transaction_id(user_id: Column, login_time: Column) -> Column:
    """Build a cleaned record's readable ID, ``txn_<user>_<login>``; null if either part is null."""
    return concat(lit("txn_"), user_id, lit("_"), compact_text(login_time))


def row_digest(col_names: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit hash of the given columns as two longs.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    # xxhash64 skips nulls, so null flags are needed to distinguish (null, x) from (x, null).
    hash_inputs = [
        expr for name in col_names for expr in (col(name), col(name).isNull())
    ]
    return {name: xxhash64(lit(name), *hash_inputs) for name in DIGEST_COLUMNS}
