"""Generate synthetic raw activity data of any size, for trial runs and load tests.

Every value is derived from a hash of the seed, the field and the row number, so the output is
deterministic regardless of partitioning or task retries.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_sub,
    floor,
    format_string,
    get,
    initcap,
    lit,
    md5,
    regexp_replace,
    replace,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
)

from cartlens.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    day_of,
    micros_between,
    time_literal,
)
from cartlens.schemas import RAW_FIELDS, TIME_FIELDS, VALID_STATUSES

# The time range of account events, and the fraction of accounts still active at its end.
DEFAULT_START = datetime(2022, 1, 1, 10, 30)
DEFAULT_END = datetime(2024, 12, 31, 23, 59)
ACTIVE_RATIO = 0.8

# Products are named after the letters of the Greek alphabet.
PRODUCTS = """
    Alpha Beta Gamma Delta Epsilon Zeta Eta Theta Iota Kappa Lambda Mu Nu Xi Omicron Pi Rho Sigma
    Tau Upsilon Phi Chi Psi Omega
""".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfklmnrst" for vowel in "aeiou"]
_JOB_TITLES = [
    "Analyst",
    "Baker",
    "Clerk, records",
    "Engineer, civil",
    "Nurse",
    "Pilot",
    "Teacher",
]
_USER_AGENT_TEMPLATES = [
    "Mozilla/5.0 (Windows NT 10.0) AppleWebKit/537.36 Chrome/#.0 Safari/537.36",
    "Mozilla/5.0 (compatible; MSIE 9.0; Windows NT 6.1; Trident/#.0)",
    "Mozilla/5.0 (X11; Linux x86_64; rv:#.0) Gecko/20100101 Firefox/#.0",
    "Opera/9.80 (X11; Linux x86_64) Presto/2.12 Version/#.0",
    "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15) Version/#.0 Safari/605.1",
    "Mozilla/5.0 (iPhone; CPU iPhone OS 17_0 like Mac OS X) Version/#.0 Mobile Safari/604.1",
    "Mozilla/5.0 (iPad; CPU OS 17_0 like Mac OS X) CriOS/#.0 Mobile Safari/604.1",
    "Mozilla/5.0 (Android 14; Tablet; rv:#.0) Gecko/#.0 Firefox/#.0",
    "Mozilla/5.0 (Linux; Android 14) AppleWebKit/537.36 Chrome/#.0 Mobile Safari/537.36",
]


class _SeededSampler:
    """Generates pseudorandom values that depend only on the seed, a salt and the row ID."""

    def __init__(self, seed: int) -> None:
        self._seed = lit(seed)

    def share(self, salt: str) -> Column:
        """Sample a value uniformly from [0, 1)."""
        return (
            shiftrightunsigned(xxhash64(self._seed, lit(salt), "row_id"), 11) / 2.0**53
        )

    def whole(self, salt: str, low: int, high: int) -> Column:
        return low + floor(self.share(salt) * (high - low + 1))

    def one_of(self, salt: str, choices: list[str]) -> Column:
        return get(lit(choices), self.whole(salt, 0, len(choices) - 1).cast("int"))

    def word(self, salt: str, num_syllables: int) -> Column:
        syllables = [
            self.one_of(f"{salt} {index}", _SYLLABLES) for index in range(num_syllables)
        ]
        return initcap(concat(*syllables))

    def uuid(self, salt: str) -> Column:
        digest = md5(concat_ws(" ", self._seed, lit(salt), "row_id"))
        return regexp_replace(digest, "^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-4$3-a$4-")

    def time(self, salt: str, start: Column, end: Column) -> Column:
        """Sample a timestamp a whole number of seconds from ``start``, no later than ``end``."""
        seconds = floor(
            self.share(salt) * micros_between(start, end) / MICROS_PER_SECOND
        )
        return start + lit(timedelta(seconds=1)) * seconds


def generate_activity(
    spark: SparkSession,
    num_rows: int = 8_000,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
    seed: int = 42,
) -> DataFrame:
    """Generate ``num_rows`` valid raw records, one per user.

    Accounts are created, updated and optionally deleted, in that order, between ``start`` and
    ``end``. Each session starts while the account exists and lasts from 30 minutes to four hours.
    Users with the same name share an email address.
    """
    sampler = _SeededSampler(seed)
    end_time = time_literal(end)
    created_at = col("account_created")
    deleted_at = col("account_deleted")
    is_active = sampler.share("active") < ACTIVE_RATIO
    session_micros = sampler.whole("length", MICROS_PER_HOUR // 2, 4 * MICROS_PER_HOUR)
    timeline_df = (
        spark.range(num_rows)
        .toDF("row_id")
        .withColumn(
            "account_created", sampler.time("created", time_literal(start), end_time)
        )
        .withColumn("account_updated", sampler.time("updated", created_at, end_time))
        .withColumn(
            "closing", sampler.time("deleted", col("account_updated"), end_time)
        )
        .withColumn("account_deleted", when(~is_active, col("closing")))
        .withColumn(
            "login_time",
            sampler.time("login", created_at, coalesce(deleted_at, end_time)),
        )
        .withColumn(
            "logout_time",
            col("login_time") + lit(timedelta(microseconds=1)) * session_micros,
        )
    )
    first_name = sampler.word("first", 2)
    last_name = sampler.word("last", 3)
    city = sampler.word("city", 3)
    age_in_days = sampler.whole("age", 18 * 366, 72 * 365).cast("int")
    octets = [sampler.whole(f"octet {index}", 1, 254) for index in range(3)]
    browser_version = sampler.whole("version", 10, 120).cast("string")
    fields = {
        "user_id": sampler.uuid("user"),
        "first_name": first_name,
        "last_name": last_name,
        "email": format_string("%s_%s@example.com", first_name, last_name),
        "date_of_birth": date_sub(day_of(end_time), age_in_days),
        "phone_number": format_string("555-01%02d", sampler.whole("phone", 0, 99)),
        "address": format_string(
            "%d High Street\n%s", sampler.whole("house", 1, 999), city
        ),
        "city": city,
        "state": concat(sampler.word("state", 1), lit("land")),
        "postal_code": format_string("%05d", sampler.whole("postal code", 0, 99_999)),
        "country": concat(sampler.word("country", 1), lit("nia")),
        "company": concat(sampler.word("company", 3), lit(" Ltd")),
        "job_title": sampler.one_of("job", _JOB_TITLES),
        "ip_address": concat_ws(".", lit(10), *octets),
        "is_active": is_active.cast("int"),
        **{name: translate(col(name).cast("string"), " ", "T") for name in TIME_FIELDS},
        "session_duration_minutes": F.round(session_micros / MICROS_PER_MINUTE, 2),
        "product_id": sampler.uuid("product"),
        "product_name": sampler.one_of("product", PRODUCTS),
        "price": sampler.whole("cents", 100_00, 5_000_00) / 100,
        "purchase_status": sampler.one_of("status", VALID_STATUSES),
        "user_agent": replace(
            sampler.one_of("agent", _USER_AGENT_TEMPLATES), lit("#"), browser_version
        ),
    }
    string_cols = [fields[name].cast("string").alias(name) for name in RAW_FIELDS]
    return timeline_df.select("row_id", *string_cols)
