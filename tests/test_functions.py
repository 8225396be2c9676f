import hashlib
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, transform

from cartlens.functions import bands, csv_text, keys, measures, text, times
from cartlens.functions.agents import platform_labels
from cartlens.schemas import ACTIVITY_SCHEMA
from tests import awkward_tables, by_hand
from tests.support import activity_row, ts, make_df, tuples


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(column_fn(col("x"))).collect()]


def test_strip_removes_only_unicode_whitespace(spark):
    characters = [chr(code) for code in range(1, 0x3100)]
    stripped = evaluate(spark, text.strip, [f"{c}a b{c}" for c in characters])
    parsed = evaluate(spark, text.parse_number, [f"{c}-1e1{c}" for c in characters])
    expected = {c for c in characters if c.isspace()} - set("\x1c\x1d\x1e\x1f")
    assert {c for c, result in zip(characters, stripped) if result == "a b"} == expected
    assert {c for c, result in zip(characters, parsed) if result == -10} == expected


def test_strip_maps_empty_string_to_null_and_whitespace_to_empty_string(spark):
    assert evaluate(spark, text.strip, [None, "", " \t"]) == [None, None, ""]


def mutations(seeds, alphabet):
    """Yield fuzzed seed strings with at most one character inserted, replaced or deleted."""
    rng = random.Random(3)
    for seed in seeds * 60:
        pos = rng.randrange(len(seed) + 1)
        yield seed[:pos] + rng.choice(["", *alphabet]) + seed[pos + rng.randrange(2) :]


def test_parse_time_matches_python_reference(spark):
    seeds = awkward_tables.TIME_TEXTS + awkward_tables.BAD_TIME_TEXTS
    values = [
        None,
        *seeds,
        *mutations(seeds, "0239 T:.-+Z\n\N{ARABIC-INDIC DIGIT ONE}"),
    ]
    assert evaluate(spark, text.parse_time, values) == [
        by_hand.time(value) for value in values
    ]


def test_parse_number_matches_python_reference(spark):
    seeds = awkward_tables.NUMBER_TEXTS + awkward_tables.BAD_NUMBER_TEXTS
    values = [
        None,
        *seeds,
        *mutations(seeds, "09 .-+eEfd_,\n\N{ARABIC-INDIC DIGIT ONE}"),
    ]
    assert evaluate(spark, text.parse_number, values) == [
        by_hand.parse_number(value) for value in values
    ]


def test_timestamps_in_dst_gap_preserve_wall_clock_time(spark):
    gap_times = [ts("2024-03-10 02:30:15.5")]
    start = times.time_literal(ts("2024-03-10 01:30:15"))
    assert evaluate(spark, times.hour_of, gap_times, "timestamp_ntz") == [
        ts("2024-03-10 02:00")
    ]
    assert evaluate(spark, times.compact_text, gap_times, "timestamp_ntz") == [
        "20240310023015"
    ]
    elapsed = evaluate(
        spark, lambda x: times.micros_between(start, x), gap_times, "timestamp_ntz"
    )
    assert elapsed == [3_600_500_000]


def test_elapsed_days_round_down_and_calendar_days_count_date_boundaries(spark):
    start = ts("2024-01-01 23:59")
    end = ts("2024-01-02 00:01")
    df = make_df(
        spark, [(start, end), (end, start)], "a timestamp_ntz, b timestamp_ntz"
    )
    elapsed_days = times.whole_units_between(col("a"), col("b"), times.MICROS_PER_DAY)
    calendar_days = times.calendar_days_between(col("a"), col("b"))
    assert tuples(df.select(elapsed_days, calendar_days)) == [(0, 1), (-1, -1)]


def test_engagement_bands_have_inclusive_upper_bounds(spark):
    minutes = [None, -1, 0, 30, 30.01, 60, 120, 120.01]
    levels = evaluate(spark, bands.engagement_level, minutes, "double")
    assert levels == [None, None, None, "Very Low", "Low", "Low", "Medium", "High"]


def test_price_bands_have_a_gap_after_1000(spark):
    prices = [499.99, 500, 1000, 1000.5, 1001, 2500, 2500.01, None]
    labels = [
        label.split()[0]
        for label in evaluate(spark, bands.price_band, prices, "double")
    ]
    assert labels == [
        "Low",
        "Medium",
        "Medium",
        "Premium",
        "High",
        "High",
        "Premium",
        "Premium",
    ]


def test_product_tiers(spark):
    tiers = evaluate(
        spark, bands.product_tier, [499.99, 500, 1000, 2500, None], "double"
    )
    assert tiers == ["Budget", "Standard", "Premium", "Luxury", "Luxury"]


def test_session_keys_are_md5_of_documented_format(spark):
    df = make_df(
        spark,
        [activity_row(None, "2024-03-10 02:30:00.250", product_name="")],
        ACTIVITY_SCHEMA,
    )
    raw_key = f"{keys.NULL_KEY_TEXT}-2024-03-10 02:30:00.25"
    expected = tuple(
        hashlib.md5(key.encode()).hexdigest() for key in (raw_key, f"{raw_key}-")
    )
    assert tuples(df.select(*keys.session_keys().values())) == [expected]


def test_row_digest_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    digests_df = make_df(spark, pairs, "a string, b string").select(
        *keys.row_digest("ab").values()
    )
    assert len({part for digest in tuples(digests_df) for part in digest}) == 2 * len(
        pairs
    )


def test_ratio_rounds_half_away_from_zero(spark):
    cases = [
        (cents, count) for cents in range(-205, 206) for count in (1, 2, 3, 8, 200)
    ]
    cases.append((10**18 + 1, 2 * 10**12))
    df = make_df(
        spark,
        [(Decimal(n) / 100, n / 100, d) for n, d in cases],
        "n decimal(20,2), x double, d long",
    )
    actual = tuples(df.select(*[measures.ratio(col(name), col("d")) for name in "nx"]))
    for (cents, count), results in zip(cases, actual):
        hundredths = int(abs(Fraction(cents, count)) + Fraction(1, 2))
        assert results == (hundredths / (100 if cents > 0 else -100),) * 2


def test_measures_handle_division_by_zero_and_extreme_values(spark):
    df = make_df(spark, [(1e300,), (3e300,), (0.25,)], "x double")
    x = col("x")
    result_df = df.agg(
        measures.mean(x), measures.stable_sum(x), measures.ratio(F.sum(x), lit(0))
    )
    assert tuples(result_df) == [(pytest.approx(4e300 / 3), pytest.approx(4e300), None)]


def test_csv_splitting_matches_reference_parser(spark):
    rng = random.Random(5)
    cells = [
        "",
        "a",
        " b ",
        '""',
        '"x,y"',
        '"1\n2"',
        '"\r\n\n"',
        '"q""q"',
        '""""',
        '5" nail',
        "c\rd",
        "\\",
    ]
    lines = [",".join(rng.choices(cells, k=rng.randrange(4))) for _ in range(300)]
    contents = [
        rng.choice(["\n", "\r\n"]).join(rng.choices(lines, k=rng.randrange(6)))
        for _ in range(500)
    ]
    contents.append('"' + 'long ""cell"",\n' * 50_000 + '",end')
    parsed = evaluate(
        spark,
        lambda x: transform(csv_text.split_records(x), csv_text.split_cells),
        contents,
    )
    assert parsed == [by_hand.parse_csv_records(content) for content in contents]


def test_platform_labels_use_first_matching_rule(spark):
    # Synthetic user agents, reduced to the tokens used for classification.
    expected = {
        "iPod; CPU iPhone OS like Mac OS X Safari": ("iPod", "iOS", "Mobile Safari"),
        "iPhone CriOS Safari": ("iPhone", "iOS", "Chrome Mobile iOS"),
        "iPad FxiOS Safari": ("iPad", "iOS", "Firefox iOS"),
        "Android; Tablet Firefox": ("Generic Tablet", "Android", "Firefox Mobile"),
        "Linux; Android Chrome Safari": ("Generic Smartphone", "Android", "Chrome"),
        "MSIE; Windows CE": ("Generic Smartphone", "Windows", "IE"),
        "Macintosh; Mac OS X Safari": ("Mac", "Mac OS X", "Safari"),
        "linux android chrome": ("Desktop", "Other", "Other"),
        None: ("Desktop", "Other", "Other"),
    }
    labels = evaluate(spark, lambda x: struct(*platform_labels(x).values()), expected)
    assert list(map(tuple, labels)) == list(expected.values())
