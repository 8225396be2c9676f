import pytest
from pyspark.sql.functions import col

from cartlens.cleaning import queries
from cartlens.cleaning.agent_families import rules_from_ua_parser, with_agent_families
from cartlens.cleaning.enrichment import with_lifetime_value, with_price_tier
from cartlens.cleaning.losses import filter_by_invariants, rejected_records
from cartlens.cleaning.records import basic_clean, clean
from cartlens.schemas import RAW_SCHEMA
from cartlens.sources.tables import read_table
from tests.support import assert_same_rows, make_df, raw_record, tuples


def make_raw_df(spark, *records):
    return make_df(spark, records, RAW_SCHEMA)


def row_ids(df):
    return sorted(row.row_id for row in df.collect())


def test_email_dedup_trims_is_case_sensitive_and_treats_nulls_as_equal(spark):
    emails = ["a@x", "a@x\t", "A@x", None, "", " "]
    records = [
        raw_record(row_id, email=email) for row_id, email in enumerate(emails, 1)
    ]
    assert row_ids(basic_clean(make_raw_df(spark, *reversed(records)))) == [1, 3, 4, 6]


def test_email_dedup_runs_before_validation(spark):
    raw_df = make_raw_df(
        spark, raw_record(1, price="-1"), raw_record(2, email="user1@example.com")
    )
    assert row_ids(clean(raw_df)) == []
    rejected_df = rejected_records(raw_df).select("row_id", "reason", "first_row_id")
    assert sorted(tuples(rejected_df)) == [
        (1, "invalid_price", None),
        (2, "duplicate_email", 1),
    ]


def test_transaction_id_uses_untrimmed_user_id(spark):
    records = [
        raw_record(1, user_id=" u"),
        raw_record(2, user_id=""),
        raw_record(3, login_time="?"),
    ]
    cleaned_df = (
        basic_clean(make_raw_df(spark, *records))
        .orderBy("row_id")
        .select("user_id", "transact_id")
    )
    assert tuples(cleaned_df) == [
        ("u", "txn_ u_20240102030405"),
        (None, None),
        ("u3", None),
    ]


def test_validation(spark):
    raw_df = make_raw_df(
        spark,
        raw_record(1, logout_time="2024-01-02 03:04:05"),
        raw_record(2, purchase_status=" COMPLETED"),
        raw_record(3, logout_time="2024-01-02"),
        raw_record(4, price="NaN"),
        raw_record(5, price="0"),
        raw_record(6, purchase_status="refunded"),
        raw_record(7, account_updated="2020-01-01"),
    )
    assert row_ids(clean(raw_df)) == [1, 2, 7]
    assert row_ids(filter_by_invariants(raw_df)) == [2, 6]


def test_valid_and_rejected_records_reconcile_with_input(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "activity_raw")
    valid_df = raw_df.join(clean(raw_df), "row_id", "left_semi")
    rejected_df = rejected_records(raw_df).select(*raw_df.columns)
    assert_same_rows(tuples(valid_df) + tuples(rejected_df), tuples(raw_df))


@pytest.mark.parametrize(
    ("prices", "tiers"),
    [
        (
            [1, 2, 3, 4, 5, None],
            ["Budget", "Budget", "Standard", "Premium", "Luxury", None],
        ),
        ([1, 2], ["Budget", "Luxury"]),
        ([1, 1, 1, 1, 9, None], ["Standard"] * 6),
        ([None], ["Standard"]),
    ],
)
def test_price_tiers(spark, prices, tiers):
    result_df = with_price_tier(
        make_df(spark, [(price,) for price in prices], "price double")
    )
    assert tuples(result_df) == list(zip(prices, tiers))


def test_lifetime_value_ignores_status_and_does_not_aggregate_null_users(spark):
    rows = [("a", 10.0), ("a", 20.0), ("b", None), (None, 5.0), (None, 6.0)]
    result_df = with_lifetime_value(
        make_df(spark, rows, "user_id string, price double")
    )
    assert_same_rows(
        tuples(result_df), [(*row, 30.0 if row[0] == "a" else 0.0) for row in rows]
    )


# Synthetic user agents based on real formats, mapped to their expected device, OS and browser.
WEBKIT = "AppleWebKit/537.36 (KHTML, like Gecko)"
EXPECTED_AGENT_FAMILIES = {
    "Mozilla/5.0 (compatible; Googlebot/2.1; +http://example.com/bot.html)": (
        "Spider|Other|Googlebot"
    ),
    "pagefetch/1.0 (+https://crawler.example/about)": "Spider|Other|pagefetch",
    "facebookexternalhit/1.1": "Spider|Other|facebookexternalhit",
    " curl/8.4.0": "Other|Other|curl",
    f"Mozilla/5.0 (Windows NT 10.0) {WEBKIT} Chrome/120.0 Safari/537.36 Edg/120.0": (
        "Other|Windows|Edge"
    ),
    f"Mozilla/5.0 (X11; CrOS x86_64) {WEBKIT} Chrome/120.0 Safari/537.36": "Other|Chrome OS|Chrome",
    "Mozilla/5.0 (X11; Ubuntu; Linux x86_64; rv:99.0) Firefox/99.0": "Other|Ubuntu|Firefox",
    "Mozilla/5.0 (Linux; Android 13; SM-G991B) SamsungBrowser/23.0 Chrome/115.0": (
        "Samsung SM-G991B|Android|Samsung Internet"
    ),
    "Mozilla/5.0 (Linux; Android 14; Pixel 8 Build/U1; wv) Chrome/120.0": (
        "Pixel 8|Android|Chrome Mobile WebView"
    ),
    "Mozilla/5.0 (Linux; Android 9; CUBOT X19) Chrome/99.0 Mobile Safari": (
        "CUBOT X19|Android|Chrome Mobile"
    ),
    "Mozilla/5.0 (Linux; Android 10; K) Chrome/99.0 Mobile Safari/537 OPR/70": (
        "Generic Smartphone|Android|Opera Mobile"
    ),
    "Mozilla/5.0 (Android 9; Tablet; rv:60.0) Gecko/60.0 Firefox/60.0": (
        "Generic Tablet|Android|Firefox Mobile"
    ),
    "Mozilla/5.0 (iPhone; CPU iPhone OS 17_0 like Mac OS X) Instagram 300.0": (
        "iPhone|iOS|Instagram"
    ),
    "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15) Version/17.0 Safari/605.1": (
        "Mac|Mac OS X|Safari"
    ),
    "-": "Other|Other|Other",
    "": "Other|Other|Other",
    None: "Other|Other|Other",
}


def test_detailed_agent_families(spark):
    agents_df = make_df(
        spark, [(agent,) for agent in EXPECTED_AGENT_FAMILIES] * 2, "user_agent string"
    )
    expected = [
        (agent, *labels.split("|")) for agent, labels in EXPECTED_AGENT_FAMILIES.items()
    ] * 2
    assert_same_rows(tuples(with_agent_families(agents_df)), expected)


def test_supports_external_ua_parser_rules(spark):
    parser_config = {
        "device_parsers": [
            {"regex": r"acme (\w+)", "regex_flag": "i", "device_replacement": "Acme $1"}
        ],
        "os_parsers": [{"regex": "(FooOS)"}],
        "user_agent_parsers": [
            {"regex": r"(Surf)/\d", "family_replacement": "$1 Mobile"}
        ],
    }
    agents_df = make_df(spark, [("Surf/2 (FooOS; ACME Z9)",)], "user_agent string")
    (labelled_row,) = tuples(
        with_agent_families(agents_df, rules_from_ua_parser(parser_config))
    )
    assert labelled_row[1:] == ("Acme Z9", "FooOS", "Surf Mobile")


@pytest.mark.usefixtures("no_broadcast")
def test_detailed_families_match_simple_labels_for_common_browsers(spark, sample_dir):
    detailed_df = with_agent_families(read_table(spark, sample_dir, "activity_raw"))
    simple_df = queries.classify_user_agents(spark, sample_dir)
    assert row_ids(detailed_df) == row_ids(simple_df)
    joined_df = detailed_df.join(simple_df, "row_id").filter(col("browser") != "Other")
    assert joined_df.filter("os <> os_family OR browser <> browser_family").isEmpty()
