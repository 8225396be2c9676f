"""Test user agent classification with a large rule base against a sequential Python reference."""

import re
from contextlib import suppress
from functools import cache

import pytest

from cartlens.cleaning import queries
from cartlens.cleaning.agent_families import read_rule_base
from cartlens.cleaning.records import clean
from cartlens.schemas import CLEANED_COLUMNS, PLATFORM_COLUMNS, RAW_SCHEMA
from tests import by_hand
from tests.support import (
    assert_same_rows,
    make_df,
    raw_record,
    run_sql,
    tuples,
    write_tables,
)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.full_user_agent_families, "activity_raw"),
        (queries.long_tail_agent_families, "raw_agents"),
    ],
)
def test_labels_come_from_first_matching_rule(spark, sample_dir, query, table):
    rules = []
    for _, kind, pattern, label in sorted(
        run_sql(sample_dir, "FROM user_agent_rules")[1]
    ):
        with suppress(re.error):
            rules.append((kind, re.compile(pattern, re.ASCII), label or "$1"))

    @cache
    def classify_agent(agent, target_kind):
        for kind, pattern, label in rules:
            if (
                agent
                and kind == target_kind
                and (match := pattern.search(by_hand.strip(agent)))
            ):
                groups = dict(enumerate(match.groups(""), 1))
                family = re.sub(
                    r"\$([1-9])", lambda ref: groups.get(int(ref[1]), ""), label
                )
                return family.strip(" ") or "Other"
        return "Other"

    expected = [
        (
            row_id,
            agent,
            *(classify_agent(agent, kind) for kind in ("device", "os", "browser")),
        )
        for row_id, agent in run_sql(
            sample_dir, f"SELECT row_id, user_agent FROM {table}"
        )[1]
    ]
    assert_same_rows(tuples(query(spark, sample_dir)), expected)
    assert len(rules) > 1_000


def test_clean_uses_labels_from_rule_file(spark, tmp_path):
    # Synthetic rules and user agents; one regex is intentionally invalid.
    rules = [
        (5, "device", r"Acme (\S+)", "later"),
        (2, "device", r"Acme (\S+)", "It's $1$2"),
        (1, "device", "[broken", "never"),
        (3, "os", r"(\w+OS)", None),
        (4, "engine", ".", "ignored"),
    ]
    path = f"{write_tables(tmp_path, user_agent_rules=rules)}/user_agent_rules.parquet"
    agents = ["Acme $2\\é FooOS", "BarOS", None]
    records = [
        raw_record(row_id, user_agent=agent) for row_id, agent in enumerate(agents)
    ]
    cleaned_df = clean(
        make_df(spark, records, RAW_SCHEMA), agent_rules=read_rule_base(spark, path)
    )
    assert cleaned_df.columns == ["row_id", *CLEANED_COLUMNS]
    assert tuples(cleaned_df.orderBy("row_id").select(PLATFORM_COLUMNS)) == [
        ("It's $2\\é", "FooOS", "Other"),
        ("Desktop", "BarOS", "Other"),
        ("Desktop", "Other", "Other"),
    ]
