"""Tests for API feed ingestion. All payloads are synthetic and most are intentionally malformed."""

import json
import random

from cartlens.schemas import MESSAGE_SCHEMA
from cartlens.sources.api_feed import MessageStore, parse_messages
from tests.support import SimulatedFailure, ts, make_df, stop, tuples

SENT_AT = ts("2024-11-02 10:00")


def deliveries(spark, payloads, first_id=0):
    rows = [
        (message_id, SENT_AT, payload)
        for message_id, payload in enumerate(payloads, first_id)
    ]
    return make_df(spark, rows, MESSAGE_SCHEMA)


def is_single_json_object(payload):
    try:
        return isinstance(json.loads(payload, parse_constant=stop), dict)
    except (SimulatedFailure, TypeError, ValueError):
        return False


def test_well_formed_requires_single_valid_json_object(spark):
    rng = random.Random(4)
    valid_json = '{"email": "a\\u00e9\\n", "price": -1.5e2, "x": [1, {"y": null}], "city": {"a": true}}'
    payloads = [
        None,
        "",
        " ",
        "{}",
        " {}\n",
        "null",
        "[]",
        "[{}]",
        '"{}"',
        "{}{}",
        "{},{}",
        "{}]",
        "{},{}]",
        '{},{"seal":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":1,"a":2}',
        '{"seal":5}',
        '{"a":"\t"}',
        '{"a":[{}',
        '{"a":"',
        "{} // note",
        "\N{BYTE ORDER MARK}{}",
        '{"user_id":"x"}],"parts":[{"user_id":"y"}',
        '],"parts":[{}',
        "{}]}",
        '{}],"corrupt":[{}',
        '{},{"seal":null}]}',
    ]
    for _ in range(3_000):
        pos = rng.randrange(len(valid_json) + 1)
        payloads.append(
            valid_json[:pos]
            + rng.choice(["", *'{}[]",:\\ 0.e-x'])
            + valid_json[pos + rng.randrange(3) :]
        )
    payloads += [valid_json[:pos] for pos in range(len(valid_json))]
    actual = tuples(
        parse_messages(deliveries(spark, payloads)).select("payload", "well_formed")
    )
    assert [
        (payload, well_formed)
        for payload, well_formed in actual
        if well_formed != is_single_json_object(payload)
    ] == []


def test_invalid_field_does_not_affect_other_fields(spark):
    payloads = [
        '{"email": " a ", "is_active": 1, "price": " 1.2e3\\t", "city": ["x"], "Email": "b"}',
        '{"extra": {"email": "nested"}, "price": {"a": 1}, "is_active": "", "email": null}',
        '{"price": 1e999, "is_active": 123456789012345678901234567890, "email": "\\u00e9"}',
    ]
    parsed_df = parse_messages(deliveries(spark, payloads)).select(
        "email", "is_active", "price"
    )
    assert tuples(parsed_df) == [
        (" a ", "1", 1200.0),
        (None, "", None),
        ("é", "123456789012345678901234567890", None),
    ]


def test_ingest_deduplicates_reruns_and_redeliveries(spark, tmp_path):
    store = MessageStore(spark, str(tmp_path))
    batch_df = deliveries(spark, ['{"email": "a"}', "{broken", None])
    store.ingest(batch_df.union(batch_df))
    store.ingest(batch_df.union(deliveries(spark, ["{}"], first_id=3)))
    assert sorted(tuples(store.records().select("message_id", "email"))) == [
        (0, "a"),
        (3, None),
    ]
    assert sorted(tuples(store.quarantine())) == [
        (1, SENT_AT, "{broken"),
        (2, SENT_AT, None),
    ]
