"""Tests for JSON payload decoding and encoding. The malformed payloads are synthetic."""

import json
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.operators.messages import encode_messages, decode, validate_tweets
from tagtide.schemas import TWEET_MESSAGE
from tests.awkward import BAD_TIMES, BALLOON, INT_MAX
from tests.building import START, make_payload, make_records_df, make_tweets_df

NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b"42",
    b'"text"',
    b"null",
    b'[{"user_id": "ann"}]',
    b'{"user_id": "ann"',
    b'{"user_id": "ann",}',
    b'{"user_id": "ann"} tail',
    b'{"user_id": "ann"}]',
    b'{"user_id": "ann"}{"user_id": "bob"}',
    b'{"user_id": "ann"},{"user_id": "bob"}',
    b'{"user_id": "ann"}],"other":[',
    b'{"user_id": "ann"}],"closed":true} tail',
    b'{"user_id": "ann"}}',
    b'{"user_id": "ann", "extra": {}',
    b'{"user_id": "ann", "content": "cut at }',
    b"{'user_id': 'ann'}",
    b'{"user_id": "ann", "likes": NaN}',
    b'{"user_id": "ann", "likes": 01}',
    b'{"user_id": "ann", "hashtags": ["a", tru]}',
    b'{"user_id": "ann", "extra": "line\nbreak"}',
    b'{"user_id": "ann", "content": "\\q"}',
    b'{"user_id": "ann", "extra": "\xc3("}',
]


def decode_payloads(spark, payloads):
    rows = decode(make_records_df(spark, payloads), TWEET_MESSAGE).collect()
    return sorted(rows, key=lambda row: row.msg_offset)


def test_malformed_and_non_object_payloads_decode_to_nulls(spark):
    for payload, row in zip(
        NON_OBJECT_PAYLOADS, decode_payloads(spark, NON_OBJECT_PAYLOADS), strict=True
    ):
        assert not row.is_object, payload
        assert [row[name] for name in TWEET_MESSAGE.names] == [None] * 7, payload


def test_type_mismatch_does_not_affect_other_fields(spark):
    bad_fields = [
        {"likes": bad}
        for bad in ("12", 3.5, 5.0, INT_MAX + 1, True, [1], {"user_id": "x"})
    ]
    bad_fields += [{"hashtags": bad} for bad in ("a,b", "", 7, {"location": "x"})]
    bad_fields += [{"timestamp": bad} for bad in (*BAD_TIMES, 1778891441690)]
    rows = decode_payloads(
        spark,
        [make_payload(user_id="ann", **field, retweets=-3) for field in bad_fields],
    )
    for field, row in zip(bad_fields, rows, strict=True):
        assert [row[name] for name in TWEET_MESSAGE.names] == [
            "ann",
            *[None] * 5,
            -3,
        ], field


def test_non_string_values_in_string_fields_decode_as_json_text(spark):
    (row,) = decode_payloads(
        spark, [make_payload(user_id=7, content={"k": [1]}, hashtags=[True, None, 1.5])]
    )
    assert (row.user_id, row.content, row.hashtags) == (
        "7",
        '{"k":[1]}',
        ["true", None, "1.5"],
    )


def test_payload_with_embedded_braces_is_valid(spark):
    payloads = [
        make_payload(content="a } b"),
        make_payload(content="a } b", extra={"k": {}}) + b" ",
    ]
    assert [row.content for row in decode_payloads(spark, payloads)] == ["a } b"] * 2


def test_decode_matches_strict_json_parser_on_fuzzed_payloads(spark):
    rng = Random(6)
    valid_payload = make_payload(
        hashtags=["a", None], extra=[1.5, True], likes=3, user_id='"ann"'
    )
    tokens = [b"", *(bytes([byte]) for byte in b'{}[]",:\\ 0e-.\n\xff'), b"{}", b"null"]
    payloads = []
    for _ in range(4000):
        payload = valid_payload
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(payload) + 1)
            payload = (
                payload[:offset]
                + rng.choice(tokens)
                + payload[offset + rng.randrange(3) :]
            )
        payloads.append(payload)
    for payload, row in zip(payloads, decode_payloads(spark, payloads), strict=True):
        try:
            parsed = json.loads(payload.decode())
        except ValueError:
            parsed = None
        assert row.is_object == isinstance(parsed, dict), payload
        if row.is_object:
            likes = parsed.get("likes")
            user_id = parsed.get("user_id")
            assert row.likes == (likes if type(likes) is int else None), payload
            assert row.user_id == user_id or not isinstance(user_id, str), payload


def test_field_names_are_case_sensitive_and_unknown_fields_are_ignored(spark):
    payload = (
        b" "
        + make_payload(User_id="x", body=1, closed=False, fault="x", timestamp=START)
        + b"\n"
    )
    (row,) = decode_payloads(spark, [payload])
    assert (row.is_object, row.user_id, row.timestamp) == (True, None, START)


@pytest.mark.parametrize(
    ("value", "reason"),
    [
        (None, "empty"),
        (b" ", "not_json_object"),
        (b"{}", "bad_timestamp"),
        (make_payload(timestamp=START, hashtags=""), "bad_hashtags"),
        (make_payload(timestamp=START, hashtags=["x" * 256, None]), "null_hashtag"),
        (make_payload(timestamp=START, hashtags=["x" * 256]), "long_hashtag"),
        (make_payload(timestamp=START, hashtags=[BALLOON * 255]), None),
        (make_payload(timestamp=START, hashtags=None, likes="many"), None),
    ],
)
def test_validation_reports_first_failure_reason(spark, value, reason):
    assert validate_tweets(make_records_df(spark, [value])).first().reason == reason


optional_strings = st.none() | st.text()
optional_integers = st.none() | st.integers(-INT_MAX - 1, INT_MAX)
tweets = st.fixed_dictionaries(
    {
        "user_id": optional_strings,
        "timestamp": st.datetimes().map(lambda dt: dt.isoformat(" ", "seconds")),
        "content": optional_strings,
        "hashtags": st.none() | st.lists(optional_strings),
        "location": optional_strings,
        "likes": optional_integers,
        "retweets": optional_integers,
    }
)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(tweets, min_size=5, max_size=20))
def test_encode_decode_round_trip(spark, originals):
    messages = encode_messages(
        make_tweets_df(spark, originals), TWEET_MESSAGE, "record_id"
    )
    payloads = [row.value for row in sorted(messages.collect())]
    rows = decode_payloads(spark, [payload.encode() for payload in payloads])
    for original, payload, row in zip(originals, payloads, rows, strict=True):
        ordered_fields = {name: original[name] for name in TWEET_MESSAGE.names}
        expected_json = json.dumps(
            ordered_fields, ensure_ascii=False, separators=(",", ":")
        )
        # Compare case-insensitively: hex digits in escape sequences may differ in case.
        assert payload.lower() == expected_json.lower()
        decoded = {name: row[name] for name in original} | {
            "timestamp": str(row.timestamp)
        }
        assert decoded == json.loads(payload) == original
