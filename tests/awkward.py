"""Generate a small dataset that consists mostly of edge cases.

All data is synthetic, including the corrupted payloads. Values are sampled from short lists
so that ties, duplicate keys and boundary values occur frequently.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.building import at, make_payload, written

INT_MAX = 2**31 - 1

COMPOSED = "\N{LATIN SMALL LETTER E WITH ACUTE}"
DECOMPOSED = "e\N{COMBINING ACUTE ACCENT}"
# WIDE_A sorts before BALLOON by code point, but after it in UTF-16.
WIDE_A = "\N{FULLWIDTH LATIN SMALL LETTER A}"
BALLOON = "\N{BALLOON}"

HASHTAGS = [
    "a",
    "b",
    "c",
    "A",
    "a ",
    "#a",
    "",
    COMPOSED,
    DECOMPOSED,
    WIDE_A,
    BALLOON,
    "None",
    "ΟΣ",
]
ACCOUNTS = ["ann", "Ann", "bob", "cy", "dee", "eve", "flo", "gus", "", None]
LOCATIONS = ["Oslo", "oslo", " Oslo", "Lima", "", None]
TEXTS = [
    "buy #a",
    f"#b,#{COMPOSED} ##c#a",
    f'"hi"\\\t\n #{DECOMPOSED} #',
    "plain",
    "  ",
    "",
    None,
]
NUMBERS = [0, 1, 2, 3, 7, 40, -1, INT_MAX, None]
BAD_TIMES = [
    "2026-02-30 10:00:00",
    "2026-03-08 24:00:00",
    "2026-03-08 02:00:60",
    "2026-03-08T02:00:00",
    "2026-3-8 2:00:00",
    "2026-03-08 02:00:00.5",
    "2026-03-08 02:00:00\n",
    " 2026-03-08 02:00:00",
    "0000-01-01 00:00:00",
    "",
    None,
]
OLD_TIMES = ["1970-01-01 00:00:00", "1969-12-31 19:00:07", "1500-06-01 12:34:56"]
BAD_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"plain text",
    b'[{"timestamp": "2026-03-08 02:00:00"}]',
    b'{"timestamp": "2026-03-08 02:00:00", "hashtags": ["a"',
    b'{"timestamp": "2026-03-08 02:00:00", "window_start": "2026-03-08 02:00:00"} and more',
    b'{"timestamp": "2026-03-08 02:00:00", "hashtags": ["\xff"]}',
]
QUARTER_HOUR = timedelta(minutes=15)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = Random(seed)
    tweets = [_random_tweet(rng) | {"record_id": i - 5} for i in range(900)]
    counts = _random_stored_counts(rng)
    summary_starts = [at(15 * i) for i in rng.sample(range(-9, 150), 120)]
    return {
        "tweets": _with_duplicates(rng, tweets),
        "raw_tweets": _topic(
            rng, "raw-tweets", [_random_raw_tweet(rng) for _ in range(500)]
        ),
        "stored_counts": counts,
        "stored_summaries": [_random_summary(rng, start) for start in summary_starts],
        "count_messages": _topic(
            rng,
            "processed-hashtags",
            [_random_count_message(rng, counts) for _ in range(300)],
        ),
        "summary_messages": _topic(
            rng, "window-summaries", [_random_summary_message(rng) for _ in range(150)]
        ),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_tweet(rng: Random) -> dict:
    minute = rng.choice([-1440, 0, 0, 1440]) + rng.randrange(100)
    arrived_at = at(minute) + timedelta(seconds=rng.choice([0, 0, 30, 59.999999]))
    posted_at = at(minute - rng.choice([0, 0, 0, 0, 1, 10, 15, 25, 70, 2000, -5]))
    rare_tags = [f"rare{rng.randrange(60)}" for _ in range(3)]
    tags = rng.choices([*HASHTAGS, *rare_tags, "a", "b", None], k=rng.randrange(6))
    oversized_tags = [f"long{i}" for i in rng.sample(range(90), 25)] + ["x" * 256]
    timestamps = [written(posted_at), rng.choice(BAD_TIMES), rng.choice(OLD_TIMES)]
    return {
        "arrived_at": arrived_at,
        "user_id": rng.choice(ACCOUNTS),
        "timestamp": rng.choices(timestamps, [90, 8, 2])[0],
        "content": rng.choice(TEXTS),
        "hashtags": rng.choices([tags, None, oversized_tags], [94, 5, 1])[0],
        "location": rng.choice(LOCATIONS),
        "likes": rng.choice(NUMBERS),
        "retweets": rng.choice(NUMBERS),
    }


def _random_raw_tweet(rng: Random) -> dict:
    tweet = _random_tweet(rng)
    if rng.random() < 0.05:
        tweet["hashtags"] = [1, True, ["a"], {"k": "v"}, BALLOON * 255]
    return tweet


def _random_stored_counts(rng: Random) -> list[dict]:
    rows_by_key = {}
    for _ in range(2500):
        start = at(
            15 * rng.randrange(-100, 120) + rng.choices([0, 7, 0.001], [96, 3, 1])[0]
        )
        written_at = at(rng.choice([0, 45, 75.5, 600]) + rng.randrange(61) / 2)
        hashtag = rng.choice([*HASHTAGS, *HASHTAGS, f"rare{rng.randrange(30)}"])
        start = rng.choices([start, at(15 * rng.randrange(4)), None], [80, 17, 3])[0]
        rows_by_key[written_at, hashtag] = {
            "timestamp": written_at,
            "hashtag": hashtag,
            "count": rng.choice(
                NUMBERS if hashtag in "abA" else [1, 1, 2, 3, 12, 0, None]
            ),
            "window_start": start,
            "window_end": rng.choices(
                [(start or written_at) + QUARTER_HOUR, None], [95, 5]
            )[0],
        }
    return list(rows_by_key.values())


def _random_summary(rng: Random, start: datetime) -> dict:
    return {
        "window_start": start,
        "window_end": rng.choice(
            [start + QUARTER_HOUR, start + QUARTER_HOUR, start + 2 * QUARTER_HOUR, None]
        ),
        "total_tweets": rng.choice(NUMBERS),
        "unique_hashtags": rng.choice(NUMBERS),
        "most_popular_hashtag": rng.choice(["a", "b", "a ", "", None]),
    }


def _random_arrival_time(rng: Random) -> datetime:
    return at(rng.randrange(8) / 2) + timedelta(microseconds=rng.choice([0, 0, 1]))


def _random_summary_message(rng: Random) -> dict:
    return _random_summary(rng, at(15 * rng.randrange(12))) | {
        "arrived_at": _random_arrival_time(rng)
    }


def _random_count_message(rng: Random, counts: list[dict]) -> dict:
    start = at(15 * rng.randrange(4))
    overrides = [
        {},
        {"count": rng.choice(NUMBERS)},
        {"window_start": start, "window_end": start + QUARTER_HOUR},
        {"timestamp": at(5000), "window_start": start},
    ]
    return (
        rng.choice(counts[:60])
        | rng.choice(overrides)
        | {"arrived_at": _random_arrival_time(rng)}
    )


def _topic(rng: Random, topic: str, messages: list[dict]) -> list[dict]:
    """Serialize messages as topic records, injecting corruption, resends and duplicates."""
    rows: list[dict] = []
    offset = -70
    for message in messages:
        arrived_at = message.pop("arrived_at")
        field_to_corrupt = rng.choice(list(message))
        if rng.random() < 0.08:
            message[field_to_corrupt] = rng.choice(
                ["12", 3.5, INT_MAX + 1, {"k": [1]}, False, None]
            )
        elif rng.random() < 0.03:
            del message[field_to_corrupt]
        resent_payload = rng.choice(rows)["value"] if rows else None
        payloads = [make_payload(**message), rng.choice(BAD_PAYLOADS), resent_payload]
        offset += rng.choice([1, 1, 1, 2, 130])
        rows.append(
            {
                "msg_offset": offset,
                "msg_partition": rng.randrange(2),
                "topic": topic,
                "arrived_at": arrived_at,
                "value": rng.choices(payloads, [84, 8, 8])[0],
            }
        )
    return _with_duplicates(rng, rows)
