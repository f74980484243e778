"""Small input tables covering edge cases. All data is synthetic.

Each log is skewed, with a third of its rows from one user, and has one heavily duplicated row.
Values include all null markers, unparseable and overflowing numbers, NaN, and confusable strings.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from habitscope.sources.schemas import EMBEDDING_COLUMNS, TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}
HOT_USER = 7
NAN = float("nan")
LAST_MIDNIGHT = 1_540_944_000

MISSING = ["-", "", None]
UNPARSEABLE_NUMBERS = [
    "n/a",
    "NaN",
    " 1",
    "+1",
    "1e3",
    "1.",
    "１",
    "1\n",
    "99999999999",
]
# Covers case, whitespace, two Unicode forms of one letter, and two characters UTF-16 misorders.
CONFUSABLE_STRINGS = ["9", "10", "010", "a", "A", "a ", "é", "é", "ｚ", "\U0001f600"]
TAGS = [
    "a$b$",
    "$a$b",
    "a$b",
    "a$$",
    "$",
    "a b$-$",
    '"q,$A$a$a',
    "\U0001f600$",
    *MISSING,
]


def write_table(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write each table as a directory of two files, so that Spark reads multiple partitions."""
    for name, rows in tables.items():
        for part in range(2):
            write_table(
                output_dir / f"{name}.parquet" / f"{part}.parquet", name, rows[part::2]
            )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    events = _generate_video_log(rng, range(-2, 40), 500)
    return {
        "video_log": events,
        "video_log_test": _generate_video_log(
            rng, range(100, 112), 100, extra=["unseen"]
        ),
        "video_log_lines": [
            {"line": line} for line in _generate_log_lines(events[:120])
        ],
        "keep_priors": _priors(rng),
        "user_embeddings": [
            {"uid": uid, **{name: _random_number(rng) for name in EMBEDDING_COLUMNS}}
            for uid in (*range(3, 45), 100, 101)
        ],
        **_generate_travel_tables(rng),
    }


def _generate_video_log(
    rng: random.Random, user_ids: range, num_events: int, extra: Sequence[str] = ()
) -> list[dict]:
    def sample_value(
        common: Sequence[str],
        edge_cases: Sequence[str | None] = (*MISSING, *UNPARSEABLE_NUMBERS),
    ):
        return rng.choice(common if rng.random() < 0.8 else edge_cases)

    def make_event(uid: int) -> dict:
        days_ago = rng.randrange(17) if uid == HOT_USER else uid % 9
        event_time = LAST_MIDNIGHT - days_ago * 86_400 + rng.randrange(0, 86_400, 2_161)
        return {
            "uid": uid,
            "gender": rng.choice(["F", "M", *MISSING]),
            "age": sample_value(["18-24", "<18", "65+", *extra], MISSING),
            "education": sample_value(["school", "college"], MISSING),
            "territory_code": "T7",
            "whether_to_keep": sample_value(
                [str(uid % 2)], ["0", "1", "2", "01", "?", *MISSING]
            ),
            "installation_channel": sample_value(
                [*CONFUSABLE_STRINGS[:4], *extra], MISSING
            ),
            "vid": 1 if rng.random() < 0.33 else rng.randrange(2, 60),
            "classification": sample_value(CONFUSABLE_STRINGS, MISSING),
            "tag": rng.choice(TAGS),
            "creator": sample_value(
                ["c1", "c1", "c1", "C1", "c1 ", "c2", f"c{rng.randrange(9)}"], MISSING
            ),
            "upload_time": rng.choice(
                [
                    None,
                    0,
                    event_time + 99_999,
                    *range(event_time - 999_999, event_time, 99_991),
                ]
            ),
            "video_duration": sample_value(["0", "10", "16", "40", "40000"]),
            "recommended_type": sample_value(["fresh", "related"], MISSING),
            "video_playback_time": sample_value(
                ["0", "0", "-0", "0.0", "1", "3", "5", "7", "28.25", "-1"]
            ),
            "timestamp_of_behavior": event_time * 1000 + rng.choice([0, 0, 999]),
            **{
                f"is_{behaviour}": sample_value(["0", "1", "1", "-2", "32767", "32768"])
                for behaviour in ("show", "click", "comment", "like", "forward")
            },
        }

    events = [
        make_event(HOT_USER if rng.random() < 0.33 else rng.choice(user_ids))
        for _ in range(num_events)
    ]
    minimal_event = {"uid": user_ids[-1] + 1, "vid": 999, "timestamp_of_behavior": -1}
    events += [
        dict.fromkeys(TABLE_SCHEMAS["video_log"]) | minimal_event,
        *[make_event(HOT_USER)] * (num_events // 5),
    ]
    rng.shuffle(events)
    return events


def _generate_log_lines(events: Sequence[Mapping]) -> list[str]:
    def format_line(event: Mapping, **overrides) -> str:
        fields = ({**event, **overrides}[name] for name in TABLE_SCHEMAS["video_log"])
        return "\t".join(
            "" if field is None else str(field).replace("\n", "") for field in fields
        )

    # Deliberately corrupted lines.
    sample = events[0]
    malformed_lines = [
        "",
        " ",
        "\t" * 20,
        format_line(sample)[:30],
        format_line(sample) * 2,
        format_line(sample) + "\t",
    ]
    malformed_lines += [
        format_line(sample, uid=" 7"),
        format_line(sample, vid=2**63),
        format_line(sample, timestamp_of_behavior=1.5),
    ]
    edge_case_lines = [
        format_line(sample, upload_time="soon"),
        format_line(sample, tag='"open\\'),
        format_line(sample, tag="a\rb"),
    ]
    return [*map(format_line, events), *malformed_lines, *edge_case_lines]


def _priors(rng: random.Random) -> list[dict]:
    categories = {
        "installation_channel": [*CONFUSABLE_STRINGS[1:], "-"],
        "action_hour": [str(hour) for hour in range(22)] + ["07"],
        "action_day": [str(day) for day in range(24, 32)],
        "classification": CONFUSABLE_STRINGS[2:],
        "education": ["school", "-"],
        "age": ["<18", "65+", "-"],
    }
    return [
        {"lookup_name": name, "category": category, "keep_proba": _random_number(rng)}
        for name, values in categories.items()
        for category in values
    ]


def _generate_travel_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_row(user_id: int | None = None, **values) -> dict:
        if user_id is None:
            user_id = HOT_USER if rng.random() < 0.4 else rng.randrange(30)
        return {
            "userid": user_id,
            "origin": "test" if user_id % 5 == 0 else "train",
            **values,
        }

    def random_time() -> int:
        return (
            LAST_MIDNIGHT
            - rng.choice([0, 0, 43_200, 9_000_000])
            - rng.randrange(0, 4_200, 200)
        )

    action_types = [*range(1, 10), 5, 6, 7, 12]
    actions = [
        make_row(action_type=rng.choice(action_types), action_time=random_time())
        for _ in range(500)
    ]
    actions += [make_row(HOT_USER, action_type=6, action_time=random_time())] * 100
    actions += [
        make_row(31, action_type=step, action_time=-50 + step) for step in (5, 6, 7, 8)
    ]
    actions += [
        make_row(32, action_type=5, action_time=hour * 3_600) for hour in (3, 15)
    ]
    orders = [
        make_row(
            orderid=rng.randrange(80),
            order_time=random_time(),
            order_type=rng.randrange(2),
            country=rng.choice(["日本", "日本 ", "美国", "泰国", None]),
            continent=rng.choice(["亚洲", "欧洲", "北美洲 ", "", None]),
        )
        for _ in range(160)
    ]
    remarks = [
        None,
        "",
        " padded ",
        'said "so", twice',
        "slash\\",
        "two\nlines",
        "a\r\nb",
        "很好",
    ]
    reviewed_order_ids = [None, *range(60, 99)]
    comments = [
        make_row(
            orderid=rng.choice(reviewed_order_ids),
            rating=_random_number(rng),
            remarks=rng.choice(remarks),
        )
        for _ in range(120)
    ]
    profiles = [
        make_row(
            user_id,
            gender=rng.choice(["F", "M", None]),
            province=rng.choice([*CONFUSABLE_STRINGS, *MISSING]),
            age=rng.choice(["60s", "80s", "80S", "90s ", None]),
        )
        for user_id in range(2, 40)
    ]
    external_features = [
        make_row(
            user_id,
            ext_1=_random_number(rng),
            ext_2=_random_number(rng),
            ext_3=_random_number(rng),
            future_order_type=1,
        )
        for user_id in range(4, 40)
    ]
    return {
        "travel_actions": actions,
        "order_history": [
            *orders,
            *orders[:5],
            make_row(33, orderid=5, order_time=0, order_type=1),
        ],
        "user_comments": comments,
        "user_profiles": profiles,
        "order_future": [
            make_row(user_id, order_type=rng.choice([0, 1, 1, None]))
            for user_id in range(1, 36)
        ],
        "external_features": external_features,
    }


def _random_number(rng: random.Random) -> float | None:
    return (
        rng.choice([None, NAN, 0.5]) if rng.random() < 0.25 else round(rng.random(), 2)
    )
