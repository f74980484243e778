"""Test every feature block on small synthetic inputs against hand-computed values."""

from __future__ import annotations

import pytest

from habitscope.plans.retention.feature_queries import (
    retention_features,
    retention_test_features,
)
from habitscope.plans.retention.features import BLOCKS
from habitscope.plans.travel.features import STANDARD_BLOCKS, build_traveller_features
from habitscope.plans.travel.travellers import SUFFIX_FEATURES
from habitscope.sources.schemas import TABLE_SCHEMAS
from tests.awkward_tables import write_tables
from tests.frames import create_input_df

SECONDS_PER_DAY = 86_400
# Wednesday, 31 October 2018, 22:00.
BASE_TIMESTAMP = 1_541_023_200
VIDEO_FIELDS = ("creator", "classification", "tag", "video_duration", "upload_time")
VIDEOS = {
    1: ("a", "x", "p$q$", "10", BASE_TIMESTAMP - SECONDS_PER_DAY),
    2: ("b", "y", "q$r", "20", BASE_TIMESTAMP - 3 * SECONDS_PER_DAY),
}

EXPECTED_VIEWER_FEATURES = {
    "spine": {"gender": 1, "age": 0, "whether_to_keep": 1},
    "time_deltas": {"action_time_delta_mean": 0, "upload_time_delta_mean": 5 / 3},
    "completion": {"video_play_per_mean_no_0": 0.75, "valid_play_count_30": 2},
    "engagement": {
        "all_behave_sum": 6,
        "click_videonum0_per": 1,
        "click_videonum_per": 0.667,
    },
    "watch_time": {
        "video_duration_sum": 40,
        "video_play_sum_per": 0.625,
        "play_0_video_nums": 1,
    },
    "breadth": {
        "video_nums_0": 3,
        "video_nums": 2,
        "creator_nums_0": 2,
        "install_nums": 1,
    },
    "priors": {"class_keep_proba_mean": 0.7, "action_hour_keep_proba_mean": 0.4},
    "band_engagement": {
        "like_70_count": 1,
        "like_30_count_per": 0.5,
        "click_30m_count": 0,
    },
    "tag_diversity": {"all_tag_counts": 3, "mean_tag": 1.5},
    "active_hours": {"min_play_hour": 22, "hour_delta": 1},
    "recency": {
        "action_day": 31,
        "action_week": 2,
        "whether_before_1h": 1,
        "is_weekend": 0,
    },
    "gaps": {"action_time_diff_mean": 1805, "valid_action_time_diff_min": 3610},
    "recommendation_mix": {
        "recommended_type_0_counts": 2,
        "recommended_type_2_counts": None,
    },
    "hot_item_affinity": {"hot_creator_nums_per": 0.5, "hot_video_nums": 0},
    "content_age": {"action_upload_time_delta_imp_mean": 1},
    "cohort_means": {
        "age_video_nums_imp": 2,
        "gender_video_nums_imp": 3,
        "age_hour_delta_imp": 0.5,
    },
}
EXPECTED_TRAVELLER_FEATURES = {
    "spine": {"order_type": 1, "gender": 1, "ext_1": 0.5},
    "order_stats": {
        "history_count": 2,
        "orderid_drops": 1,
        "id_ratio_std": 1.5 / 2**0.5,
    },
    "destinations": {"japan_count": 1, "north_america_count": 1, "europe_count": 0},
    "comment_stats": {"rating_min": 3, "orphan_count": 1, "orphan_orderid_offset": 79},
    "trailing_counts": {"type_5_within_600": 1, "type_5_within_1800": 2},
    "type_timing": {"dwell_mean_5": 100, "gap_median_5": 900, "dwell_max_10": 100},
    "type_offsets": {"last_diff_6_5": 100, "diff_ratio_6_5": 1, "last_diff_7_5": -2900},
    "type_share": {"type_share_5": 2 / 7, "type_share_2": 0},
    "type_recency": {
        "action_last_1": 2000,
        "action_last_7": 100_000,
        "action_last_5_6": 100,
    },
    "last_event_timing": {
        "action_long_6": 100_000,
        "action_gap_5": 800,
        "last_type_long": 2900 / 6,
    },
    "activity_span": {"action_count": 7, "early_time": 100, "last_minute": 50},
    "same_period_orders": {"same_hour_orders": 2, "same_minute_orders": 0},
    "suffix_rates": {SUFFIX_FEATURES[1]: 1 / 3, SUFFIX_FEATURES[2]: 0},
}


def make_view_event(
    uid: int, offset_seconds: int, vid: int, playback_time: int, feed: str
) -> dict:
    return {
        **{
            "uid": uid,
            "gender": "m" if uid == 1 else "f",
            "age": "20",
            "whether_to_keep": "1",
        },
        **{"vid": vid, **dict(zip(VIDEO_FIELDS, VIDEOS[vid]))},
        **{
            "is_show": "1",
            "is_click": str(int(playback_time > 0)),
            "is_like": str(int(playback_time == 20)),
        },
        **{"is_comment": "0", "is_forward": "0", "recommended_type": feed},
        "video_playback_time": str(playback_time),
        "timestamp_of_behavior": (BASE_TIMESTAMP + offset_seconds) * 1000,
    }


def make_training_records(table_name: str, rows: list[tuple]) -> list[dict]:
    return [
        {**dict(zip(TABLE_SCHEMAS[table_name], row)), "origin": "train"} for row in rows
    ]


@pytest.fixture(scope="module")
def video_tables(tmp_path_factory) -> str:
    events = [
        (1, 0, 1, 5, "f0"),
        (1, 10, 1, 0, "f0"),
        (1, 3610, 2, 20, "f1"),
        (2, -SECONDS_PER_DAY, 1, 10, "f0"),
    ]
    priors = [
        ("classification", "x", 0.9),
        ("classification", "y", 0.3),
        ("action_hour", "23", 0.4),
    ]
    tables = {
        "video_log": [make_view_event(*event) for event in events],
        "video_log_test": [make_view_event(*events[2])],
        "keep_priors": make_training_records("keep_priors", priors),
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.fixture(scope="module")
def viewer(spark, video_tables):
    return min(retention_features(spark, video_tables).collect())


@pytest.fixture(scope="module")
def traveller(spark):
    actions = [(1, 1000), (5, 2000), (6, 2100), (5, 2900), (6, 3000)]
    rows_by_table = {
        "travel_actions": [
            *((10, *action) for action in actions),
            (11, 6, 10),
            (11, 8, 20),
        ],
        "order_history": [
            (10, 20, 100, 0, "日本", "亚洲"),
            (10, 5, 200, 1, "美国", "北美洲"),
        ],
        "user_comments": [(10, 20, 5.0), (10, 99, 3.0)],
        "user_profiles": [(10, "m"), (11, "f")],
        "order_future": [(10, 1), (11, 0)],
        "external_features": [(10, 0.5)],
    }
    features_df = build_traveller_features(
        lambda name: create_input_df(
            spark, name, make_training_records(name, rows_by_table[name])
        )
    )
    return min(features_df.collect())


@pytest.mark.parametrize("block", BLOCKS)
def test_viewer_block(viewer, block):
    assert {
        name: viewer[name] for name in EXPECTED_VIEWER_FEATURES[block]
    } == pytest.approx(EXPECTED_VIEWER_FEATURES[block])


@pytest.mark.parametrize("block", [block.__name__ for block in STANDARD_BLOCKS])
def test_traveller_block(traveller, block):
    assert {
        name: traveller[name] for name in EXPECTED_TRAVELLER_FEATURES[block]
    } == pytest.approx(EXPECTED_TRAVELLER_FEATURES[block])


def test_reuses_training_encoding_when_test_log_lacks_categories(spark, video_tables):
    columns = ["gender", "recommended_type_0_counts", "recommended_type_1_counts"]
    assert retention_test_features(spark, video_tables)[columns].collect() == [
        (1, None, 1)
    ]
