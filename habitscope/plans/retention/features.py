"""The retention feature table: one row per viewer, a label and 154 features in 16 blocks.

Throughout, a statistic or a count of no events is null, and null spreads through sums and ratios.
The suffix `_0` includes events with a play time of 0, and `_no_0` leaves them out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from habitscope.functions import times
from habitscope.functions.flags import flag, scoped_flag
from habitscope.functions.numbers import ratio, row_argmax, row_argmin
from habitscope.functions.statistics import count_or_null, weighted_mean
from habitscope.operators.aggregates import AGGREGATES
from habitscope.operators.encoding import CategoryDictionary
from habitscope.operators.feature_table import merge_blocks
from habitscope.plans.retention.events import BEHAVIOURS, LABEL, PLAY_TIME
from habitscope.plans.retention.priors import PRIOR_FEATURES
from habitscope.plans.retention.profiles import (
    COHORT_MEASURES,
    COHORTS,
    cohort_feature_name,
)
from habitscope.plans.retention.viewers import (
    ANCHOR_DATE,
    DEMOGRAPHICS,
    ViewerFeatureBuilder,
)

Block = dict[str, Column]

# Completion above which an event is in a band, so the bands overlap. Band 30m is the rest.
COMPLETION_BAND_THRESHOLDS = {"30": 0.3, "50": 0.5, "70": 0.7}
RECENT_DAYS = (1, 3, 5, 7)
COUNTED_FEED_CODES = (0, 1, 2)


def spine(viewers: ViewerFeatureBuilder) -> Block:
    """Encoded demographics and the label."""
    return {name: viewers.profile.column(name) for name in (*DEMOGRAPHICS, LABEL)}


def time_deltas(viewers: ViewerFeatureBuilder) -> Block:
    """Days from events and uploads to the anchor date, and the age of videos when seen."""
    action_days = times.days_to_anchor(col("action_time"), viewers.anchor)
    upload_days = times.days_to_anchor(col("upload_time"), viewers.anchor)
    age_days = col("age_seconds") / times.SECONDS_PER_DAY
    return {
        **_mean_and_std(viewers, "action_time_delta_{}", action_days),
        **_mean_and_std(viewers, "upload_time_delta_{}", upload_days),
        **_mean_and_std(viewers, "action_upload_time_delta_{}", age_days),
        **_mean_and_std(
            viewers, "action_upload_time_delta_{}_no_0", _when_played(age_days)
        ),
    }


def completion(viewers: ViewerFeatureBuilder) -> Block:
    """How much of each video was watched, and the number of events per completion band."""
    return {
        **_mean_and_std(viewers, "video_play_per_{}", col("completion")),
        **_mean_and_std(
            viewers, "video_play_per_{}_no_0", _when_played(col("completion"))
        ),
        **{
            f"valid_play_count_{band}": size
            for band, size in _band_event_counts(viewers).items()
        },
    }


def engagement(viewers: ViewerFeatureBuilder) -> Block:
    """Totals of the five behaviours, and their rates.

    Against what the names suggest, `videonum0` rates are per played event and `videonum` rates per
    event of any kind.
    """
    totals = {
        behaviour: viewers.events.measure(F.sum(f"is_{behaviour}"))
        for behaviour in ("show", "like", "forward", "comment", "click")
    }
    block = {f"{behaviour}_counts": total for behaviour, total in totals.items()}
    block["comm_forw_like_sum"] = totals["comment"] + totals["forward"] + totals["like"]
    block["show_click_sum"] = totals["show"] + totals["click"]
    block["all_behave_sum"] = totals["all_behave"] = sum(totals.values())

    played = viewers.played_count()
    events = viewers.event_count()
    for name in ("show", "click", "like", "forward", "all_behave"):
        block[f"{name}_videonum0_per"] = ratio(totals[name], played)
        block[f"{name}_videonum_per"] = ratio(totals[name], events)
    return block


def watch_time(viewers: ViewerFeatureBuilder) -> Block:
    """Time watched against the length of the videos, and the share never started."""
    offered = viewers.events.measure(F.sum("video_duration"))
    started = viewers.events.measure(F.sum(_when_played(col("video_duration"))))
    watched = viewers.events.measure(F.sum(PLAY_TIME))
    skipped = viewers.events.measure(count_or_null(~col("played")))
    played = viewers.played_count()
    return {
        "video_duration_sum": offered,
        "video_duration_sum_no_0": started,
        "video_playback_time_sum": watched,
        "video_play_sum_per": ratio(watched, offered),
        "valid_video_play_sum_per": ratio(started, offered),
        "video_play_mean": ratio(watched, played),
        "video_duration_mean": ratio(started, played),
        "play_0_video_nums": skipped,
        "play_0_video_nums_per": ratio(skipped, viewers.event_count()),
    }


def breadth(viewers: ViewerFeatureBuilder) -> Block:
    """Events, and different creators, categories and installation channels."""
    has_creator = col("creator").isNotNull()
    return {
        "video_nums_0": viewers.event_count(),
        "video_nums": viewers.played_count(),
        "creator_nums_0": viewers.creators.measure(count_or_null(has_creator)),
        "creator_nums": viewers.creators.measure(
            count_or_null(has_creator & col("played"))
        ),
        "class_nums_0": viewers.distinct_count("classification"),
        "class_nums": viewers.distinct_count("classification", played_only=True),
        "install_nums": viewers.distinct_count("installation_channel"),
    }


def priors(viewers: ViewerFeatureBuilder) -> Block:
    """The mean of six supplied retention probabilities over the user's events."""
    return {name: viewers.prior(name) for name in PRIOR_FEATURES.values()}


def band_engagement(viewers: ViewerFeatureBuilder) -> Block:
    """Totals and rates of the five behaviours, and of all together, per completion band."""
    bands = _band_conditions()
    sizes = _band_event_counts(viewers)
    block = {}
    for behaviour in BEHAVIOURS:
        for band, in_band in bands.items():
            total = viewers.events.measure(F.sum(when(in_band, col(f"is_{behaviour}"))))
            block[f"{behaviour}_{band}_count"] = total
            block[f"{behaviour}_{band}_count_per"] = ratio(total, sizes[band])
    for band in bands:
        total = sum(block[f"{behaviour}_{band}_count"] for behaviour in BEHAVIOURS)
        block[f"all_behave_sum_{band}"] = total
        block[f"all_behave_sum_{band}_per"] = ratio(total, sizes[band])
    return block


def tag_diversity(viewers: ViewerFeatureBuilder) -> Block:
    """Different tags seen, in all and per event."""
    tags = viewers.tags.measure(count_or_null(col("tag").isNotNull()))
    return {
        "all_tag_counts": tags,
        "mean_tag_0": ratio(tags, viewers.event_count()),
        "mean_tag": ratio(tags, viewers.played_count()),
    }


def active_hours(viewers: ViewerFeatureBuilder) -> Block:
    """The earliest and latest hour and minute of activity, whatever the date."""
    hour = times.hour(col("action_time"))
    minute = times.minute(col("action_time"))
    clocks = {
        "play_hour": hour,
        "play_min": minute,
        "valid_play_hour": _when_played(hour),
    }
    block = {
        f"{extreme}_{name}": viewers.events.measure(AGGREGATES[extreme](value))
        for name, value in clocks.items()
        for extreme in ("min", "max")
    }
    block["hour_delta"] = block["max_play_hour"] - block["min_play_hour"]
    block["valid_hour_delta"] = (
        block["max_valid_play_hour"] - block["min_valid_play_hour"]
    )
    return block


def recency(viewers: ViewerFeatureBuilder) -> Block:
    """How close to the anchor date the user's first event lies.

    The last two flags exist only for users who start on that date. They exclude each other: one is
    for activity in the last hour, the other for activity that ends in the two hours before it.
    """
    first = viewers.events.measure(F.min("action_time"))
    latest_hour = viewers.events.measure(F.max(times.hour(col("action_time"))))
    days_left = times.days_to_anchor(first, viewers.anchor)
    return {
        "action_day": times.day(first),
        "action_week": times.weekday(first),
        "action_time_delta": days_left,
        **{f"before_{days}_day": flag(days_left <= days) for days in RECENT_DAYS},
        "is_weekend": flag(times.weekday(first) >= 5),
        "whether_before_1h": scoped_flag(latest_hour == 23, scope=days_left == 0),
        "whether_before_3h": scoped_flag(
            latest_hour.isin(21, 22), scope=days_left == 0
        ),
    }


def gaps(viewers: ViewerFeatureBuilder) -> Block:
    """Seconds between consecutive events, and between consecutive played events."""
    series = (
        ("action_time_diff", "gap", ("max", "mean", "std")),
        ("valid_action_time_diff", "played_gap", ("max", "min", "mean", "std")),
    )
    return {
        f"{prefix}_{name}": viewers.events.measure(AGGREGATES[name](col(gap)), gap)
        / 1000
        for prefix, gap, statistics in series
        for name in statistics
    }


def recommendation_mix(viewers: ViewerFeatureBuilder) -> Block:
    """Which recommendation feeds reached the user, which led to plays, and which dominate."""
    reached = viewers.distinct_count("recommended_type")
    played = viewers.distinct_count("recommended_type", played_only=True)
    counts = {
        f"recommended_type_{code}_counts": viewers.categories.measure(
            F.sum(when(col("recommended_type") == code, col("events"))), "feed_code"
        )
        for code in COUNTED_FEED_CODES
    }
    return {
        "recommended_type_counts": reached,
        "valid_recommended_type_counts": played,
        "recommond_sucess_per": ratio(played, reached),
        **counts,
        "max_recommond_type": row_argmax(list(counts.values())),
        "min_recommond_type": row_argmin(list(counts.values())),
    }


def hot_item_affinity(viewers: ViewerFeatureBuilder) -> Block:
    """The user's different hot creators and their events on hot videos, also as shares."""
    hot_creators = viewers.creators.measure(
        count("whether_hot_creator"), "whether_hot_creator"
    )
    on_hot_videos = F.sum(col("whether_hot_video") * col("events"))
    hot_events = viewers.videos.measure(on_hot_videos, "whether_hot_video")
    return {
        "hot_creator_nums": hot_creators,
        "hot_creator_nums_per": ratio(
            hot_creators, viewers.creators.measure(count("creator"))
        ),
        "hot_video_nums": hot_events,
        "hot_video_nums_per": ratio(
            hot_events, viewers.videos.measure(F.sum("events"))
        ),
    }


def content_age(viewers: ViewerFeatureBuilder) -> Block:
    """The mean age quartile of the videos seen: a leaning towards long-lived content."""
    mean_bin = viewers.videos.measure(
        weighted_mean(col("age_bin"), col("events")), "age_bin"
    )
    return {"action_upload_time_delta_imp_mean": mean_bin}


def cohort_means(viewers: ViewerFeatureBuilder) -> Block:
    """The mean activity of the user's age, gender and education cohorts."""
    names = [
        cohort_feature_name(prefix, measure)
        for measure in COHORT_MEASURES
        for prefix in COHORTS
    ]
    return {name: viewers.profile.column(name) for name in names}


BLOCKS: dict[str, Callable[[ViewerFeatureBuilder], Block]] = {
    "spine": spine,
    "time_deltas": time_deltas,
    "completion": completion,
    "engagement": engagement,
    "watch_time": watch_time,
    "breadth": breadth,
    "priors": priors,
    "band_engagement": band_engagement,
    "tag_diversity": tag_diversity,
    "active_hours": active_hours,
    "recency": recency,
    "gaps": gaps,
    "recommendation_mix": recommendation_mix,
    "hot_item_affinity": hot_item_affinity,
    "content_age": content_age,
    "cohort_means": cohort_means,
}


def build_viewer_features(
    log: DataFrame,
    keep_priors: DataFrame | None = None,
    blocks: Sequence[str] = tuple(BLOCKS),
    dictionary: CategoryDictionary | None = None,
    anchor: date = ANCHOR_DATE,
) -> DataFrame:
    """One row per user of a raw log, with the columns of the named blocks.

    `keep_priors` holds the six lookups, or one row per user of `cross_fitted_priors`. Pass the
    training log's `dictionary` to describe users for scoring.
    """
    viewers = ViewerFeatureBuilder(log, keep_priors, dictionary, anchor)
    return viewers.table(merge_blocks(BLOCKS[name](viewers) for name in blocks))


def get_feature_names_by_block(log: DataFrame) -> dict[str, list[str]]:
    """The feature names of every block. Nothing is computed."""
    viewers = ViewerFeatureBuilder(log)
    return {
        name: [c for c in block(viewers) if c != LABEL]
        for name, block in BLOCKS.items()
    }


def _when_played(value: Column) -> Column:
    return when(col("played"), value)


def _mean_and_std(viewers: ViewerFeatureBuilder, pattern: str, value: Column) -> Block:
    return {
        pattern.format(name): viewers.events.measure(AGGREGATES[name](value))
        for name in ("mean", "std")
    }


def _band_conditions() -> dict[str, Column]:
    above = {
        band: col("completion") > least
        for band, least in COMPLETION_BAND_THRESHOLDS.items()
    }
    return {"30m": ~above["30"], **above}


def _band_event_counts(viewers: ViewerFeatureBuilder) -> dict[str, Column]:
    return {
        band: viewers.events.measure(count_or_null(inside))
        for band, inside in _band_conditions().items()
    }
