"""Load monitoring: batch previews, late-arriving data, feed freshness and volume anomalies."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.calendar import whole_seconds_between
from loanloom.functions.sql import exprs, all_not_null, timestamp_literal
from loanloom.models.staging import LOAN_KEY
from loanloom.operators.incremental import (
    MIN_WATERMARK,
    get_high_watermark,
    filter_after_watermark,
)
from loanloom.operators.joins import spread_join
from loanloom.operators.ordering import with_block_id, with_previous
from loanloom.operators.rows import union_all
from loanloom.scratch import materialize
from loanloom.session import create_local_dataframe
from loanloom.sources.feeds import FEEDS

ALERT_PERCENT = 20
CLOCK_SKEW_TOLERANCE = "INTERVAL 1 DAY"

_DELIVERY_KEY = ["extract_no", "source_system"]


def preview_next_batch(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the staged rows an incremental load would process, with the watermark (``mark``) and ``action``."""
    watermark = get_high_watermark(target)
    existing_keys = target.selectExpr(*LOAN_KEY, "'replace' AS action").distinct()
    return spread_join(
        filter_after_watermark(staged, watermark), existing_keys, LOAN_KEY, "left"
    ).selectExpr(
        *staged.columns,
        f"{timestamp_literal(watermark)} AS mark",
        "coalesce(action, 'insert') AS action",
    )


def measure_late_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return, per arrival day, the watermark (``mark``) a daily load would use and the number of rows it would skip.

    A timestamp well after the arrival time indicates clock skew and advances the watermark past on-time rows.
    Those on-time rows are counted in ``late_by_wrong_clock``.
    """
    timestamps = arrivals.selectExpr(
        "date(received_at) AS arrival_day",
        "last_updated",
        f"last_updated > received_at + {CLOCK_SKEW_TOLERANCE} AS ahead",
    )
    # The unpartitioned window processes only one row per day.
    prior_days = (
        "OVER (ORDER BY arrival_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    max_exprs = {
        "mark": "max(last_updated)",
        "sound_mark": "max(if(ahead, NULL, last_updated))",
    }
    lower_bound = timestamp_literal(MIN_WATERMARK)
    watermarks = (
        f"greatest(max({expr}) {prior_days}, {lower_bound}) AS {name}"
        for name, expr in max_exprs.items()
    )
    counts = exprs(
        "count(*) AS row_count",
        "count_if((last_updated > mark) IS NOT TRUE) AS late_rows",
        "count_if(ahead) AS wrong_clock_rows",
        "count_if(last_updated > sound_mark AND last_updated <= mark) AS late_by_wrong_clock",
    )
    daily_watermarks = materialize(
        timestamps.groupBy("arrival_day").agg(*exprs(*watermarks))
    )
    return (
        spread_join(timestamps, daily_watermarks, ["arrival_day"])
        .groupBy("arrival_day", "mark")
        .agg(*counts)
    )


def measure_feed_freshness(
    extracts: Mapping[int, DataFrame], load_times: Mapping[int, datetime]
) -> DataFrame:
    """Return the latest update time, its lag behind the load and the skipped row count per staged extract and feed.

    A row is skipped if it is after its own feed's watermark but not after the watermark shared by all feeds.
    """
    updates = union_all(
        staged.selectExpr(
            f"{extract_no} AS extract_no", "source_system", "last_updated"
        )
        for extract_no, staged in extracts.items()
    )
    deliveries = create_local_dataframe(
        updates.sparkSession,
        (
            (extract_no, feed, load_times[extract_no])
            for extract_no in extracts
            for feed in FEEDS
        ),
        "extract_no int, source_system string, load_time timestamp_ntz",
    )
    feed_watermark = "lag(newest) OVER (PARTITION BY source_system ORDER BY extract_no)"
    # One row per extract and feed, so small enough to broadcast.
    watermarks = (
        deliveries.join(
            updates.groupBy(_DELIVERY_KEY).agg(*exprs("max(last_updated) AS newest")),
            _DELIVERY_KEY,
            "left",
        )
        .selectExpr(
            *_DELIVERY_KEY,
            f"coalesce({feed_watermark}, {timestamp_literal(MIN_WATERMARK)}) AS own_mark",
        )
        .selectExpr("*", "max(own_mark) OVER (PARTITION BY extract_no) AS shared_mark")
    )
    counts = (
        updates.join(F.broadcast(watermarks), _DELIVERY_KEY)
        .groupBy(_DELIVERY_KEY)
        .agg(
            *exprs(
                "count(*) AS row_count",
                "count_if(last_updated IS NULL) AS untimed_rows",
                "max(last_updated) AS newest",
                "count_if(last_updated > own_mark AND last_updated <= shared_mark) AS skipped_rows",
            )
        )
    )
    return deliveries.join(counts, _DELIVERY_KEY, "left").selectExpr(
        *_DELIVERY_KEY,
        "coalesce(row_count, 0) AS row_count",
        "coalesce(untimed_rows, 0) AS untimed_rows",
        "newest",
        f"{whole_seconds_between('newest', 'load_time')} AS lag_seconds",
        f"if(extract_no = {min(extracts)}, NULL, coalesce(skipped_rows, 0)) AS skipped_rows",
    )


def detect_volume_changes(
    audit_trail: DataFrame, alert_percent: int = ALERT_PERCENT
) -> DataFrame:
    """Compare each complete audit entry's row count with the previous load, flagging changes over ``alert_percent``."""
    entries = audit_trail.filter(
        all_not_null(["model_name", "row_count", "load_time"])
    ).selectExpr("id", "model_name", "load_time", "bigint(row_count) AS row_count")
    order = ["load_time", "id"]
    compared = with_previous(
        with_block_id(entries, "model_name", order),
        "model_name",
        order,
        "row_count",
        "previous",
    )
    return compared.selectExpr(
        *entries.columns,
        "previous AS previous_count",
        "row_count - previous AS row_change",
        f"coalesce(abs(row_count - previous) * 100 > abs(previous) * {alert_percent}, false) AS alert",
    )
