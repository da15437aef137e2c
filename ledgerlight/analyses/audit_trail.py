"""User access analyses and completeness checks for the audit trail."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lag,
    lit,
    struct,
    timestamp_add,
    when,
)

from ledgerlight.functions.measures import sum_or_zero
from ledgerlight.functions.periods import (
    HOUR,
    MINUTE,
    SECOND,
    Period,
    bucket_start,
    elapsed_time,
    utc_date,
)
from ledgerlight.functions.predicates import one_of
from ledgerlight.operators.buckets import (
    NONE,
    buckets,
    fill_empty_buckets,
    filter_not_null,
    time_histogram,
    top_terms,
)
from ledgerlight.operators.intervals import flag_corroborated
from ledgerlight.operators.ordering import top_rows
from ledgerlight.operators.pairing import pair_in_time
from ledgerlight.operators.seasonality import flag_dips
from ledgerlight.runtime import written

# Fields required to identify an event's user, session, origin and outcome.
REQUIRED_FIELDS = ("user_id", "session_id", "source_ip", "outcome")

# Maximum allowed clock skew between the audit trail and the application logs.
CLOCK_TOLERANCE = 5 * SECOND

_ACTION_JOIN_KEYS = ("user_id", "action")
_EVENT_TIME_AGGS = {"first_event": (F.min, "ts"), "last_event": (F.max, "ts")}


def get_access_trail(
    events: DataFrame, user_id: str, period: Period, size: int = 100
) -> DataFrame:
    """Return a user's first ``size`` events in a period, with the full count in ``total``."""
    user_events = (
        events.filter(one_of("user_id", user_id) & period.covers())
        .select("event_id", "ts", "action", "resource", "outcome")
        .distinct()
    )
    total = user_events.agg(count("*")).scalar()
    return top_rows(user_events, ["ts", "event_id"], size).withColumn("total", total)


def get_most_active_users(
    events: DataFrame, period: Period, size: int = 20
) -> DataFrame:
    """Return the top ``size`` users by event count in a period."""
    period_events = events.filter(period.covers())
    return top_terms(period_events, "user_id", size, once="event_id", total="events")


def sessionize_events(events: DataFrame, max_gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Split each user's events into chronologically numbered sessions at gaps over ``max_gap``.

    Events are grouped into time buckets of width ``max_gap``, so no bucket contains two sessions.
    Sessions are numbered over the buckets, so no task has to sort all events of a high-volume user.
    """
    bucketed_events = filter_not_null(events, "user_id", "ts").withColumn(
        "cell", bucket_start("ts", max_gap)
    )
    user_window = Window.partitionBy("user_id").orderBy("cell")
    is_same_session = (
        elapsed_time(lag("last_event").over(user_window), "first_event", max_gap) <= 1
    )
    session_lookup = written(
        buckets(bucketed_events, ["user_id", "cell"], extremes=_EVENT_TIME_AGGS)
        .withColumn("opens", ~is_same_session.eqNullSafe(True))
        .select(
            "user_id", "cell", count_if("opens").over(user_window).alias("session_no")
        )
    )
    distinct_count_cols = ("resource", "source_ip", "session_id")
    event_sort_key = struct("ts", "event_id", "action")
    return (
        bucketed_events.join(session_lookup, ["user_id", "cell"])
        .select(
            "user_id",
            "session_no",
            "event_id",
            "ts",
            "action",
            "outcome",
            *distinct_count_cols,
        )
        .distinct()
        .groupBy("user_id", "session_no")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("events"),
            count_if(one_of("outcome", "denied")).alias("denied"),
            F.min(event_sort_key)["action"].alias("first_action"),
            F.max(event_sort_key)["action"].alias("last_action"),
            *(count_distinct(name).alias(f"{name}s") for name in distinct_count_cols),
        )
    )


def aggregate_daily_activity(
    events: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``events``, ``denied`` and ``exports`` by user, UTC ``day`` and ``group_cols``."""
    dated_events = filter_not_null(events, "user_id", "ts").withColumn(
        "day", utc_date("ts")
    )
    count_conditions = {
        "denied": one_of("outcome", "denied"),
        "exports": one_of("action", "export"),
    }
    return buckets(
        dated_events,
        ["user_id", "day", *group_cols],
        once="event_id",
        total="events",
        counts=count_conditions,
    )


def detect_activity_spikes(daily_activity: DataFrame, factor: int = 3) -> DataFrame:
    """Find days when a user's event count is at least ``factor`` times their previous peak.

    Takes the output of :func:`aggregate_daily_activity`. The lookback is unbounded. A user's first
    day has no baseline and is never flagged. Consistently busy batch accounts are not flagged.
    """
    prior_days_window = (
        Window.partitionBy("user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prior_peak = daily_activity.withColumn(
        "earlier_peak", F.max("events").over(prior_days_window)
    )
    return with_prior_peak.filter(col("events") >= factor * col("earlier_peak"))


def find_coverage_gaps(
    events: DataFrame, period: Period, width: timedelta = HOUR
) -> DataFrame:
    """Find the time buckets in a period that have no events, which suggests data loss."""
    return find_empty_buckets(
        time_histogram(events.filter(period.covers()), width), period, width
    )


def find_empty_buckets(
    histogram: DataFrame, period: Period, width: timedelta = HOUR
) -> DataFrame:
    """Find the empty time buckets in a period from a precomputed event histogram."""
    bucket_end = timestamp_add("SECOND", lit(width // SECOND), "bucket")
    return (
        fill_empty_buckets(histogram, width, period)
        .filter(col("doc_count") == 0)
        .select(col("bucket").alias("gap_start"), bucket_end.alias("gap_end"))
    )


def detect_volume_dips(histogram: DataFrame, period: Period) -> DataFrame:
    """Compute each hour's ``expected`` volume and ``is_dip`` flag from hourly event counts.

    This detects partial data loss without flagging low-traffic nights and weekends.
    """
    flagged_hours = flag_dips(fill_empty_buckets(histogram, HOUR, period), "doc_count")
    return flagged_hours.selectExpr(
        "bucket AS hour_start",
        "doc_count AS events",
        "expected",
        "allowed_deficit",
        "is_dip",
    )


def reconcile(
    events: DataFrame,
    logs: DataFrame,
    period: Period,
    tolerance: timedelta = CLOCK_TOLERANCE,
) -> DataFrame:
    """Return the audit events and logged actions that have no match in the other source."""
    side = when(col("_audited"), "audit_only").otherwise("log_only")
    return (
        _combine_events_and_logs(
            filter_not_null(events, *_ACTION_JOIN_KEYS), logs, period, tolerance
        )
        .filter("NOT corroborated")
        .select(
            side.alias("side"),
            col("event_id").alias("record_id"),
            *_ACTION_JOIN_KEYS,
            "ts",
        )
        .distinct()
    )


def pair_with_logs(
    events: DataFrame, logs: DataFrame, tolerance: timedelta = CLOCK_TOLERANCE
) -> DataFrame:
    """Match events to logged actions one-to-one; unmatched rows are ``audit_only`` or ``log_only``.

    Unlike :func:`reconcile`, where one log entry can match a whole burst of events, this detects a
    record missing from within a burst.
    """
    sources = (
        events.withColumn("id", col("event_id")),
        logs.withColumn("id", col("log_id")),
    )
    match_state = when(isnull("second_id"), "audit_only").when(
        isnull("first_id"), "log_only"
    )
    return pair_in_time(*sources, _ACTION_JOIN_KEYS, tolerance).select(
        match_state.otherwise("paired").alias("state"),
        col("first_id").alias("event_id"),
        col("second_id").alias("log_id"),
        *_ACTION_JOIN_KEYS,
        col("first_ts").alias("event_ts"),
        col("second_ts").alias("log_ts"),
    )


def build_null_checks(fields: Sequence[str] = REQUIRED_FIELDS) -> dict[str, Column]:
    """Return an is-null predicate for each field, keyed by ``missing_<field>``."""
    return {f"missing_{field}": isnull(field) for field in fields}


def completeness(
    events: DataFrame,
    required_fields: Sequence[str] = REQUIRED_FIELDS,
    expected: int | None = None,
) -> DataFrame:
    """Return one row with the event count, time range and null count per required field.

    If ``expected`` is given, ``shortfall`` is how far the event count falls below it.
    """
    summary = buckets(
        events,
        once="event_id",
        total="events",
        counts=build_null_checks(required_fields),
        extremes=_EVENT_TIME_AGGS,
    )
    if expected is None:
        return summary
    shortfall = greatest(expected - col("events"), lit(0))
    return summary.withColumns(
        {"expected": lit(expected).cast("bigint"), "shortfall": shortfall}
    )


def summarize_actions(
    events: DataFrame, counts: Mapping[str, Column] = NONE
) -> DataFrame:
    """Aggregate event count, unique users, time range and extra ``counts`` per action and overall.

    The grand total row has ``is_total`` set and is present even when there are no events.
    """
    per_user = buckets(
        events,
        ["action", "user_id"],
        once="event_id",
        total="events",
        counts=counts,
        extremes=_EVENT_TIME_AGGS,
    )
    agg_exprs = [
        sum_or_zero("events").alias("events"),
        count_distinct("user_id").alias("unique_users"),
        *(
            agg_func(name).alias(name)
            for name, (agg_func, _) in _EVENT_TIME_AGGS.items()
        ),
        *(sum_or_zero(name).alias(name) for name in counts),
    ]
    per_action = per_user.groupBy(lit(False).alias("is_total"), "action").agg(
        *agg_exprs
    )
    overall = per_user.agg(lit(True).alias("is_total"), *agg_exprs)
    return per_action.unionByName(overall, allowMissingColumns=True)


def _combine_events_and_logs(
    events: DataFrame, logs: DataFrame, period: Period, tolerance: timedelta
) -> DataFrame:
    """Union a period's events and logs, flagging records that have a match in the other source.

    Records up to ``tolerance`` outside the period count as matches but are not returned.
    """
    start, end = period.bounds()
    logged_actions = filter_not_null(logs, *_ACTION_JOIN_KEYS).selectExpr(
        "false AS _audited", "log_id AS event_id", *_ACTION_JOIN_KEYS, "ts"
    )
    combined = events.withColumn("_audited", lit(True)).unionByName(
        logged_actions, allowMissingColumns=True
    )
    candidates = combined.filter(Period(start - tolerance, end + tolerance).covers())
    flagged = flag_corroborated(
        candidates, _ACTION_JOIN_KEYS, "_audited", tolerance, "event_id"
    )
    return flagged.filter(period.covers())
