"""Sessionize each user's keystrokes into typing bursts separated by an inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

TYPING_GAP_MS = 400

BURST_SCHEMA = "event_id bigint, user_id bigint, started_at timestamp, ts timestamp, town string, text string, event_count bigint"

SLOTS_PER_PERIOD = 100_000


def filter_searchable_keystrokes(
    keystrokes: DataFrame, min_length: int = 1
) -> DataFrame:
    """Keep keystrokes that can trigger a search: non-null user_id and ts, and at least `min_length` characters."""
    return keystrokes.filter(
        f"user_id IS NOT NULL AND ts IS NOT NULL AND length(text) >= {min_length}"
    )


def keystrokes_to_bursts(keystrokes: DataFrame) -> DataFrame:
    """Convert each keystroke to a single-event burst."""
    return keystrokes.selectExpr(
        "event_id",
        "user_id",
        "ts AS started_at",
        "ts",
        "town",
        "text",
        "1L AS event_count",
    )


def debounce_keystrokes(
    keystrokes: DataFrame, gap_ms: int = TYPING_GAP_MS, min_length: int = 1
) -> DataFrame:
    """Return the search box text at each pause longer than `gap_ms`. Duplicate events are counted once."""
    return merge_bursts(
        keystrokes_to_bursts(
            filter_searchable_keystrokes(keystrokes, min_length).distinct()
        ),
        gap_ms,
    )


def merge_bursts(bursts: DataFrame, gap_ms: int = TYPING_GAP_MS) -> DataFrame:
    """Merge each user's bursts that overlap or are at most `gap_ms` apart, keeping the last event's id.

    A shared account can heavily skew the data, so no step sorts a user's full history. Bursts that start in the
    same gap-sized slot always merge, so they are pre-aggregated. Slots are then sessionized within fixed-length
    periods, and only bursts within the gap of a period boundary are merged across periods.
    """
    gap_us = gap_ms * 1000
    slot_us = gap_us + 1
    period_us = slot_us * SLOTS_PER_PERIOD
    slots = _aggregate_bursts(
        bursts.selectExpr("*", f"{_time_bucket_sql('started_at', slot_us)} AS slot"),
        ["user_id", "slot"],
    )
    # Replicate a burst into every period it spans, but count its events only in the first.
    first_period = _time_bucket_sql("started_at", period_us)
    last_period = _time_bucket_sql("ts", period_us)
    period_bursts = slots.selectExpr(
        "*", f"posexplode(sequence({first_period}, {last_period})) AS (part, period)"
    ).withColumns(
        {
            "started_at": expr(
                f"if(part = 0, started_at, timestamp_micros(period * {period_us}))"
            ),
            "event_count": expr("if(part = 0, event_count, 0)"),
        }
    )
    merged = _sessionize_bursts(period_bursts, ["user_id", "period"], gap_us)
    near_boundary = f"{_time_bucket_sql('started_at', period_us, -gap_us)} != {_time_bucket_sql('ts', period_us, gap_us)}"
    return merged.filter(f"NOT ({near_boundary})").unionByName(
        _sessionize_bursts(merged.filter(near_boundary), ["user_id"], gap_us)
    )


def _time_bucket_sql(timestamp_col: str, bucket_us: int, offset_us: int = 0) -> str:
    """Return SQL for the index of the `bucket_us`-long bucket that contains the timestamp plus `offset_us`."""
    micros = f"(unix_micros({timestamp_col}) + {offset_us})"
    return f"({micros} - pmod({micros}, {bucket_us})) DIV {bucket_us}"


def _sessionize_bursts(
    bursts: DataFrame, partition_cols: list[str], gap_us: int
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(partition_cols)} ORDER BY started_at"
    previous_end_us = f"max(unix_micros(ts)) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_gap_flags = bursts.selectExpr(
        "*", f"unix_micros(started_at) - {previous_end_us} > {gap_us} AS after_pause"
    )
    with_session_ids = with_gap_flags.selectExpr(
        "*", f"count_if(after_pause) OVER ({window_spec}) AS pauses"
    )
    return _aggregate_bursts(with_session_ids, [*partition_cols, "pauses"])


def _aggregate_bursts(bursts: DataFrame, group_cols: list[str]) -> DataFrame:
    aggregated = bursts.groupBy(*group_cols).agg(
        expr("min(started_at) AS started_at"),
        expr("max(struct(ts, event_id, town, text)) AS last"),
        expr("sum(event_count) AS event_count"),
    )
    return aggregated.select(
        "last.event_id",
        "user_id",
        "started_at",
        "last.ts",
        "last.town",
        "last.text",
        "event_count",
    )
