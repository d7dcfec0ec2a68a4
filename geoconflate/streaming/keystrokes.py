"""Streaming jobs over search box keystroke events.

By default there is no watermark and late events are always processed, so the state holds one key per event; the
RocksDB state store keeps it on disk. Long-running jobs should set `max_lateness`: events later than that are
dropped, and the state is bounded by the events within that interval.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from geoconflate.incremental.time_buckets import TimeBuckets
from geoconflate.operators import bursts
from geoconflate.operators.geocoding import DEFAULT_SETTINGS, Geocoder, SearchSettings
from geoconflate.operators.street_index import StreetIndex
from geoconflate.storage.output import Output
from geoconflate.storage.scratch import materialize
from geoconflate.streaming.runner import StreamJob

DAY = timedelta(days=1)


class SettledQueriesJob(StreamJob):
    """Sessionizes keystrokes into one row per typing burst. A late keystroke may extend a stored burst or merge two.

    Bursts are bucketed by `period`, which must not change for an existing table. Each batch reads only the stored
    bursts close in time to its keystrokes, however late those are, and rewrites only the bursts of its own users.
    """

    def __init__(
        self,
        output: Output,
        gap_ms: int = bursts.TYPING_GAP_MS,
        min_length: int = 1,
        max_lateness: timedelta | None = None,
        period: timedelta = DAY,
    ):
        super().__init__(output)
        self._gap_ms = gap_ms
        self._min_length = min_length
        self._max_lateness = max_lateness
        self._buckets = TimeBuckets("started_at", "ts", period)
        keys = ["ts", "started_at", "event_id"]
        self.settled = self.keyed_table(
            "settled", bursts.BURST_SCHEMA, keys, self._buckets.expression()
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        searchable_df = bursts.filter_searchable_keystrokes(stream_df, self._min_length)
        return _with_watermark(searchable_df, "ts", self._max_lateness).dropDuplicates(
            ["event_id", "ts"]
        )

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        nearby_bursts_df = (
            self._bursts_near(batch_df, batch)
            if batch
            else self.settled.read(before=batch)
        )
        merged_df = bursts.merge_bursts(
            bursts.keystrokes_to_bursts(batch_df).unionByName(nearby_bursts_df),
            self._gap_ms,
        )
        self.settled.upsert(merged_df, deleted=nearby_bursts_df, batch=batch)

    def _bursts_near(self, batch_df: DataFrame, batch: int) -> DataFrame:
        """Return stored bursts within `gap_ms` of the time range of the same user's new keystrokes in any period."""
        gap_us = self._gap_ms * 1000
        user_ranges_df = batch_df.groupBy(
            "user_id", expr(f"{self._buckets.period_of('ts')} AS period")
        ).agg(
            expr(f"min(unix_micros(ts)) - {gap_us} AS earliest"),
            expr(f"max(unix_micros(ts)) + {gap_us} AS latest"),
        )
        period_ranges = (
            user_ranges_df.groupBy("period")
            .agg(F.min("earliest"), F.max("latest"))
            .drop("period")
            .collect()
        )
        stored_df = self.settled.read(
            batch,
            self._buckets.holding(period_ranges),
            self._buckets.overlapping(period_ranges),
        )
        join_condition = expr(
            "user_id = typist AND unix_micros(ts) >= earliest AND unix_micros(started_at) <= latest"
        )
        return materialize(
            stored_df.join(
                user_ranges_df.withColumnRenamed("user_id", "typist"),
                join_condition,
                "left_semi",
            )
        )

    def result(self) -> DataFrame:
        return self.settled.read()


class LiveGeocoderJob(StreamJob):
    """Maintains the geocoding results for each user's latest settled query. Rank 0 means no match.

    A user's latest burst always ends with their latest keystroke, however earlier ones are grouped. One state
    row per user is therefore enough, and a query superseded within the same batch is never geocoded.

    `streets` is called before each batch to get the index, so a version published while the stream runs applies
    from the next batch. Stored results are not refreshed until their user types again.
    """

    _SCHEMA = "user_id bigint, rank int, event_id bigint, text string, title string, lat double, lon double"

    def __init__(
        self,
        output: Output,
        streets: Callable[[], StreetIndex],
        settings: SearchSettings = DEFAULT_SETTINGS,
        min_length: int = 1,
    ):
        super().__init__(output)
        self._streets = streets
        self._settings = settings
        self._min_length = min_length
        self._results = self.keyed_table("results", self._SCHEMA, ["user_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        searchable_df = bursts.filter_searchable_keystrokes(stream_df, self._min_length)
        latest_df = searchable_df.groupBy("user_id").agg(
            expr("max(struct(ts, event_id, town, text)) AS newest")
        )
        return latest_df.selectExpr("user_id AS query_id", "newest.*")

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        matches_df = Geocoder(batch_df, self._streets(), self._settings).results()
        results_df = batch_df.join(matches_df, "query_id", "left").selectExpr(
            "query_id AS user_id",
            "coalesce(rank, 0) AS rank",
            "event_id",
            "text",
            "title",
            "lat",
            "lon",
        )
        self._results.upsert(results_df, batch=batch)

    def result(self) -> DataFrame:
        return self._results.read()


class TypingVolumeJob(StreamJob):
    """Maintains counts of events, distinct users and cleared search boxes per town and UTC hour."""

    _SCHEMA = "town string, hour_start timestamp, event_count bigint, user_count bigint, cleared_count bigint"

    def __init__(self, output: Output, max_lateness: timedelta | None = None):
        super().__init__(output)
        self._hour_stays_open = (
            None if max_lateness is None else max_lateness + timedelta(hours=1)
        )
        month_bucket_expr = TimeBuckets(
            "hour_start", "hour_start", 30 * DAY
        ).expression()
        self._hours = self.keyed_table(
            "hours", self._SCHEMA, ["hour_start", "town"], month_bucket_expr
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Unpivot each keystroke into an event row and a user row, then deduplicate and count per town and hour.

        This works around the lack of distinct aggregations in Structured Streaming.
        """
        facts_df = stream_df.filter("ts IS NOT NULL").selectExpr(
            "town",
            "timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), 3600000000)) AS hour_start",
            "stack(2, if(text = '', 'cleared', 'typed'), event_id, 'user', user_id) AS (fact, subject)",
        )
        return (
            _with_watermark(
                facts_df.filter("subject IS NOT NULL"),
                "hour_start",
                self._hour_stays_open,
            )
            .dropDuplicates()
            .groupBy("town", "hour_start")
            .agg(
                expr("count_if(fact != 'user') AS event_count"),
                expr("count_if(fact = 'user') AS user_count"),
                expr("count_if(fact = 'cleared') AS cleared_count"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        self._hours.upsert(batch_df, batch=batch)

    def result(self) -> DataFrame:
        return self._hours.read()


def _with_watermark(
    stream_df: DataFrame, event_time_col: str, delay: timedelta | None
) -> DataFrame:
    return (
        stream_df
        if delay is None
        else stream_df.withWatermark(event_time_col, f"{delay.total_seconds()} seconds")
    )
