"""Streaming jobs that process all available input from a table and return the stored result.

Rerunning a job with the same `out_dir` processes only the files added since the previous run.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from geoconflate.conventions import DEFAULT_CONVENTIONS, Conventions
from geoconflate.operators.districts import build_district_index
from geoconflate.plans.conflation import Conflation
from geoconflate.sources.street_lists import LatestStreets
from geoconflate.sources.tables import Tables
from geoconflate.storage.files import get_input_bytes
from geoconflate.storage.output import Output
from geoconflate.storage.scratch import short_lived_scratch
from geoconflate.streaming.addresses import DistrictTotalsJob, UniqueAddressesJob
from geoconflate.streaming.downloads import DownloadIngestJob
from geoconflate.streaming.keystrokes import (
    LiveGeocoderJob,
    SettledQueriesJob,
    TypingVolumeJob,
)
from geoconflate.streaming.registers import RenamedStreetsJob


def settle_keystrokes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period_hours: float = 24.0,
) -> DataFrame:
    """Debounce keystrokes, keeping the query text at each pause in typing.

    The result is stored in time buckets of `period_hours`, which must not change for a given `out_dir`. A late
    keystroke affects only its own bucket, so use a shorter period for higher event volumes.
    """
    job = SettledQueriesJob(
        Output(spark, out_dir), period=timedelta(hours=period_hours)
    )
    return job.catch_up(Tables(spark, data_dir).stream("keystrokes"))


def geocode_keystroke_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Geocode queries as users type, keeping the latest results for each user.

    Each micro-batch searches the most recently published street lists, using their stored index if available.
    """
    job = LiveGeocoderJob(Output(spark, out_dir), LatestStreets(spark, data_dir))
    return job.catch_up(Tables(spark, data_dir).stream("keystrokes"))


def stream_typing_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the hourly load on each town's search page."""
    return TypingVolumeJob(Output(spark, out_dir)).catch_up(
        Tables(spark, data_dir).stream("keystrokes")
    )


def stream_download_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each downloaded archive and map extract exactly once, and return the file ledger."""
    return DownloadIngestJob(Output(spark, out_dir)).catch_up(
        Tables(spark, data_dir).stream("downloads")
    )


def stream_locate_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Assign incoming addresses to districts and maintain running totals per district."""
    tables = Tables(spark, data_dir)
    with short_lived_scratch(spark):
        districts = build_district_index(
            tables["boundaries"], conventions.district_level
        )
        return DistrictTotalsJob(Output(spark, out_dir), districts).catch_up(
            tables.stream("addresses")
        )


def stream_unique_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Maintain a table of unambiguous addresses, retracting an address as soon as a duplicate arrives."""
    tables = Tables(spark, data_dir)
    with short_lived_scratch(spark):
        districts = build_district_index(
            tables["boundaries"], conventions.district_level
        )
        job = UniqueAddressesJob(Output(spark, out_dir), districts)
        return job.catch_up(
            tables.stream("addresses"), get_input_bytes(tables["addresses"])
        )


def stream_register_renames(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Update each street's new names as rename registers arrive."""
    tables = Tables(spark, data_dir)
    conflation = Conflation(tables, conventions=conventions)
    with short_lived_scratch(spark):
        job = RenamedStreetsJob(
            Output(spark, out_dir), conflation.keys, conflation.rules, conventions
        )
        return job.catch_up(tables.stream("rename_registers"))
