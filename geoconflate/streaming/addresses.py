"""Streaming jobs that assign incoming addresses to a static set of districts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geoconflate import schemas
from geoconflate.incremental.tables import AppendTable, CompactedTable
from geoconflate.operators.districts import assign_districts
from geoconflate.operators.joins import null_safe_join
from geoconflate.operators.polygons import PolygonIndex
from geoconflate.operators.quality import HOUSE_KEY_COLUMNS
from geoconflate.session import run_in_parallel
from geoconflate.storage.output import Output
from geoconflate.streaming.runner import StreamJob


class DistrictTotalsJob(StreamJob):
    """Appends addresses to `located` or `quarantine`, and maintains address and street counts per district.

    Complete addresses outside every district are counted under a null district.
    """

    _TOTALS = "district string, address_count bigint, street_count bigint"

    def __init__(self, output: Output, districts: PolygonIndex):
        super().__init__(output)
        spark, self._districts = output.spark, districts
        self.located = AppendTable(
            spark, output.path("located"), schemas.LOCATED_SCHEMA
        )
        self.quarantine = AppendTable(
            spark,
            output.path("quarantine"),
            f"{schemas.ADDRESSES_SCHEMA}, reason string",
        )
        self._streets_seen = CompactedTable(
            spark, output.path("streets_seen"), "district string, street string"
        )
        self._totals = self.keyed_table("totals", self._TOTALS, ["district"])

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        incomplete_df = batch_df.filter("street IS NULL OR number IS NULL").selectExpr(
            "*", "'incomplete' AS reason"
        )
        unmatched_df = self._districts.uncovered(
            batch_df.dropna(subset=["street", "number"])
        )
        quarantine_df = incomplete_df.unionByName(
            unmatched_df.selectExpr("*", "'unplaced' AS reason")
        )
        run_in_parallel(
            self.output.spark,
            lambda: self.located.append(
                assign_districts(batch_df, self._districts), batch
            ),
            lambda: self.quarantine.append(quarantine_df, batch),
        )
        self._add_to_totals(batch)

    def _add_to_totals(self, batch: int) -> None:
        located_df = self.located.read_batches([batch]).select("district", "street")
        unmatched_df = (
            self.quarantine.read_batches([batch])
            .filter("reason = 'unplaced'")
            .select("street")
        )
        addresses_df = located_df.unionByName(unmatched_df, allowMissingColumns=True)
        seen_df = self._streets_seen.read(before=batch)
        self._streets_seen.append(
            null_safe_join(
                addresses_df.distinct(), seen_df, seen_df.columns, "left_anti"
            ),
            batch,
        )
        affected_districts_df = addresses_df.select("district").distinct()
        partial_counts_df = (
            null_safe_join(
                self._totals.read(before=batch),
                affected_districts_df,
                ["district"],
                "left_semi",
            )
            .union(addresses_df.selectExpr("district", "1L", "0L"))
            .union(
                self._streets_seen.read_batches([batch]).selectExpr(
                    "district", "0L", "1L"
                )
            )
        )
        totals_df = partial_counts_df.groupBy("district").agg(
            expr("sum(address_count) AS address_count"),
            expr("sum(street_count) AS street_count"),
        )
        self._totals.upsert(totals_df, batch=batch)

    def result(self) -> DataFrame:
        return self._totals.read()


class UniqueAddressesJob(StreamJob):
    """Maintains the addresses whose house key has occurred exactly once. A duplicate removes the key permanently."""

    _SCHEMA = "street string, number string, district string, hash string, lon double, lat double"

    def __init__(self, output: Output, districts: PolygonIndex):
        super().__init__(output)
        self._districts = districts
        self._unique = self.keyed_table(
            "unique_addresses", self._SCHEMA, HOUSE_KEY_COLUMNS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        value_aggs = [
            expr(f"max({column}) AS {column}") for column in ("hash", "lon", "lat")
        ]
        return (
            assign_districts(stream_df, self._districts)
            .groupBy(*HOUSE_KEY_COLUMNS)
            .agg(*value_aggs, expr("count(*) AS claims"))
        )

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        self._unique.upsert(
            batch_df.filter("claims = 1").drop("claims"),
            deleted=batch_df.filter("claims > 1"),
            batch=batch,
        )

    def result(self) -> DataFrame:
        return self._unique.read()
