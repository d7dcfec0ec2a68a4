"""Incremental refresh of the stored gazetteer, recomputing only the streets that an address delivery can affect."""

from functools import partial

from pyspark.sql import DataFrame

from geoconflate import schemas
from geoconflate.incremental.keyed_table import KeyedTable
from geoconflate.incremental.tables import AppendTable
from geoconflate.operators import districts, gazetteer
from geoconflate.operators.key_filter import semi_join
from geoconflate.plans.conflation import Conflation
from geoconflate.session import run_in_parallel
from geoconflate.storage.output import Output
from geoconflate.storage.scratch import materialize

_STAGE_SCHEMAS = {
    "rejected": f"{schemas.LOCATED_SCHEMA}, reason string",
    "clean": schemas.LOCATED_SCHEMA,
    "labels": "street string, located_in string, district string, address_count bigint",
}


class StoredGazetteer:
    """The `gazetteer` table and the intermediate state tables needed to refresh it incrementally.

    Batch n of each table corresponds to batch n of the address table. The gazetteer is written last, so an interrupted
    refresh can safely be rerun. Only the addresses may change between refreshes; all other inputs come from `base`.
    """

    def __init__(self, output: Output, addresses: KeyedTable, base: Conflation):
        spark = self._spark = output.spark
        self._addresses, self._base = addresses, base
        self._stages = {
            name: KeyedTable(spark, output.path(name), schema, ["street"])
            for name, schema in _STAGE_SCHEMAS.items()
        }
        self._routes = AppendTable(
            spark,
            output.path("routes"),
            "street string, located_in string, street_key string",
        )
        self.entries = KeyedTable(
            spark, output.path("gazetteer"), schemas.GAZETTEER_SCHEMA, ["street_key"]
        )

    def initialise(self) -> None:
        """Build batch 0 of every table from the addresses in `base`. No-op if already initialised."""
        if self.entries.next_batch() > 0:
            return
        run_in_parallel(
            self._spark,
            lambda: self._base.renames,
            *(
                partial(self._store_stage, name, self._base, batch=0)
                for name in ("rejected", "clean")
            ),
        )
        build = self._base.derive(clean=self._stages["clean"].read(before=1))
        entries, *_ = run_in_parallel(
            self._spark,
            lambda: build.gazetteer,
            lambda: self._routes.append(_routes(build), batch=0),
            lambda: self._store_stage("labels", build, batch=0),
        )
        self.entries.upsert(entries, batch=0)

    def refresh(self) -> DataFrame:
        """Process the pending address batches and return the houses they added, removed or moved."""
        pending_batches = range(self.entries.next_batch(), self._addresses.next_batch())
        for batch in pending_batches:
            self._update_entries(self._requalify(batch), batch)
        old_entries = self.entries.lookup(
            self.entries.keys_in(pending_batches), before=pending_batches.start
        )
        new_entries = self.entries.rows_left_by(pending_batches)
        return gazetteer.diff_houses(
            gazetteer.flatten_entries(old_entries),
            gazetteer.flatten_entries(new_entries),
        )

    def _store_stage(
        self, name: str, build: Conflation, batch: int, streets: DataFrame | None = None
    ) -> None:
        self._stages[name].upsert(getattr(build, name), deleted=streets, batch=batch)

    def _requalify(self, batch: int) -> DataFrame:
        """Recompute rejection and qualification for the streets the batch can affect, and return those streets.

        Duplicates and homonyms are detected per street. Only a rejected hash can affect other streets.
        """
        addresses = self._addresses
        rejected = self._stages["rejected"]
        changed_streets = _distinct_streets(
            _get_old_and_new_rows(addresses, addresses.keys_in([batch]), batch)
        )
        street_addresses = addresses.lookup(changed_streets, before=batch + 1)
        delta_build = self._base.derive(
            materialize(districts.filter_complete_addresses(street_addresses))
        )
        self._store_stage("rejected", delta_build, batch, changed_streets)

        # Addresses on all other streets are unchanged by this batch, so its delta does not need to be read again.
        hashes = materialize(
            _get_old_and_new_rows(rejected, changed_streets, batch)
            .select("hash")
            .distinct()
        )
        affected = _distinct_streets(
            addresses.lookup(hashes, before=batch)
            .select("street")
            .union(changed_streets)
        )
        extra_rows = addresses.lookup(
            materialize(affected.join(changed_streets, "street", "left_anti")),
            before=batch,
        )
        located = delta_build.located.unionByName(
            materialize(districts.assign_districts(extra_rows, self._base.districts))
        )
        recomputed = self._base.derive(
            located=located, rejected=materialize(rejected.read(before=batch + 1))
        )
        run_in_parallel(
            self._spark,
            *(
                partial(self._store_stage, name, recomputed, batch, affected)
                for name in ("clean", "labels")
            ),
        )
        return affected

    def _update_entries(self, affected_streets: DataFrame, batch: int) -> None:
        """Rebuild the entries that depend on an affected street or whose set of source streets has changed.

        A new street can displace any other street's match, so matching is rerun for all streets. This is cheap
        compared with processing addresses, which are read only for the entries being rebuilt.
        """
        full_build = self._base.derive(
            labels=materialize(self._stages["labels"].read(before=batch + 1))
        )
        self._routes.append(_routes(full_build), batch)
        routes = self._routes.read_batches([batch])
        old_and_new = self._routes.read_batches([batch - 1, batch])
        candidates = _symmetric_difference(old_and_new).unionByName(
            routes.join(affected_streets, "street", "left_semi")
        )
        candidate_keys = materialize(candidates.select("street_key").distinct())

        source_streets = _distinct_streets(
            routes.join(candidate_keys, "street_key", "left_semi")
        )
        clean = materialize(
            self._stages["clean"].lookup(source_streets, before=batch + 1)
        )
        labels = materialize(
            semi_join(full_build.renamed_labels, source_streets.toDF("source_street"))
        )
        rebuilt_houses = self._base.derive(clean=clean, renamed_labels=labels).houses
        new_houses = materialize(
            rebuilt_houses.join(candidate_keys, "street_key", "left_semi")
        )
        old_houses = gazetteer.flatten_entries(
            self.entries.lookup(candidate_keys, before=batch)
        )
        changed_keys = materialize(
            _symmetric_difference(old_houses.unionByName(new_houses))
            .select("street_key")
            .distinct()
        )
        entries = gazetteer.nest_houses(
            new_houses.join(changed_keys, "street_key", "left_semi")
        )
        self.entries.upsert(entries, deleted=changed_keys, batch=batch)


def _routes(build: Conflation) -> DataFrame:
    """Map each (street, located_in) pair to the street_key of every entry that contains its houses."""
    keyed_labels = gazetteer.with_street_key(build.renamed_labels, build.conventions)
    return keyed_labels.selectExpr(
        "source_street AS street", "located_in", "street_key"
    ).distinct()


def _get_old_and_new_rows(table: KeyedTable, keys: DataFrame, batch: int) -> DataFrame:
    """Return the pre-batch rows for the `keys` that the batch replaced, unioned with the rows it wrote."""
    return table.lookup(keys, before=batch).unionByName(table.rows_in([batch]))


def _distinct_streets(df: DataFrame) -> DataFrame:
    return materialize(df.select("street").dropna().distinct())


def _symmetric_difference(union_df: DataFrame) -> DataFrame:
    """Given the union of two deduplicated DataFrames, return the rows present in only one of them."""
    return union_df.groupBy(*union_df.columns).count().filter("count = 1").drop("count")
