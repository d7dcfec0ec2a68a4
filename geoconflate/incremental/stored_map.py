"""Incremental upserts of newer extracts into the stored map tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from geoconflate import schemas
from geoconflate.incremental.keyed_table import KeyedTable
from geoconflate.operators.map_features import MapTables
from geoconflate.session import run_in_parallel
from geoconflate.sources.map_extracts import to_map_tables
from geoconflate.sources.pbf import ENTITY_KINDS
from geoconflate.storage.scratch import materialize

_PARENT_KEY = ["parent_type", "parent_id"]
_VERSION_ORDER = "struct(version, file_path IS NULL AS first_copy, file_path)"


def get_latest_entities(extracts_df: DataFrame) -> DataFrame:
    """Deduplicate entities across overlapping extracts, keeping the highest version, then the greatest file_path."""
    latest_entity = expr(
        f"max_by(struct(*), struct({_VERSION_ORDER}, position)) AS entity"
    )
    return extracts_df.groupBy("kind", "id").agg(latest_entity).select("entity.*")


def merge_extracts(
    base_tables: Mapping[str, DataFrame], extracts_df: DataFrame
) -> dict[str, DataFrame]:
    """Merge extracts into the four map tables as `MapStore.merge` does, for jobs that do not need a stored copy."""
    tables = {
        name: base_tables[name].selectExpr("*", "string(NULL) AS file_path")
        for name in schemas.MAP_TABLES
    }
    updates_df = materialize(_filter_newer_entities(tables, extracts_df))
    unchanged = {
        "map_members": tables["map_members"].join(
            _get_parent_keys(updates_df), _PARENT_KEY, "left_anti"
        )
    }
    for kind in ENTITY_KINDS:
        unchanged[f"map_{kind}s"] = tables[f"map_{kind}s"].join(
            updates_df.filter(f"kind = '{kind}'"), "id", "left_anti"
        )
    return {
        name: df.unionByName(unchanged[name])
        for name, df in to_map_tables(updates_df).items()
    }


def _filter_newer_entities(
    tables: Mapping[str, DataFrame], extracts_df: DataFrame
) -> DataFrame:
    stored_versions_df = _entities(tables).selectExpr(
        "kind", "id", f"{_VERSION_ORDER} AS stored"
    )
    joined_df = get_latest_entities(extracts_df).join(
        stored_versions_df, ["kind", "id"], "left"
    )
    return joined_df.filter(f"stored IS NULL OR {_VERSION_ORDER} > stored").drop(
        "stored"
    )


def _entities(tables: Mapping[str, DataFrame]) -> DataFrame:
    entity_dfs = (
        tables[f"map_{kind}s"].selectExpr(f"'{kind}' AS kind", "*")
        for kind in ENTITY_KINDS
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), entity_dfs)


def _get_parent_keys(entities_df: DataFrame) -> DataFrame:
    return entities_df.filter("kind != 'node'").selectExpr(
        "kind AS parent_type", "id AS parent_id"
    )


class MapStore:
    """Stores the four map tables under one directory. Each row's file_path is its source extract, or null."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._tables = {
            name: KeyedTable(
                spark,
                f"{base_path}/{name}",
                f"{schemas.TABLE_SCHEMAS[name]}, file_path string",
                keys=_PARENT_KEY if name == "map_members" else ["id"],
            )
            for name in schemas.MAP_TABLES
        }

    def initialise(self, osm: MapTables) -> None:
        """Write the initial snapshot of the map, skipping tables that already have one."""
        initial_tables = zip(
            schemas.MAP_TABLES, (osm.nodes, osm.ways, osm.relations, osm.members)
        )
        self._upsert(
            {
                name: df.selectExpr("*", "string(NULL) AS file_path")
                for name, df in initial_tables
            },
            batch=0,
        )

    def read(self) -> MapTables:
        """Read the current snapshot of the map tables."""
        return MapTables.of(self._read_tables())

    def merge(self, extracts_df: DataFrame) -> None:
        """Upsert the extracted entities that are new or supersede the stored ones, with all their tags and members.

        The highest version wins. Ties go to the initial snapshot, then to the greatest file_path, so merges are
        idempotent and order-independent. Members are written first, so if the job fails before their parent
        entity is written, a retry still sees the update as pending.
        """
        updates_df = materialize(
            _filter_newer_entities(self._read_tables(), extracts_df)
        )
        if updates_df.isEmpty():
            return
        tables = to_map_tables(updates_df)
        self._tables["map_members"].upsert(
            tables.pop("map_members"), deleted=_get_parent_keys(updates_df)
        )
        self._upsert(tables)

    def summary(self) -> DataFrame:
        """Return one row per entity with its name, tag count and member count."""
        tables = self._read_tables()
        counts_df = tables["map_members"].groupBy(*_PARENT_KEY).count()
        return (
            _entities(tables)
            .join(counts_df.toDF("kind", "id", "members"), ["kind", "id"], "left")
            .selectExpr(
                "kind",
                "id",
                "version",
                "tstamp",
                "lon",
                "lat",
                "tags['name'] AS name",
                "coalesce(array_size(map_keys(tags)), 0) AS tag_count",
                "int(coalesce(members, 0)) AS member_count",
                "file_path",
            )
        )

    def _upsert(self, tables: dict[str, DataFrame], batch: int | None = None) -> None:
        run_in_parallel(
            self._spark,
            *(
                partial(self._tables[name].upsert, df, batch=batch)
                for name, df in tables.items()
            ),
        )

    def _read_tables(self) -> dict[str, DataFrame]:
        return {name: table.read() for name, table in self._tables.items()}
