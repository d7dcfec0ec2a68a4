"""Upsert and diff new address deliveries against existing records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geoconflate.storage.scratch import materialize

RECORD_KEY = ["city", "id"]
HAS_KEY = "city IS NOT NULL AND id IS NOT NULL"
ARCHIVE_ORDER = "struct(modified_at, file_path)"


def get_latest_archives(incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Return the modified_at and file_path of the latest archive that contains each value of `keys`."""
    archives = (
        incoming.select(*keys, "modified_at", "file_path")
        .dropna(subset=keys)
        .distinct()
    )
    return (
        archives.groupBy(*keys)
        .agg(expr(f"max({ARCHIVE_ORDER}) AS newest"))
        .select(*keys, "newest.*")
    )


def upsert_deliveries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` records into `existing`, using each record's distinct rows from its latest archive."""
    latest_rows = incoming.join(
        get_latest_archives(incoming, RECORD_KEY),
        [*RECORD_KEY, "file_path"],
        "left_semi",
    )
    upserts = latest_rows.select(*existing.columns).distinct()
    return upserts.unionByName(
        existing.join(incoming.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_anti")
    )


def diff_deliveries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return (city, id, change, file_path) for records that each city's latest archive adds, removes, relabels or moves.

    A record may have multiple rows on either side. Its label sets or point sets differ if and only if some
    label or point appears on one side only, so two aggregations detect changes without collecting any sets.
    """
    latest_archives = materialize(
        get_latest_archives(incoming, ["city"]).drop("modified_at")
    )
    columns = ["city", "id", "file_path", "street", "number", "unit", "lon", "lat"]
    old_rows = existing.join(latest_archives, "city").selectExpr(
        *columns, "false AS is_new"
    )
    new_rows = incoming.join(latest_archives, ["city", "file_path"]).selectExpr(
        *columns, "true AS is_new"
    )
    unpivoted = (
        old_rows.unionByName(new_rows)
        .filter(HAS_KEY)
        .selectExpr(
            *RECORD_KEY,
            "file_path",
            "is_new",
            """stack(2, 'label', street, number, unit, NULL, NULL,
                    'point', NULL, NULL, NULL, lon, lat) AS (aspect, street, number, unit, lon, lat)""",
        )
    )
    presence_flags = unpivoted.groupBy(
        *(column for column in unpivoted.columns if column != "is_new")
    ).agg(expr("bool_or(NOT is_new) AS in_old"), expr("bool_or(is_new) AS in_new"))
    change_type_sql = """
        CASE WHEN NOT bool_or(in_old) THEN 'added'
             WHEN NOT bool_or(in_new) THEN 'removed'
             WHEN bool_or(aspect = 'label' AND in_old != in_new) THEN 'relabelled'
             WHEN bool_or(in_old != in_new) THEN 'moved' END AS change
    """
    records = presence_flags.groupBy(*RECORD_KEY, "file_path").agg(
        expr(change_type_sql)
    )
    return records.filter("change IS NOT NULL").select(
        *RECORD_KEY, "change", "file_path"
    )
