"""Parse street-renaming registers: JSON documents that list renamed streets by area."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    lit,
    map_keys,
    map_values,
    nullif,
)

from geoconflate.conventions import DEFAULT_CONVENTIONS, Conventions
from geoconflate.functions.json_text import (
    parse_document,
    parse_json,
    string_value,
    decode_utf8,
    extract_non_string_values,
)

DOCUMENT_SCHEMA = "map<string,string>"
AREA_SCHEMA = "newAreaName variant, objects array<string>"
ITEM_SCHEMA = "type variant, newType variant, oldName variant, newName variant"
PROBLEM_SCHEMA = "doc_id bigint, area_key string, item_no int, problem string"

_METADATA_KEY = "lastUpdated"


@dataclass(frozen=True)
class ParsedRegisters:
    """Valid `entries` (doc_id, area, type, new_type, old_name, new_name), and `problems` for the rejected records."""

    entries: DataFrame
    problems: DataFrame


def read_register_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one document per JSON file into the register table's schema, using the file path as the publisher."""
    files_df = spark.read.load(path, format="binaryFile").withColumn(
        "body", decode_utf8("content")
    )
    return files_df.selectExpr(
        "xxhash64(path) AS doc_id",
        "path AS publisher",
        "modificationTime AS fetched_at",
        "body",
    )


def parse_registers(
    documents_df: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> ParsedRegisters:
    """Flatten `documents_df` (doc_id, body). A malformed document, area or item is rejected without affecting others.

    `problems` has one row per rejection, with columns doc_id, area_key, item_no (0-based) and problem.
    """
    area_keys = map_keys(parse_document("body", DOCUMENT_SCHEMA))
    area_texts = extract_non_string_values(
        lambda body: map_values(parse_json(body, DOCUMENT_SCHEMA)), "body"
    )
    members_df = documents_df.select(
        "doc_id", arrays_zip(area_keys, area_texts).alias("members")
    ).selectExpr(
        "doc_id",
        "members IS NULL AS unreadable",
        "inline_outer(members) AS (area_key, area_text)",
    )
    objects = extract_non_string_values(
        lambda area: parse_json(area, AREA_SCHEMA)["objects"], "area_text"
    )
    areas_df = members_df.filter(
        f"unreadable OR area_key != '{_METADATA_KEY}'"
    ).withColumns({"area": parse_json("area_text", AREA_SCHEMA), "objects": objects})
    items_df = areas_df.select(
        "doc_id",
        "unreadable",
        "area_key",
        expr("objects IS NULL AS no_objects"),
        nullif(string_value("area.newAreaName"), lit("")).alias("area"),
        expr("posexplode_outer(objects) AS (item_no, item_text)"),
    ).filter("no_objects OR item_no IS NOT NULL")
    parsed_df = items_df.withColumn(
        "item", parse_json("item_text", ITEM_SCHEMA)
    ).withColumns(
        {
            "type": string_value("item.type"),
            "new_type": expr("cast(item.newType AS string)"),
            "old_name": string_value("item.oldName"),
            "new_name": string_value("item.newName"),
        }
    )
    validated_df = parsed_df.withColumn(
        "known_type", col("type").isin(*conventions.type_words)
    ).selectExpr(
        "*",
        """CASE WHEN unreadable THEN 'unreadable_document'
                WHEN no_objects THEN 'area_without_objects'
                WHEN known_type IS NOT TRUE THEN 'unknown_type'
                WHEN old_name IS NULL OR new_name IS NULL THEN 'missing_name' END AS problem""",
    )
    return ParsedRegisters(
        entries=validated_df.filter("problem IS NULL").select(
            "doc_id", "area", "type", "new_type", "old_name", "new_name"
        ),
        problems=validated_df.filter("problem IS NOT NULL").select(
            "doc_id", "area_key", "item_no", "problem"
        ),
    )
