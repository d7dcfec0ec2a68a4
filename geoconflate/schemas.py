"""Explicit schemas for the input tables and interchange files. Schema inference is never used."""

ADDRESSES_SCHEMA = (
    "lon double, lat double, number string, street string, unit string, city string, "
    "district string, region string, postcode string, id string, hash string"
)
ADDRESS_COLUMNS = [column.split()[0] for column in ADDRESSES_SCHEMA.split(",")]

RINGS_TYPE = "array<array<struct<lon:double,lat:double>>>"
GAZETTEER_SCHEMA = (
    "street_key string, "
    "alt struct<name:string,name_ru:string,name_en:string,old_name:string,district:string>, "
    "h map<string,array<double>>"
)
MAP_ENTITY_SCHEMA = "id bigint, version int, tstamp timestamp, tags map<string,string>"

TABLE_SCHEMAS = {
    "addresses": ADDRESSES_SCHEMA,
    "boundaries": f"name string, admin_level string, rings {RINGS_TYPE}",
    "rename_registers": "doc_id bigint, publisher string, fetched_at timestamp, body string",
    "curated_rules": (
        "kind string, street string, number string, district string, district_ref string, "
        "old_name string, new_name string, fixed_name string, distance int"
    ),
    "map_nodes": f"{MAP_ENTITY_SCHEMA}, lon double, lat double",
    "map_ways": MAP_ENTITY_SCHEMA,
    "map_relations": MAP_ENTITY_SCHEMA,
    "map_members": (
        "parent_id bigint, parent_type string, seq int, "
        "member_id bigint, member_type string, member_role string"
    ),
    "downloads": "file_path string, modified_at timestamp, payload binary",
    "published_streets": f"town string, {GAZETTEER_SCHEMA}",
    "search_queries": "query_id bigint, town string, text string, picked_key string",
    "keystrokes": "event_id bigint, user_id bigint, ts timestamp, town string, text string",
}
MAP_TABLES = ("map_nodes", "map_ways", "map_relations", "map_members")

# Additional partition column for street lists that are stored with an index.
TOWN_BUCKET_COLUMN = "town_bucket"

RENAMES_SCHEMA = "district string, old_name string, name string"
LOCATED_SCHEMA = (
    "hash string, street string, number string, lon double, lat double, district string"
)
MATCHES_SCHEMA = (
    "district string, new_name string, oa_name string, old_name string, method string"
)
STREET_EXPORT_SCHEMA = (
    "street string, name string, name_ru string, name_en string, old_name string"
)
ADDRESS_EXPORT_SCHEMA = (
    "street string, number string, lat double, lon double, district string"
)
TRACED_ADDRESS_EXPORT_SCHEMA = (
    f"{ADDRESS_EXPORT_SCHEMA}, source_street string, hash string"
)
