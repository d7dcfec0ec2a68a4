"""Synthetic test data for a three-district town that covers every matching pass and is small enough to verify by hand."""

import json
from datetime import datetime

NOON = datetime(2025, 3, 1, 12)
WEST = "West район"
MID = "Mid район"
EAST = "East район"


def make_bbox_ring(west: float, south: float, east: float, north: float) -> list[tuple]:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def register(**areas: list[tuple[str, str]]) -> str:
    """Build a rename register JSON document from the (old, new) street name pairs for each area."""
    renames_by_area = {
        name: [{"type": "street", "oldName": old, "newName": new} for old, new in pairs]
        for name, pairs in areas.items()
    }
    return json.dumps(
        {
            "lastUpdated": "2025",
            **{
                name: {"newAreaName": name, "objects": renames_by_area[name]}
                for name in areas
            },
        }
    )


def make_address(
    hash_: str | None,
    street: str | None,
    number: str | None,
    lon: float | None,
    lat: float | None,
) -> dict:
    street = street and f"{street} вулиця"
    return {
        "hash": hash_,
        "id": hash_,
        "street": street,
        "number": number,
        "lon": lon,
        "lat": lat,
        "city": "Town",
    }


def make_entity(entity_id: int, tags: dict | None, *coordinates: float) -> tuple:
    return entity_id, 1, NOON, tags, *coordinates


TABLES = {
    "boundaries": [
        (WEST, "7", [make_bbox_ring(0, 0, 4, 4)]),
        (MID, "7", [make_bbox_ring(4, 0, 8, 4)]),
        (EAST, "7", [make_bbox_ring(8, 0, 12, 4), make_bbox_ring(10, 2, 11, 3)]),
        ("Town", "6", [make_bbox_ring(0, 0, 12, 4)]),
        ("Padded level", "07", [make_bbox_ring(0, 0, 12, 4)]),
        (None, "7", [make_bbox_ring(0, 0, 12, 4)]),
        ("Open", "7", [make_bbox_ring(0, 0, 12, 4)[:-1]]),
        ("Short", "7", [[(0, 0), (9, 9), (0, 0)]]),
        ("Holey", "7", [make_bbox_ring(0, 0, 12, 4), None]),
        ("Empty", "7", []),
    ],
    "addresses": [
        make_address("h01", "Oak", "2", 1, 1),
        make_address("h02", "Oak", "10", 5, 1),
        make_address("h03", "Oak", "1a", 1, 2),
        make_address("h04", "Oak", "5", 2, 1),
        make_address("h05", "Oak", "5", 2, 2),
        make_address("h06", "Mill", "1", 1, 3),
        make_address("h07", "Mill", "1", 9, 1),
        make_address("h08", "Mill", "3", 5, 3),
        make_address("h09", "Border", "7", 4, 2),
        make_address("h10", "Harbor", "1", 6, 1),
        make_address("h11", "Centre", "1", 6, 2),
        make_address("h12", "Smith John", "4", 7, 1),
        make_address("h13", "Quarry", "6", 7, 2),
        make_address("h14", "Oak", None, 1, 1),
        make_address("h15", "Pond", "1", 10.5, 2.5),
        make_address("h16", "8 March", "1", 9, 3),
        make_address("h17", "Pine", "1", 3, 3),
        make_address("h18", "Pine", "2", None, 3),
    ],
    "rename_registers": [
        (
            1,
            "Town",
            NOON,
            register(West=[("Oak", "Freedom"), ("Mill", "River"), ("Vine", "Grape")]),
        ),
        (
            2,
            "Town",
            NOON,
            register(
                Mid=[("Oak", "Freedom"), ("Harbour", "Port"), ("Center", "Unyty")]
            ),
        ),
        (3, "Town", NOON, register(East=[("John Smith", "Poet")])),
        (4, "Town", NOON, None),
    ],
    "curated_rules": [
        {"kind": "block", "street": "Quarry вулиця", "number": "6", "district": MID},
        {
            "kind": "override",
            "street": "Mill вулиця",
            "district": MID,
            "district_ref": WEST,
        },
        {"kind": "exclude", "old_name": "Vine вулиця", "distance": 1},
        {
            "kind": "alias",
            "old_name": "John Smith вулиця",
            "street": "Smith John вулиця",
        },
        {
            "kind": "alias",
            "old_name": "John Smith вулиця",
            "street": "Smith John вулиця",
        },
        {"kind": "alias", "old_name": "Ghost вулиця", "street": ""},
        {"kind": "alias", "old_name": "Never listed", "street": "Pine вулиця"},
        {"kind": "fix", "new_name": "Unyty вулиця", "fixed_name": "Unity вулиця"},
        {
            "kind": "add",
            "district": EAST,
            "old_name": "Ghost вулиця",
            "new_name": "Spirit вулиця",
        },
        {"kind": "shrug"},
    ],
    "map_ways": [
        make_entity(
            1,
            {
                "highway": "primary",
                "name": "Freedom вулиця",
                "name:en": "Liberty Street",
                "old_name": "Elm",
            },
        ),
        make_entity(2, {"highway": "primary", "name": "Freedom вулиця"}),
        make_entity(
            3,
            {
                "highway": "",
                "name": "Pine вулиця",
                "old_name": "Fir вулиця",
                "name:ru": "",
            },
        ),
        make_entity(4, {"highway": None}),
        make_entity(5, {"name": "Port вулиця"}),
        make_entity(6, None),
    ],
    "map_relations": [
        make_entity(1, {"type": "associatedStreet", "name": "River вулиця"}),
        make_entity(2, {"type": "associatedStreet", "name": "Freedom вулиця"}),
        make_entity(3, {"type": "route", "name": "Unity вулиця"}),
    ],
}
