"""Brute-force reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from fractions import Fraction
from itertools import pairwise

from geoconflate.conventions import STREET_TYPE_WORDS

AREA_TYPES = ("boundary", "multipolygon")


def levenshtein(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def trigrams(name: str) -> set[str]:
    return {
        f" {word} "[i : i + 3]
        for word in name.lower().split(" ")
        for i in range(len(word))
    }


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\s,-]+", (text or "").lower(), re.ASCII)


def similarity(token: str, text: str | None) -> int:
    n = len(token)
    candidates = [
        part
        for word in tokens(text)
        for part in [word, *(word[i : i + n] for i in range(len(word) - n + 1))]
    ]
    edit_distance = min(
        (levenshtein(token, candidate) for candidate in candidates), default=n
    )
    return 1000 * (n - edit_distance) // n if edit_distance <= (n - 1) // 3 else 0


def street_score(query_tokens: Iterable[str], street_names: dict) -> int:
    weights = {"name": 4, "name_ru": 2, "name_en": 2, "old_name": 2}
    return sum(
        weight * similarity(token, street_names.get(field))
        for token in set(query_tokens)
        for field, weight in weights.items()
    )


def geocode_country_wide(
    text: str | None, streets: dict[str, list[dict]]
) -> list[tuple]:
    """Return the (title, lat, lon) results for a query. `streets` maps each street_key to its flat gazetteer rows."""
    query_tokens = set(tokens(text))
    anchor_tokens = [
        token
        for token in query_tokens
        if len(token) >= 4 and token not in STREET_TYPE_WORDS.values()
    ]
    hits = sorted(
        (-street_score(query_tokens, rows[0]), key)
        for key, rows in streets.items()
        if street_score(anchor_tokens, rows[0])
    )

    def house_number_sort_key(house: dict) -> tuple:
        return (
            int(house["number"])
            if re.fullmatch("0|[1-9][0-9]*", house["number"])
            else math.inf
        ), house["number"]

    def similarity_sort_key(house: dict) -> tuple:
        return (
            -sum(similarity(token, house["number"]) for token in query_tokens),
            len(house["number"]),
            house["number"],
        )

    results = []
    for _, key in hits[:10]:
        houses = streets[key]
        if len(re.findall("[0-9]+", text)) in (
            0,
            len(re.findall("[0-9]+", houses[0]["name"])),
        ):
            results.append((key, min(houses, key=house_number_sort_key)))
        else:
            results += [
                (f"{key}, {house['number']}", house)
                for house in sorted(houses, key=similarity_sort_key)[:3]
            ]
    return [(title, house["lat"], house["lon"]) for title, house in results]


def polygon_covers(rings: list[list[tuple]], lon: float, lat: float) -> bool:
    x, y, inside = Fraction(lon), Fraction(lat), False
    for ring in rings:
        for (x1, y1), (x2, y2) in pairwise(ring):
            if min(y1, y2) <= lat <= max(y1, y2):
                x1, y1, x2, y2 = map(Fraction, (x1, y1, x2, y2))
                if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(
                    x1, x2
                ) <= x <= max(x1, x2):
                    return True
                inside ^= (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (
                    y2 - y1
                )
    return inside


def haversine_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (*a, *b))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1.0, h)))


def distance_to_segment_metres(
    lon: float, lat: float, x1: float, y1: float, x2: float, y2: float
) -> float:
    a, b = (
        111_195 * complex((x - lon) * math.cos(math.radians(lat)), y - lat)
        for x, y in ((x1, y1), (x2, y2))
    )
    segment_fraction = min(1.0, max(0.0, (-a / (b - a)).real)) if a != b else 0.0
    return abs(a + segment_fraction * (b - a))


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def boundary_polygons(tables: dict[str, list[dict]]) -> list[tuple]:
    """Return (kind, id, first_node, holes, area) for each outer ring of a map's administrative boundaries."""
    coords_by_node = {
        node["id"]: (node["lon"], node["lat"]) for node in tables["map_nodes"]
    }
    members = defaultdict(list)
    for member in sorted(tables["map_members"], key=lambda member: member["seq"]):
        members[member["parent_type"], member["parent_id"]].append(member)
    nodes_by_way = {
        way["id"]: [member["member_id"] for member in members["way", way["id"]]]
        for way in tables["map_ways"]
    }

    def ring_area(ring: list[int]) -> float:
        vertices = [tuple(map(Fraction, coords_by_node[node])) for node in ring]
        return float(
            abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(vertices))) / 2
        )

    polygons = []
    for kind, element in [
        (kind, row) for kind in ("way", "relation") for row in tables[f"map_{kind}s"]
    ]:
        tags = dict(element["tags"] or [])
        if tags.get("boundary") != "administrative" or (
            kind == "relation" and tags.get("type") not in AREA_TYPES
        ):
            continue
        roles = {
            m["member_id"]: m["member_role"]
            for m in members[kind, element["id"]]
            if m["member_type"] == "way"
        }
        rings = _assemble_rings(
            [
                (nodes_by_way.get(way, [None]), role)
                for way, role in (roles or {element["id"]: ""}).items()
            ]
        )
        if not all(node in coords_by_node for ring, _ in rings for node in ring):
            continue
        outer_rings = sorted(
            (ring for ring, role in rings if role != "inner"), key=ring_area
        )
        holes = [ring for ring, role in rings if role == "inner"]
        for outer in outer_rings:
            contained_holes = [
                hole
                for hole in holes
                if polygon_covers(
                    [[coords_by_node[node] for node in outer]], *coords_by_node[hole[0]]
                )
            ]
            holes = [hole for hole in holes if hole not in contained_holes]
            polygons.append(
                (
                    kind,
                    element["id"],
                    min(outer),
                    len(contained_holes),
                    ring_area(outer) - sum(map(ring_area, contained_holes)),
                )
            )
    return polygons


def _assemble_rings(ways: list[tuple[list[int], str]]) -> list[tuple[list[int], str]]:
    """Assemble (nodes, role) ways into rings. Return an empty list unless all of them form valid closed rings."""
    if set(
        Counter(
            endpoint for nodes, _ in ways for endpoint in (nodes[0], nodes[-1])
        ).values()
    ) != {2}:
        return []
    rings = []
    while ways:
        ring, role = ways.pop()
        while ring[0] != ring[-1]:
            nodes, _ = ways.pop(
                next(
                    i
                    for i, (nodes, _) in enumerate(ways)
                    if ring[-1] in (nodes[0], nodes[-1])
                )
            )
            ring = ring + (nodes if nodes[0] == ring[-1] else nodes[::-1])[1:]
        rings.append((ring, role))
    return rings if all(len(ring) >= 4 for ring, _ in rings) else []
