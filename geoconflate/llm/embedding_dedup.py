"""Near-duplicate vector detection using a pivot-permutation index.

Each vector is represented by its nearest pivots in order, and added to the posting lists of the first few.
Cosine similarity is computed for vectors that share a posting list and enough pivots. Lists are split into
tiles of bounded size, and each tile emits link counts and one edge per vector instead of all matching pairs.

The vectors within half the threshold angle of a pivot form its core. By the triangle inequality they all link
to each other, so they are counted without pairwise comparison: a large group of duplicates takes linear time.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from geoconflate.llm.components import connected_components, with_component
from geoconflate.llm.frames import skew_aware_lookup, with_struct_fields
from geoconflate.llm.pivots import (
    PivotSettings,
    choose_pivots,
    nearest_pivots,
    to_unit_matrix,
)
from geoconflate.operators.joins import spread
from geoconflate.storage.scratch import materialize


class _Tile(NamedTuple):
    """A pair of slices, possibly the same one, of a pivot's posting list, for vectors of one dimensionality."""

    pivot: int
    dimensions: int
    first: int
    second: int


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every row of `embeddings` (vec_id, embedding).

    Linked vectors have a double-precision cosine similarity of at least the threshold; the index may miss a few links.
    `component_id` is the smallest reachable id, and `kept` flags that vector. Rows with a null id have no links,
    nor do vectors that are null, empty, zero or contain a null or non-finite element. Vectors of different
    lengths never link. Rows with a duplicate id are all represented by the maximum of their vectors.
    Other columns are ignored, and empty input produces empty output.
    """
    index = build_permutation_index(embeddings, settings)
    partial_counts = _find_posting_list_links(index, settings).unionByName(
        _find_core_links(index)
    )
    edges = materialize(
        partial_counts.groupBy("id", "root").agg(F.sum("links").alias("links"))
    )
    degrees = edges.groupBy(col("id").alias("vec_id")).agg(
        F.sum("links").alias("links")
    )
    ids_with_degree = embeddings.select("vec_id").join(degrees, "vec_id", "left")
    return with_component(
        ids_with_degree, "vec_id", connected_components(edges.select("id", "root"))
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "component AS component_id",
        "component <=> vec_id AS kept",
    )


def build_permutation_index(
    embeddings: DataFrame, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Materialize the index (id, vector, prefix, lists, core) of all valid vectors. See `nearest_pivots`."""
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    grouped_by_id = embeddings.filter(f"vec_id IS NOT NULL AND {is_valid}").groupBy(
        expr("bigint(vec_id) AS id")
    )
    vectors = materialize(grouped_by_id.agg(F.max("embedding").alias("vector")))
    pivots = choose_pivots(vectors, settings)
    signature = nearest_pivots(
        embeddings.sparkSession, col("vector"), pivots, settings.threshold
    )
    return materialize(with_struct_fields(vectors, signature))


def _find_core_links(index: DataFrame) -> DataFrame:
    """Return (id, root, links) for each core member, with the core's smallest id and its link count in the core."""
    members = index.filter("core IS NOT NULL").select("id", "core")
    cores = members.groupBy("core").agg(
        expr("min(id) AS root"), expr("count(*) - 1 AS links")
    )
    return skew_aware_lookup(members, cores, "core", "links").drop("core")


def _find_posting_list_links(index: DataFrame, settings: PivotSettings) -> DataFrame:
    """Return (id, root, links) for links not within a core, with one row per linked vector per tile."""

    def link_tile(key: tuple, tile: pa.Table) -> pa.Table:
        return _tile_links(
            _Tile(*(scalar.as_py() for scalar in key)), tile.sort_by("id"), settings
        )

    tiles = spread(_tiles(index, settings), *_Tile._fields).groupBy(*_Tile._fields)
    return tiles.applyInArrow(link_tile, "id bigint, root bigint, links bigint")


def _tiles(index: DataFrame, settings: PivotSettings) -> DataFrame:
    """Split each posting list into slices and replicate each posting to every tile that includes its slice.

    If a list's largest core exceeds the slice size, it occupies the last slices, which are not paired with each other.
    """
    slice_size = settings.tile_side
    postings = index.selectExpr("*", "explode(slice(prefix, 1, lists)) AS pivot")
    list_stats = (
        postings.groupBy("pivot", "core")
        .count()
        .groupBy("pivot")
        .agg(
            expr("sum(count) AS length"),
            expr(
                f"max(if(core IS NOT NULL AND count > {slice_size}, struct(count, core), NULL)) AS largest"
            ),
        )
    )
    layout = list_stats.selectExpr(
        "pivot",
        "length",
        "largest.core AS apart",
        f"ceil((length - coalesce(largest.count, 0)) / {slice_size}) AS open_slices",
        f"ceil(coalesce(largest.count, 0) / {slice_size}) AS core_slices",
    )
    postings_with_layout = skew_aware_lookup(
        postings, materialize(layout), "pivot", "length"
    ).filter("length > 1 AND open_slices > 0")
    replicated_postings = postings_with_layout.selectExpr(
        *postings.columns,
        "if(core = apart, open_slices + pmod(xxhash64(id), core_slices), pmod(xxhash64(id), open_slices)) AS slice",
        "explode(sequence(0, open_slices + if(core = apart, 0, core_slices) - 1)) AS partner",
    )
    return replicated_postings.selectExpr(
        "*",
        "size(vector) AS dimensions",
        "least(slice, partner) AS first",
        "greatest(slice, partner) AS second",
    )


def _tile_links(tile: _Tile, postings: pa.Table, settings: PivotSettings) -> pa.Table:
    """Return (id, root, links) for the linked vectors in a tile. `postings` must be sorted by id."""
    ids = postings["id"].to_numpy()
    slices = postings["slice"].to_numpy()
    left = np.flatnonzero(slices == tile.first)
    right = np.flatnonzero(slices == tile.second)
    candidates = _candidate_pair_mask(tile, postings, left, right, settings)
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    candidates = candidates[row_mask][:, column_mask]
    unit_vectors = to_unit_matrix(postings["vector"].combine_chunks(), tile.dimensions)
    row, column = np.nonzero(
        candidates & (unit_vectors[left] @ unit_vectors[right].T >= settings.threshold)
    )
    degrees = np.bincount(
        np.concatenate((left[row], right[column])), minlength=len(ids)
    )
    roots = _find_component_roots(len(ids), left[row], right[column])
    return pa.table({"id": ids, "root": ids[roots], "links": degrees}).filter(
        degrees > 0
    )


def _candidate_pair_mask(
    tile: _Tile,
    postings: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
    settings: PivotSettings,
) -> np.ndarray:
    """Return a mask of the `left` and `right` posting pairs that share enough pivots and are assigned to this tile.

    Each pair is counted once: in its core if both share one, otherwise in the lowest-numbered list containing both.
    """
    prefixes = (
        postings["prefix"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(postings), -1)
    )
    indexed_pivots = prefixes[:, : postings["lists"][0].as_py()]
    cores = postings["core"].fill_null(-1).to_numpy()
    lower_pivots = np.where(indexed_pivots < tile.pivot, indexed_pivots, -1)
    candidates = _count_shared_pivots(prefixes[left], prefixes[right]) >= min(
        settings.min_shared, prefixes.shape[1]
    )
    candidates &= _count_shared_pivots(lower_pivots[left], lower_pivots[right]) == 0
    candidates &= (cores[left, None] != cores[right]) | (cores[right] < 0)
    return np.triu(candidates, 1) if tile.first == tile.second else candidates


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots each row of `left` shares with each row of `right`. Negative entries are ignored."""
    pivots, codes = np.unique(np.concatenate((left, right)), return_inverse=True)
    membership = np.zeros((len(pivots), len(right)), np.min_scalar_type(left.shape[1]))
    membership[codes[len(left) :], np.arange(len(right))[:, None]] = right >= 0
    return sum(membership[pivot_codes] for pivot_codes in codes[: len(left)].T)


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
