"""Pivot selection and nearest-pivot prefixes for a permutation index.

Many embedding models are anisotropic: their vectors share a direction, so even unrelated ones have a high cosine
similarity. Similarity to a pivot is therefore measured relative to the pivots' centroid. After centering, matching
vectors are further apart than their cosine suggests, so the number of posting lists per vector is calibrated on
trial pairs built from the pivots.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, xxhash64

from geoconflate.llm.frames import bounded_sample

_COSINES_PER_BATCH = 2_000_000
_TRIAL_PAIRS = 512
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class PivotSettings:
    """Settings for the permutation index.

    A vector is added to the posting lists of its `lists` nearest pivots. Candidate pairs share at least
    `min_shared` of their `prefix_length` nearest pivots. Both `lists` and `prefix_length` are increased until
    recall on trial pairs at the similarity threshold reaches `trial_recall`.

    For each vector dimension, `pivots_per_root` * sqrt(row count) pivots are sampled. Pivots are broadcast, so
    their total size is capped at `max_pivot_values` doubles. They are spaced `pivot_spacing` times the threshold
    angle apart, or less if unrelated vectors are that close.
    """

    threshold: float = 0.9
    lists: int = 8
    prefix_length: int = 24
    min_shared: int = 4
    trial_recall: float = 0.95
    pivots_per_root: float = 8.0
    max_pivot_values: int = 2**23
    pivot_spacing: float = 1.5
    tile_side: int = 1024


def to_unit_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors of size `dimensions` to a float64 matrix with L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
    matrix /= (
        np.abs(matrix).max(axis=1, keepdims=True).clip(min=np.finfo(np.float64).tiny)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1)


class Pivots:
    """The pivot `points` for one vector dimension, with their calibrated `lists` and `prefix_length`."""

    def __init__(self, sample: np.ndarray, settings: PivotSettings):
        self.points = _select_diverse_pivots(
            sample, _max_pivot_cosine(sample, settings)
        )
        self._centre = self.points.mean(axis=0)
        self._radii = np.linalg.norm(self.points - self._centre, axis=1).clip(
            min=_ROUNDING_MARGIN
        )
        self.lists, self.prefix_length = self._needed_lengths(settings)

    def __len__(self) -> int:
        return len(self.points)

    def prefixes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each unit vector's `prefix_length` nearest pivots, nearest first."""
        scores = self._nearness(unit_vectors - self._centre)
        nearest = np.argpartition(scores, -self.prefix_length, axis=1)[
            :, -self.prefix_length :
        ]
        return np.take_along_axis(
            nearest,
            np.argsort(-np.take_along_axis(scores, nearest, axis=1), axis=1),
            axis=1,
        )

    def _nearness(self, centered: np.ndarray) -> np.ndarray:
        """Return the scalar projection of each centered vector onto each centered pivot."""
        return (
            centered @ self.points.T - (centered @ self._centre)[:, None]
        ) / self._radii

    def _needed_lengths(self, settings: PivotSettings) -> tuple[int, int]:
        """Calibrate `lists` and `prefix_length` from the depth at which the pivot rankings of trial pairs overlap.

        A trial pair is a pivot and a copy of it rotated around the centroid to the similarity threshold.
        """
        baseline_cosine = min(self._centre @ self._centre, 1 - _ROUNDING_MARGIN)
        cosine = np.clip(
            (settings.threshold - baseline_cosine) / (1 - baseline_cosine), 0, 1
        )
        depths = []
        for i in range(min(_TRIAL_PAIRS, len(self))):
            anchor, direction = self.points[[i, i - 1]] - self._centre
            scores = self._nearness(
                np.stack(
                    [anchor, cosine * anchor + math.sqrt(1 - cosine**2) * direction]
                )
            )
            # Exclude the two pivots the pair was built from, since they would inflate recall.
            scores[:, [i, i - 1]] = -np.inf
            overlap_depths = np.sort(
                (-scores).argsort(axis=1).argsort(axis=1).max(axis=0) + 1
            )
            depths.append(overlap_depths[: max(settings.min_shared, 1)][[0, -1]])
        list_depths, prefix_depths = np.array(depths).T
        n_lists = max(
            settings.lists, math.ceil(np.quantile(list_depths, settings.trial_recall))
        )
        prefix_length = max(
            settings.prefix_length,
            n_lists,
            int(prefix_depths[list_depths <= n_lists].max()),
        )
        return min(n_lists, len(self)), min(prefix_length, len(self))


def choose_pivots(vectors: DataFrame, settings: PivotSettings) -> dict[int, Pivots]:
    """Sample pivots from the `vector` column for each vector dimension.

    Dimensions with at most `tile_side` rows need no pivots and are skipped, except for the most common one.
    """
    counts = (
        vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .collect()
    )
    eligible = [
        (size, n_rows)
        for rank, (size, n_rows) in enumerate(counts)
        if n_rows > settings.tile_side or not rank
    ]
    pivots = {}
    for dimensions, n_rows in eligible:
        max_pivots = settings.max_pivot_values // len(eligible) // dimensions
        if sample_size := min(
            math.ceil(settings.pivots_per_root * math.sqrt(n_rows)), max_pivots
        ):
            same_size_df = vectors.filter(F.size("vector") == dimensions)
            if len(
                sample := bounded_sample(
                    same_size_df, sample_size, xxhash64("id"), n_rows
                ).toArrow()
            ):
                pivots[dimensions] = Pivots(
                    to_unit_matrix(sample["vector"].combine_chunks(), dimensions),
                    settings,
                )
    return pivots


def _max_pivot_cosine(sample: np.ndarray, settings: PivotSettings) -> float:
    """Return the maximum cosine similarity allowed between two pivots.

    It is at least the midpoint between the similarity of unrelated vectors and the threshold.
    """
    spacing_cosine = math.cos(
        min(math.acos(settings.threshold) * settings.pivot_spacing, math.pi)
    )
    # The lower quartile still reflects unrelated pairs even if most rows are duplicates of one vector.
    unrelated_cosine = np.quantile(
        (sample * np.roll(sample, 1, axis=0)).sum(axis=1), 0.25
    )
    return max(
        spacing_cosine,
        (min(unrelated_cosine, settings.threshold) + settings.threshold) / 2,
    )


def _select_diverse_pivots(candidates: np.ndarray, max_cosine: float) -> np.ndarray:
    """Greedily select pivots whose pairwise cosine similarity is at most `max_cosine`.

    This stops a large near-duplicate cluster from supplying many pivots and being split across their posting lists.
    """
    selected = np.zeros(len(candidates), bool)
    batch_size = max(1, _COSINES_PER_BATCH // (len(candidates) + 1))
    for start in range(0, len(candidates), batch_size):
        end = start + batch_size
        for i, is_close in enumerate(
            candidates[start:end] @ candidates[:end].T > max_cosine, start
        ):
            selected[i] = not (is_close & selected[:end]).any()
    return candidates[selected]


def nearest_pivots(
    spark: SparkSession, vector: Column, pivots: dict[int, Pivots], threshold: float
) -> Column:
    """Return a (prefix, lists, core) struct describing a vector's nearest pivots.

    `prefix` holds the ids of the nearest pivots of the same dimension, nearest first. The vector belongs to the
    posting lists of the first `lists` of them. `core` is the nearest pivot if it is within half the `threshold`
    angle, otherwise null. If a dimension has no pivots, all of its vectors share one placeholder id.
    """
    *id_offsets, n_pivots = accumulate(map(len, pivots.values()), initial=0)
    pivots_bc = spark.sparkContext.broadcast(
        dict(zip(pivots, zip(id_offsets, pivots.values())))
    )
    core_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN

    def assign_pivots(vectors: pa.Array, dimensions: int) -> pa.Array:
        prefix = np.full((len(vectors), 1), n_pivots + dimensions)
        n_lists = 1
        in_core = np.zeros(len(vectors), bool)
        if dimensions in pivots_bc.value:
            (id_offset, pivot_set), unit_vectors = pivots_bc.value[
                dimensions
            ], to_unit_matrix(vectors, dimensions)
            nearest = pivot_set.prefixes(unit_vectors)
            prefix = id_offset + nearest
            n_lists = pivot_set.lists
            in_core = (unit_vectors * pivot_set.points[nearest[:, 0]]).sum(
                axis=1
            ) >= core_cosine
        prefixes = pa.FixedSizeListArray.from_arrays(
            prefix.ravel(), prefix.shape[1]
        ).cast(pa.list_(pa.int32()))
        cores = pa.array(prefix[:, 0], pa.int32(), mask=~in_core)
        list_counts = pa.array(np.full(len(vectors), n_lists, np.int32))
        return pa.StructArray.from_arrays(
            [prefixes, list_counts, cores], ["prefix", "lists", "core"]
        )

    @arrow_udf("prefix array<int>, lists int, core int")
    def permutation_prefix(vectors: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(vectors).to_numpy()
        batch_size = max(1, _COSINES_PER_BATCH // (n_pivots + 1))
        order = np.argsort(sizes, kind="stable")
        splits = np.union1d(
            np.flatnonzero(np.diff(sizes[order])) + 1,
            np.arange(batch_size, len(order), batch_size),
        )
        results = [
            assign_pivots(vectors.take(indices), int(sizes[indices[0]]))
            for indices in np.split(order, splits)
        ]
        return pa.concat_arrays(results).take(np.argsort(order))

    return permutation_prefix(vector)
