"""Hard negative mining for contrastive training, using a secondary sort of pair scores.

Anchors are scored against all rows in tiles of bounded size. Scores are packed into keys (anchor, descending score,
id), which a single shuffle partitions by anchor and sorts. An iterator then scans each anchor's scores: each positive
opens a score window below its own score, and subsequent negatives fill it. Only the open windows are held in memory.

Each tile emits only its local top-k candidates, which keeps the shuffle small and the result exact.
"""

import math
import struct
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit

from geoconflate.operators.joins import top_k_per_group
from geoconflate.session import get_parallelism
from geoconflate.storage.scratch import materialize

TRIPLET_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"

_PAIRS = pa.schema(dict.fromkeys(("anchor_id", "score", "id"), pa.int64()))
_SCORES_PER_BATCH = 2**19
_KEYS_PER_TASK = 2_000_000
_NO_SCORE = np.iinfo(np.int64).min

# Positives sort first on ties, so their window is already open for a negative with the same score.
_POSITIVE, _NEGATIVE = 0, 1
_KEY_FORMAT = ">QQBQ"
_SIGN_OFFSET = 2**63


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    Each of an anchor's top `positives` is paired with the top `negatives` that score between `floor_percent` and
    `ceiling_percent` of its score. The ceiling excludes likely mislabelled positives. Each component x is quantized
    to floor(`scale` * x), so scores are integers and reproducible across machines. Each side of a tile holds about
    `tile_components` values.
    """

    positives: int = 5
    negatives: int = 3
    floor_percent: int = 50
    ceiling_percent: int = 95
    scale: int = 256
    tile_components: int = 4_000_000

    def __post_init__(self) -> None:
        if (
            not 0 <= self.floor_percent < self.ceiling_percent <= 100
            or min(self.positives, self.negatives) < 1
        ):
            raise ValueError(
                "The percentages must rise within 0 to 100, and the counts must be positive."
            )

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive (min, max) score range for negatives. The range is empty if `positive_score` < 0."""
        return (
            -(-positive_score * self.floor_percent // 100),
            positive_score * self.ceiling_percent // 100,
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Return triplets (`TRIPLET_SCHEMA`) for the rows of `embeddings` (vec_id, embedding, label) matching `is_anchor`.

    A row's score is its inner product with the anchor; ties go to the smaller id. Positives are other rows with the
    anchor's label, and negatives are rows with a different label. Anchors and positives with no match yield no rows.

    A row is dropped if its id, label, vector or any component is null, if a component is not finite, or if its
    squared norm does not fit in 63 bits. Shorter vectors are treated as zero-padded. Duplicate ids are resolved
    by keeping the smallest (label, vector). Other columns are ignored, and empty input gives empty output.
    """
    tiling = _Tiling(_prepare_vectors(embeddings, is_anchor, settings.scale), settings)
    candidates = tiling.best_pairs(tiling.anchors, _top_positives)
    positives = materialize(
        top_k_per_group(
            candidates, "anchor_id", "score DESC, id", settings.positives
        ).drop("rank")
    )
    positive_scores = positives.groupBy(col("anchor_id").alias("id")).agg(
        collect_set("score").alias("levels")
    )
    negatives = tiling.best_pairs(
        tiling.anchors.join(positive_scores, "id"), _top_negatives
    )
    pairs = positives.withColumn("kind", lit(_POSITIVE)).unionByName(
        negatives.withColumn("kind", lit(_NEGATIVE))
    )

    keys = pairs.select("anchor_id", "score", "kind", "id").rdd.map(
        lambda pair: (pack_key(*pair), None)
    )
    ordered = keys.repartitionAndSortWithinPartitions(
        tiling.sort_tasks, lambda key: xxhash.xxh32_intdigest(key[:8])
    )
    triplets = ordered.keys().mapPartitions(
        lambda sorted_keys: stream_triplets(sorted_keys, settings)
    )
    return embeddings.sparkSession.createDataFrame(
        triplets, TRIPLET_SCHEMA, verifySchema=False
    )


def pack_key(anchor_id: int, score: int, kind: int, row_id: int) -> bytes:
    """Encode a binary sort key that orders by anchor, then descending score, then kind and id."""
    return struct.pack(
        _KEY_FORMAT,
        anchor_id + _SIGN_OFFSET,
        _SIGN_OFFSET - 1 - score,
        kind,
        row_id + _SIGN_OFFSET,
    )


def _unpack_key(key: bytes) -> tuple[int, int, int, int]:
    anchor_id, score, kind, row_id = struct.unpack(_KEY_FORMAT, key)
    return (
        anchor_id - _SIGN_OFFSET,
        _SIGN_OFFSET - 1 - score,
        kind,
        row_id - _SIGN_OFFSET,
    )


@dataclass
class _ScoreWindow:
    positive_id: int
    positive_score: int
    least: int
    greatest: int
    filled: int = 0


def stream_triplets(
    sorted_keys: Iterable[bytes], settings: MiningSettings
) -> Iterator[tuple]:
    """Yield each triplet as soon as its negative is read from `sorted_keys`. Score windows close in FIFO order."""
    for anchor_id, pairs in groupby(map(_unpack_key, sorted_keys), itemgetter(0)):
        windows: deque[_ScoreWindow] = deque()
        for _, score, kind, row_id in pairs:
            while windows and (
                score < windows[0].least or windows[0].filled == settings.negatives
            ):
                windows.popleft()
            if kind == _POSITIVE:
                windows.append(_ScoreWindow(row_id, score, *settings.window(score)))
                continue
            for window in windows:
                if window.least <= score <= window.greatest:
                    window.filled += 1
                    yield anchor_id, window.positive_id, window.filled, row_id, window.positive_score, score


def _prepare_vectors(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Filter, quantize and deduplicate the embeddings into a materialized (id, label, vector, is_anchor) table.

    The inner product of any two remaining vectors cannot overflow.
    """
    norm_check = f"aggregate(embedding, 0d, (total, x) -> total + pow(abs({scale}d * x) + 1, 2)) < pow(2, 63)"
    valid_df = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {norm_check}"
    )
    vector = expr(f"transform(embedding, x -> floor({scale}d * x)) AS vector")
    row = F.struct("label", vector, is_anchor.alias("is_anchor"))
    deduped_df = valid_df.groupBy(col("vec_id").cast("long").alias("id")).agg(
        F.min(row).alias("row")
    )
    return materialize(deduped_df.select("id", "row.*"))


# Maps (anchor batch, score matrix, same-label mask, settings) to the (anchor, row) indices of the pairs to emit.
_PairSelector = Callable[
    [pa.Table, np.ndarray, np.ndarray, MiningSettings], tuple[np.ndarray, np.ndarray]
]


class _Tiling:
    """Hash-partitions anchors and rows into blocks by id, so frequent labels or vectors do not cause skew."""

    def __init__(self, rows: DataFrame, settings: MiningSettings):
        self._rows = rows.drop("is_anchor")
        self._settings = settings
        self.anchors = rows.filter("is_anchor").drop("is_anchor")
        width = "size(vector) + 2"
        stats = rows.selectExpr(
            f"sum({width})", f"sum(if(is_anchor, {width}, 0))", "count_if(is_anchor)"
        ).first()
        row_components, anchor_components, n_anchors = (value or 1 for value in stats)
        spark = rows.sparkSession
        self._anchor_blocks = math.ceil(anchor_components / settings.tile_components)
        min_row_blocks = spark.sparkContext.defaultParallelism / self._anchor_blocks
        self._row_blocks = math.ceil(
            max(row_components / settings.tile_components, min_row_blocks)
        )
        max_keys = (
            n_anchors * settings.positives * settings.negatives * self._row_blocks
        )
        self.sort_tasks = max(get_parallelism(spark), max_keys // _KEYS_PER_TASK)

    def best_pairs(self, anchors: DataFrame, selector: _PairSelector) -> DataFrame:
        """Return (anchor_id, score, id) for the pairs that `selector` selects in each tile."""
        settings = self._settings
        anchor_blocks = self._anchor_blocks
        row_blocks = self._row_blocks

        def group_by_tile(
            df: DataFrame, own_blocks: int, other_blocks: int, tile_expr: str
        ) -> GroupedData:
            blocks = (
                f"pmod(xxhash64(id), {own_blocks}) AS own",
                f"explode(sequence(0L, {other_blocks - 1})) AS other",
            )
            tiled = df.selectExpr("*", *blocks).selectExpr(
                *df.columns, f"{tile_expr} AS tile"
            )
            # Re-alias the columns so Spark does not treat the cogroup as an ambiguous self-join.
            return (
                tiled.toDF(*tiled.columns)
                .repartition(2 * anchor_blocks * row_blocks, "tile")
                .groupBy("tile")
            )

        def score_tile(tile_anchors: pa.Table, tile_rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _select_pairs(tile_anchors, tile_rows, selector, settings), _PAIRS
            )

        tiles = group_by_tile(
            anchors, anchor_blocks, row_blocks, f"own * {row_blocks} + other"
        ).cogroup(
            group_by_tile(
                self._rows, row_blocks, anchor_blocks, f"other * {row_blocks} + own"
            )
        )
        return tiles.applyInArrow(
            score_tile, "anchor_id bigint, score bigint, id bigint"
        )


def _select_pairs(
    anchors: pa.Table, rows: pa.Table, selector: _PairSelector, settings: MiningSettings
) -> Iterator[pa.RecordBatch]:
    for (queries, left), (candidates, right) in product(
        _group_by_dimension(anchors), _group_by_dimension(rows)
    ):
        common_dim = min(left.shape[1], right.shape[1])
        # Floating-point matrix multiplication is much faster, and is exact as long as all sums stay below 2^53.
        dtype = np.float64 if _max_norm(left) * _max_norm(right) < 2**52 else np.int64
        left = left[:, :common_dim].astype(dtype)
        right = right[:, :common_dim].astype(dtype).T
        ids = candidates["id"].to_numpy()
        labels = candidates["label"].combine_chunks().dictionary_encode()
        query_labels = (
            pc.index_in(queries["label"], labels.dictionary).fill_null(-1).to_numpy()
        )
        batch_size = max(1, _SCORES_PER_BATCH // len(ids))
        for start in range(0, len(queries), batch_size):
            batch = queries.slice(start, batch_size)
            anchor_ids = queries["id"].slice(start, batch_size).to_numpy()
            scores = (left[start : start + batch_size] @ right).astype(np.int64)
            scores[anchor_ids[:, None] == ids] = _NO_SCORE
            same_label = (
                query_labels[start : start + batch_size, None]
                == labels.indices.to_numpy()
            )
            anchor_idx, row_idx = selector(batch, scores, same_label, settings)
            yield pa.record_batch(
                [anchor_ids[anchor_idx], scores[anchor_idx, row_idx], ids[row_idx]],
                schema=_PAIRS,
            )


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Group rows by vector length and yield each group, sorted by id, with its vectors as a matrix."""
    lengths = pc.list_value_length(table["vector"])
    for length in pc.unique(lengths).to_pylist():
        group = table.filter(pc.equal(lengths, length)).sort_by("id")
        yield group.drop_columns("vector"), pc.list_flatten(
            group["vector"]
        ).to_numpy().reshape(len(group), length)


def _max_norm(vectors: np.ndarray) -> float:
    return math.sqrt(np.einsum("ij,ij->i", vectors, vectors).max())


def _top_positives(
    anchors: pa.Table,
    scores: np.ndarray,
    same_label: np.ndarray,
    settings: MiningSettings,
) -> tuple[np.ndarray, np.ndarray]:
    return _pop_top_k_per_row(
        np.where(same_label, scores, _NO_SCORE), settings.positives
    )


def _top_negatives(
    anchors: pa.Table,
    scores: np.ndarray,
    same_label: np.ndarray,
    settings: MiningSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top negatives at or below the ceiling of each positive score in the anchors' `levels` column."""
    anchor_idx = pc.list_parent_indices(anchors["levels"]).to_numpy()
    ceilings = np.array(
        [
            settings.window(score)[1]
            for score in pc.list_flatten(anchors["levels"]).to_pylist()
        ]
    )
    eligible = np.where(same_label, _NO_SCORE, scores)[anchor_idx]
    eligible[eligible > ceilings[:, None]] = _NO_SCORE
    ceiling_idx, row_idx = _pop_top_k_per_row(eligible, settings.negatives)
    return np.divmod(
        np.unique(anchor_idx[ceiling_idx] * scores.shape[1] + row_idx), scores.shape[1]
    )


def _pop_top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `k` scores, leftmost first on ties, and mask them in `scores` in place."""
    row_idx, indices = np.arange(len(scores)), []
    for _ in range(k):
        col_idx = scores.argmax(axis=1)
        indices.append(
            np.stack([row_idx, col_idx])[:, scores[row_idx, col_idx] != _NO_SCORE]
        )
        scores[row_idx, col_idx] = _NO_SCORE
    return tuple(np.hstack(indices))
