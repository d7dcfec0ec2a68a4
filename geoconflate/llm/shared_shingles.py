"""Count the shingles each document shares with other components, without exploding to one row per shingle.

Each task pre-aggregates the shingles shared between components within a slice of its documents, then emits each
distinct shingle once, bucketed by hash range. A passage that appears in every document therefore causes no skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoconflate.llm.batches import iter_slices
from geoconflate.llm.frames import join_aggregate
from geoconflate.llm.shingles import hash_shingle_sets
from geoconflate.storage.scratch import materialize

SHINGLES_PER_RANGE = 500_000

_SLICE_BYTES = 2 * 1024**2
_SHINGLE_COUNTS_SCHEMA = """
    documents array<struct<id bigint, component bigint, nearby bigint>>,
    ranges array<struct<range bigint, held array<struct<shingle bigint, component bigint>>>>
"""


def shared_shingle_bounds(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Compute shared shingle counts (id, shared) from (id, component, text).

    The count is exact for single-document components and an upper bound otherwise.
    """
    range_bits = max(1, (total_shingles // SHINGLES_PER_RANGE).bit_length())

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(
                batch, pc.binary_length(batch["text"]), _SLICE_BYTES
            ):
                yield _count_shingles(chunk, width, range_bits)

    def count_shared(range_table: pa.Table) -> pa.Table:
        postings = pa.Table.from_struct_array(pc.list_flatten(range_table["held"]))
        postings = postings.group_by(postings.column_names).aggregate([])
        _, inverse, counts = np.unique(
            postings["shingle"].to_numpy(), return_inverse=True, return_counts=True
        )
        return (
            postings.filter(counts[inverse] > 1)
            .group_by("component")
            .aggregate([([], "count_all")])
        )

    typed_df = texts.selectExpr("bigint(id)", "bigint(component)", "text")
    slice_counts_df = materialize(
        typed_df.mapInArrow(pre_aggregate, _SHINGLE_COUNTS_SCHEMA)
    )
    by_range = slice_counts_df.selectExpr("inline(ranges)").groupBy("range")
    range_counts_df = by_range.applyInArrow(
        count_shared, "component bigint, count_all bigint"
    )
    cross_slice_df = range_counts_df.groupBy("component").agg(
        F.sum("count_all").alias("afar")
    )
    joined_df = join_aggregate(
        slice_counts_df.selectExpr("inline(documents)"),
        cross_slice_df,
        "component",
        "left",
    )
    return joined_df.selectExpr("id", "nearby + coalesce(afar, 0) AS shared")


def _count_shingles(
    documents: pa.RecordBatch, width: int, range_bits: int
) -> pa.RecordBatch:
    """Aggregate a slice of documents into one `_SHINGLE_COUNTS_SCHEMA` row.

    A shingle shared by multiple components within the slice is emitted with a null component.
    """
    shingle_sets = list(hash_shingle_sets(documents["text"], width))
    sizes = np.array(list(map(len, shingle_sets)))
    components = np.repeat(documents["component"].to_numpy(), sizes)
    shingles, first, inverse = np.unique(
        np.concatenate(shingle_sets).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    is_shared = np.bincount(inverse, components != components[first][inverse]) > 0
    local_counts = np.add.reduceat(is_shared[inverse], np.cumsum(sizes) - sizes)
    ranges, starts = np.unique(shingles >> 64 - range_bits, return_index=True)
    postings = _build_list_array(
        starts, shingle=shingles, component=pa.array(components[first], mask=is_shared)
    )
    doc_counts = _build_list_array(
        [0], id=documents["id"], component=documents["component"], nearby=local_counts
    )
    return pa.record_batch(
        {
            "documents": doc_counts,
            "ranges": _build_list_array([0], range=ranges, held=postings),
        }
    )


def _build_list_array(
    starts: np.ndarray | list[int], **fields: pa.Array | np.ndarray
) -> pa.ListArray:
    items = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays(np.append(starts, len(items)), items)
