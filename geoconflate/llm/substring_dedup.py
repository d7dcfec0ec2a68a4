"""Exact substring deduplication using relative Lempel-Ziv (RLZ) parsing.

The corpus serves as its own reference, split into small blocks and indexed by seeds. Each document is factorized
against all preceding blocks, and the index fetches only the relevant ones: those around the first occurrence of each
of the document's seeds. Factors at least one window long are duplicate spans. A window that crosses a factor boundary
may still have an earlier copy elsewhere. That copy must also cross a boundary in its own parse, so comparing the
boundary windows with each other makes the result exact.

A passage is only compared with its first occurrence, so the cost is linear in the number of copies, not quadratic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from geoconflate.llm import relative_lz, seeds
from geoconflate.llm.batches import iter_slices
from geoconflate.llm.corpus import words
from geoconflate.llm.frames import bind_once, join_aggregate, temp_column_name
from geoconflate.operators.joins import spread
from geoconflate.session import eager_shuffle_cleanup
from geoconflate.storage.scratch import materialize, materialize_and_clean_up

_SLICE_BYTES = 4 * 1024**2
_BLOCKS_PER_SLICE = 10_000

# `edition` is a hash of the text. It distinguishes and orders different texts that share an id.
_DOCUMENT_KEY = ["doc_id", "edition"]

_FACTOR_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
        "source_start": pa.int32(),
    }
)
_UNMATCHED_WINDOW_TYPE = pa.struct({"start": pa.int32(), "digest": pa.binary()})
_PARSE_RESULT_TYPE = pa.struct(
    {
        "factors": pa.list_(_FACTOR_TYPE),
        "open_windows": pa.list_(_UNMATCHED_WINDOW_TYPE),
    }
)


@dataclass(frozen=True)
class SubstringSettings:
    """Substring deduplication settings. `window` is the minimum length of a duplicate, in words.

    The other settings control how the work is partitioned and never affect what is removed. Longer seeds are more
    numerous but cause fewer unnecessary block fetches. A task parses at most one segment at a time.
    """

    window: int = 20
    seed_words: int = 10
    block_words: int = 32
    segment_words: int = 4096

    def __post_init__(self) -> None:
        if (
            self.seed_words > self.window
            or min(self.seed_words, self.block_words, self.segment_words) < 1
        ):
            raise ValueError(
                "All lengths must be positive, and a seed must fit into a window."
            )


class RepeatedPassages:
    """Finds and removes duplicate passages in `documents` (doc_id, text).

    A window is a duplicate if the same words also occur in a document with a smaller id, or start earlier in the
    same text. Words are compared without normalization, and duplicates are detected in the original input, not in
    the text that remains after removal. Null or short texts have no windows, and rows with a null id are excluded
    from matching. Duplicate rows count as one document, and each row receives its result. Different texts that
    share an id are separate documents with a deterministic order. Very long texts are parsed in segments across
    multiple tasks. Empty input produces empty output.
    """

    def __init__(
        self, documents: DataFrame, settings: SubstringSettings = SubstringSettings()
    ):
        self._documents = documents
        self._settings = settings
        texts = documents.select(
            col("doc_id").cast("long"),
            _edition_hash(),
            make_valid_utf8("text").alias("text"),
        )
        self._texts = texts.dropna()

    def spans(self) -> DataFrame:
        """Return each duplicate span and an earlier occurrence of it as (doc_id, start, end, source_id, source_start).

        Positions are zero-based word offsets, `end` is exclusive, and spans may overlap.
        """
        return self._spans.drop("edition")

    def remove(self) -> DataFrame:
        """Return every row with duplicate spans removed from `text`, adding or overwriting the `n_removed` column.

        Each word is removed with its trailing whitespace. Everything else is preserved, including other columns
        and null texts.
        """
        temp_name = temp_column_name()
        temp_col = col(temp_name)
        span_bounds = self._spans.groupBy(*_DOCUMENT_KEY).agg(
            expr("flatten(collect_list(array(start, end))) AS bounds")
        )
        join_condition = (col("doc_id") == temp_col["doc_id"]) & (
            _edition_hash() == temp_col["edition"]
        )
        joined = self._documents.join(
            span_bounds.select(struct("*").alias(temp_name)), join_condition, "left"
        )
        deduplicated = joined.withColumn(
            temp_name,
            _remove_word_ranges(
                when(temp_col.isNotNull(), col("text")), temp_col["bounds"]
            ),
        )
        return deduplicated.withColumns(
            {
                "text": coalesce(temp_col["text"], "text"),
                "n_removed": temp_col["n_removed"],
            }
        ).drop(temp_name)

    @cached_property
    def _spans(self) -> DataFrame:
        def find_spans() -> DataFrame:
            parsed = materialize(
                self._parse(
                    materialize(self._block_requests(self._first_occurrences()))
                )
            )
            return parsed.select(*_DOCUMENT_KEY, inline("factors")).unionByName(
                self._repeats_at_boundaries(parsed)
            )

        with eager_shuffle_cleanup(self._texts.sparkSession):
            return materialize_and_clean_up(self._texts.sparkSession, find_spans)

    def _first_occurrences(self) -> DataFrame:
        """Return (place, source) links from each later occurrence of a seed to its first occurrence.

        Only a seed's leader within each slice of texts is grouped with the occurrences from other slices. The rest
        look up the source through their leader. This avoids skew even if a passage appears in a third of all documents.
        """
        window = self._settings.window
        seed_words = self._settings.seed_words

        def extract_seeds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in iter_slices(
                    batch, pc.binary_length(batch["text"]), _SLICE_BYTES
                ):
                    yield seeds.find_seeds(texts, window, seed_words)

        over_clause = "OVER (PARTITION BY seed, leader ORDER BY doc_id, edition, at ROWS UNBOUNDED PRECEDING)"
        first_occurrence_sql = ", ".join(
            f"first({column}) {over_clause} AS {column}"
            for column in (*_DOCUMENT_KEY, "at")
        )
        occurrences = spread(
            self._texts.mapInArrow(extract_seeds, seeds.SEED_SCHEMA), "seed", "leader"
        ).selectExpr(
            "struct(doc_id, edition, at) AS place",
            f"coalesce(leader, struct({first_occurrence_sql})) AS source",
            "leader IS NULL AS leads",
        )
        links = materialize(occurrences.where("source < place"))
        leader_links = links.where("leads").drop("leads")
        follower_links = links.where("NOT leads").join(
            leader_links.distinct().toDF("source", "origin"), "source", "left"
        )
        return leader_links.union(
            follower_links.selectExpr("place", "coalesce(origin, source)")
        )

    def _block_requests(self, links: DataFrame) -> DataFrame:
        """Return the blocks each `segment` needs: its `own` and its sources' blocks that a seed's windows can overlap."""
        settings = self._settings
        segment_sql = f"struct(place.doc_id, place.edition, place.at DIV {settings.segment_words} AS number) AS segment"
        endpoints = spread(links.selectExpr("*", segment_sql), "segment").selectExpr(
            "segment", "stack(2, true, place, false, source) AS (own, seed)"
        )
        first_word_sql = (
            f"greatest(seed.at - {settings.window - settings.seed_words}, 0)"
        )
        last_word_sql = f"(seed.at + {settings.window - 1})"
        block_range_sql = f"sequence({first_word_sql} DIV {settings.block_words}, {last_word_sql} DIV {settings.block_words})"
        blocks = endpoints.selectExpr(
            "segment", "own", "seed.*", f"explode({block_range_sql}) AS block"
        )
        block_start = expr(f"int(block * {settings.block_words}) AS start")
        return blocks.groupBy("segment", "own", *_DOCUMENT_KEY, block_start).agg(
            F.min("at").alias("first_seed"), F.max("at").alias("last_seed")
        )

    def _blocks(self, requests: DataFrame) -> DataFrame:
        """Return one (doc_id, edition, start, text) row per requested block, deduplicated across segments."""

        def extract_blocks(all_words: Column) -> Column:
            def build_block(start: Column) -> Column:
                text = array_join(
                    F.slice(all_words, start + 1, self._settings.block_words), " "
                )
                return struct(start.alias("start"), text.cast("binary").alias("text"))

            return transform("starts", build_block)

        requested_starts = requests.groupBy(*_DOCUMENT_KEY).agg(
            collect_set("start").alias("starts")
        )
        texts = self._texts.dropDuplicates(_DOCUMENT_KEY).join(
            requested_starts, _DOCUMENT_KEY
        )
        return texts.select(
            *_DOCUMENT_KEY, inline(bind_once(words(col("text")), extract_blocks))
        )

    def _parse(self, requests: DataFrame) -> DataFrame:
        """Parse each segment against its reference blocks and return (doc_id, edition, factors, open_windows)."""
        window = self._settings.window
        seed_words = self._settings.seed_words

        @arrow_udf(from_arrow_type(_PARSE_RESULT_TYPE))
        def parse_segments(
            own_blocks: pa.Array, reference_blocks: pa.Array
        ) -> pa.Array:
            segments = zip(
                _iter_block_lists(own_blocks), _iter_block_lists(reference_blocks)
            )
            return pa.array(
                (relative_lz.parse(*blocks, window, seed_words) for blocks in segments),
                _PARSE_RESULT_TYPE,
            )

        block_struct = struct(*relative_lz.Block._fields)
        fetched_blocks = requests.join(
            self._blocks(requests).hint("merge"), [*_DOCUMENT_KEY, "start"]
        )
        segments = (
            spread(fetched_blocks, "segment")
            .groupBy("segment")
            .agg(
                sort_array(collect_list(when(col("own"), block_struct))).alias("own"),
                sort_array(collect_list(when(~col("own"), block_struct))).alias(
                    "references"
                ),
            )
        )
        parsed = segments.select(
            "segment.*", parse_segments("own", "references").alias("parse")
        )
        return parsed.select(*_DOCUMENT_KEY, "parse.*")

    def _repeats_at_boundaries(self, parsed: DataFrame) -> DataFrame:
        """Return a span for each unmatched window that has the same digest as an earlier unmatched window."""
        windows = parsed.select(*_DOCUMENT_KEY, inline("open_windows")).withColumn(
            "place", struct(*_DOCUMENT_KEY, "start")
        )
        first_occurrences = windows.groupBy("digest").agg(
            F.min("place").alias("source"), count("*").alias("copies")
        )
        return (
            join_aggregate(windows, first_occurrences.where("copies > 1"), "digest")
            .where("source < place")
            .selectExpr(
                "place.*",
                f"start + {self._settings.window} AS end",
                "source.doc_id AS source_id",
                "source.start AS source_start",
            )
        )


def _edition_hash() -> Column:
    return xxhash64("text").alias("edition")


def _iter_block_lists(block_lists: pa.ListArray) -> Iterator[list[relative_lz.Block]]:
    for list_slice in iter_slices(
        block_lists, pc.list_value_length(block_lists), _BLOCKS_PER_SLICE
    ):
        columns = (
            column.to_numpy(zero_copy_only=False).tolist()
            for column in list_slice.flatten().flatten()
        )
        blocks = map(relative_lz.Block, *columns)
        for size in pc.list_value_length(list_slice).to_pylist():
            yield [next(blocks) for _ in range(size)]


def _remove_word_ranges(text: Column, bounds: Column) -> Column:
    """Remove word ranges from `text` and return a (text, n_removed) struct.

    `bounds` is a flat array of alternating start and end word offsets.
    """

    def remove_ranges(
        utf8: bytes | None, ranges: pa.Array | None
    ) -> tuple[bytes | None, int]:
        if utf8 is None:
            return None, 0
        removed_ranges = np.array(
            list(relative_lz.merge_ranges(ranges.to_numpy().reshape(-1, 2).tolist()))
        )
        word_starts = np.append(
            seeds.word_bounds(np.frombuffer(utf8, np.uint8))[0], len(utf8)
        )
        kept_byte_ranges = np.concatenate(
            ([0], word_starts[removed_ranges.ravel()], [len(utf8)])
        ).reshape(-1, 2)
        return (
            b"".join(utf8[start:end] for start, end in kept_byte_ranges),
            np.diff(removed_ranges).sum(),
        )

    @arrow_udf("text string, n_removed bigint")
    def remove_ranges_udf(texts: pa.Array, bounds_lists: pa.Array) -> pa.Array:
        results = (
            remove_ranges(utf8.as_py(), ranges.values)
            for utf8, ranges in zip(texts, bounds_lists)
        )
        return pa.array(
            results, pa.struct({"text": pa.string(), "n_removed": pa.int64()})
        )

    return remove_ranges_udf(make_valid_utf8(text).cast("binary"), bounds)
