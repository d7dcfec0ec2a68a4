"""Near-duplicate detection with MinHash LSH. Candidates are filtered by signature and verified on full shingle sets.

Pairs are never enumerated within a group of duplicates. Identical shingle sets are deduplicated first. Each
remaining document is then compared with the most central document in its buckets (a leader), which connects
most groups with one edge per member. Bucket members that are still in different components are compared in
tiles of bounded size, which emit only the edges that merge components. Bucket size is not capped, so no link
between two members of a bucket is lost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from geoconflate.llm import shingles
from geoconflate.llm.components import connected_components, with_component
from geoconflate.llm.frames import (
    join_aggregate,
    skew_aware_lookup,
    split_by_bloom_filter,
    temp_column_name,
)
from geoconflate.llm.shared_shingles import shared_shingle_bounds
from geoconflate.operators.joins import spread, top_k_per_group
from geoconflate.storage.scratch import materialize

_INITIAL_WINDOW_SIZE = 16


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters. The default false negative rate is about 5e-6 at the threshold and lower above it.

    Signature similarity may be up to `signature_margin` standard deviations below the threshold. A bucket with
    more than `crowded_bucket` members is first pruned of members that provably have no match in it.
    A tile compares two slices, each holding about `slice_size` shingles and signature values.
    A broadcast Bloom filter of `id_filter_bits` bits avoids shuffling texts that share no bucket. It never
    changes the result, and works well with at least ten bits per document that shares a bucket.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 48
    rows_per_band: int = 5
    signature_margin: float = 4.75
    crowded_bucket: int = 64
    slice_size: int = 200_000
    id_filter_bits: int = 2**25
    seed: int = 0

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.rows_per_band

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values required before two texts are compared."""
        ratio = self.threshold_percent / 100
        return math.floor(
            self.hashes * ratio
            - self.signature_margin * math.sqrt(self.hashes * ratio * (1 - ratio))
        )


def find_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row of `documents` (doc_id, text).

    Documents are linked if the Jaccard similarity of their word shingles, after ASCII lowercasing, meets the
    threshold. A text shorter than one shingle is treated as a single shingle. `component_id` is the smallest
    id in the connected component, and `kept` flags that document. A row with a null or blank text, or a null id,
    is never linked and is always kept. Duplicate rows get the same result, and different texts with the same id
    may share their links. Other columns are ignored, and empty input gives empty output. Long texts are not
    truncated, so memory use is proportional to text length.
    """
    sketch = shingles.minhash_sketch(
        col("text"), settings.shingle_words, settings.hashes, settings.seed
    )
    sketches = materialize(
        documents.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    is_linkable = expr("doc_id IS NOT NULL AND n_shingles > 0")
    shingle_sets = materialize(
        sketches.filter(is_linkable)
        .groupBy("fingerprint", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("id"), count("*").alias("copies"))
    )
    labelled = with_component(
        shingle_sets,
        "id",
        _ComponentFinder(documents, shingle_sets, settings).components(),
    )
    groups = materialize(
        labelled.filter("copies > 1 OR component != id").select(
            "fingerprint", "copies", "component"
        )
    )
    component = coalesce(when(is_linkable, col("component")), "doc_id")
    return skew_aware_lookup(
        sketches.drop("signature"), groups, "fingerprint", "copies"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Among rows with the same id, the one whose text sorts first is kept. Rows with a null id are all kept.
    Only candidates for removal are shuffled.
    """
    flagged = find_near_duplicates(documents, settings).filter("doc_id IS NOT NULL")
    flags_by_id = flagged.groupBy("doc_id").agg(
        expr("any(kept) AS kept"), expr("count(*) > 1 AS repeated")
    )
    affected_ids = materialize(flags_by_id.filter("repeated OR NOT kept"))
    candidates, unaffected = split_by_bloom_filter(
        documents, affected_ids, "doc_id", settings.id_filter_bits
    )
    rank_col = temp_column_name()
    retained = candidates.join(
        affected_ids.filter("NOT kept").select("doc_id"), "doc_id", "anti"
    )
    return unaffected.unionByName(
        top_k_per_group(retained, "doc_id", "text", 1, rank_col).drop(rank_col)
    )


class _ComponentFinder:
    """Finds the connected components of `shingle_sets` (id, n_shingles, signature), which must be distinct."""

    def __init__(
        self, documents: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
    ):
        self._settings = settings
        self._members = materialize(self._shared_buckets(shingle_sets))
        # A set with more bucket collisions is closer to the content that its group has in common.
        centrality = self._members.groupBy("id").agg(
            F.sum("bucket_size").alias("centrality")
        )
        leaders = (
            self._members.join(centrality, "id")
            .groupBy("bucket")
            .agg(expr("max(struct(centrality, id)) best"))
        )
        self._leaders = materialize(
            leaders.selectExpr("bucket", "best.centrality", "best.id AS leader")
        )
        candidate_signatures = shingle_sets.select("id", "signature").join(
            centrality, "id", "semi"
        )
        texts = documents.selectExpr("doc_id AS id", "text")
        candidate_texts, _ = split_by_bloom_filter(
            texts, self._members, "id", settings.id_filter_bits
        )
        self._involved = materialize(
            candidate_texts.join(candidate_signatures, "id").distinct()
        )

    def _shared_buckets(self, shingle_sets: DataFrame) -> DataFrame:
        """Return (bucket, id, n_shingles, bucket_size) for each signature band shared with another signature."""
        band_bytes = self._settings.rows_per_band * shingles.BYTES_PER_MINHASH
        banded = shingle_sets.selectExpr(
            "*", f"explode(sequence(0, {self._settings.bands - 1})) AS band"
        ).selectExpr(
            f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
            "id",
            "n_shingles",
        )
        shared_buckets = (
            banded.groupBy("bucket")
            .agg(count("*").alias("bucket_size"))
            .filter("bucket_size > 1")
        )
        return join_aggregate(banded, shared_buckets, "bucket")

    def components(self) -> DataFrame:
        """Return (node, component) for every set that is connected to a set with a smaller id.

        In very large groups, each slice is initially compared with only a window of other slices. One edge is
        enough to resolve a member permanently, so few remain by the time the window covers all slices.
        """
        components = connected_components(self._leader_links())
        window = _INITIAL_WINDOW_SIZE
        while True:
            members = materialize(self._unsettled(components))
            layout = materialize(self._layout(members))
            (max_slices,) = layout.agg(
                expr("max(greatest(open_slices, settled_slices))")
            ).first()
            if max_slices:
                components = connected_components(
                    components.union(
                        self._tile_links(self._tiles(members, layout, window))
                    )
                )
            if window >= (max_slices or 0):
                return components
            window *= _INITIAL_WINDOW_SIZE

    def _leader_links(self) -> DataFrame:
        """Link each set to its most central signature-matching bucket leader, if they meet the Jaccard threshold."""
        settings = self._settings
        pairs = (
            self._members.join(self._leaders, "bucket")
            .filter("id != leader")
            .select("id", "centrality", "leader")
        )
        match_count = shingles.count_signature_matches(
            col("signature"), col("leader_signature")
        )
        # A set has at most one pair per band, so a single shuffle by id serves both the distinct and the join.
        with_signatures = self._with_both(
            pairs.repartition("id").distinct(), "signature"
        )
        candidates = with_signatures.filter(match_count >= settings.least_agreement)
        best_pairs = candidates.groupBy("id").agg(
            expr("max(struct(centrality, leader)).leader AS leader")
        )
        text_cols = col("text"), col("leader_text")
        is_similar = shingles.meets_jaccard_threshold(
            *text_cols, settings.shingle_words, settings.threshold_percent
        )
        return (
            self._with_both(best_pairs, "text")
            .filter(is_similar)
            .select("id", "leader")
        )

    def _with_both(self, pairs: DataFrame, column: str) -> DataFrame:
        lookup = self._involved.select("id", column)
        return pairs.join(lookup, "id").join(
            lookup.toDF("leader", f"leader_{column}"), "leader"
        )

    def _unsettled(self, components: DataFrame) -> DataFrame:
        """Return (leader, id, n_shingles, component) for buckets that may still contain an edge between components.

        Buckets with the same leader overlap heavily, so they are merged into one group.
        """
        labelled = with_component(self._members, "id", components)
        buckets = labelled.groupBy("bucket").agg(
            expr("min(component) != max(component) AS mixed"),
            expr("min(n_shingles) AS smallest_set"),
        )
        members = materialize(
            join_aggregate(
                labelled,
                buckets.filter("mixed").join(self._leaders, "bucket"),
                "bucket",
            )
        )
        is_oversized = col("bucket_size") > self._settings.crowded_bucket
        remaining = members.filter(~is_oversized).unionByName(
            self._within_reach(members.filter(is_oversized))
        )
        return remaining.select("leader", "id", "n_shingles", "component").distinct()

    def _within_reach(self, members: DataFrame) -> DataFrame:
        """Prune members that share too few shingles with all other components combined to match any of them.

        A set of size n that shares s shingles can meet the threshold t only if s >= t * n, and only with
        sets no larger than s * (1 + t) / t - n. This eliminates buckets caused by shared boilerplate.
        """
        percent = self._settings.threshold_percent
        shingle_sets = materialize(
            members.select("id", "component", "n_shingles").distinct()
        )
        (n_shingles,) = shingle_sets.agg(F.sum("n_shingles")).first()
        if not n_shingles:
            return members
        bounds = shared_shingle_bounds(
            self._involved.join(shingle_sets, "id"),
            self._settings.shingle_words,
            n_shingles,
        )
        can_match = f"100 * shared >= {percent} * greatest(n_shingles, n_shingles + smallest_set - shared)"
        return members.join(bounds.hint("merge"), "id").filter(can_match).drop("shared")

    def _layout(self, members: DataFrame) -> DataFrame:
        """Compute each group's slice counts. Its largest component gets its own `settled` slices if it exceeds one."""
        size = self._settings.slice_size
        loads = members.groupBy("leader", "component").agg(
            expr(f"sum(n_shingles + {self._settings.hashes}) AS load")
        )
        groups = loads.groupBy("leader").agg(
            expr("count(*) > 1 AS mixed"),
            expr("sum(load) AS load"),
            expr(f"max(if(load > {size}, struct(load, component), NULL)) AS largest"),
        )
        return groups.filter("mixed").selectExpr(
            "leader",
            "largest.component AS settled",
            f"ceil((load - coalesce(largest.load, 0)) / {size}) AS open_slices",
            f"ceil(largest.load / {size}) AS settled_slices",
        )

    def _tiles(self, members: DataFrame, layout: DataFrame, window: int) -> DataFrame:
        """Replicate each member and its text to every `tile` containing its slice. Settled slices have negative ids."""
        slice_id = "if(component = settled, -1 - pmod(xxhash64(id), settled_slices), pmod(xxhash64(id), open_slices))"
        sliced = members.join(layout, "leader").selectExpr(
            "leader", f"{slice_id} AS slice", "id", "component"
        )
        paired_slices = f"""concat(
            sequence(first, least(first + {window}, open_slices) - 1),
            if(settled IS NULL, array(), transform(
                sequence(1, least({window}, settled_slices)), step -> -1 - (first + step) % settled_slices)))"""
        open_slices = spread(
            layout.selectExpr("*", "explode(sequence(0, open_slices - 1)) AS first"),
            "leader",
            "first",
        )
        tile_slices = open_slices.selectExpr(
            "leader", "first", f"explode({paired_slices}) AS second"
        ).selectExpr(
            "leader",
            "explode(array_distinct(array(first, second))) AS slice",
            "struct(leader, first, second) AS tile",
        )
        return (
            sliced.join(tile_slices.hint("merge"), ["leader", "slice"])
            .join(self._involved, "id")
            .drop("leader")
        )

    def _tile_links(self, tiles: DataFrame) -> DataFrame:
        settings = self._settings
        match_params = (
            settings.least_agreement,
            settings.shingle_words,
            settings.threshold_percent,
        )

        def find_tile_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, tile_rows in groupby(
                (row for batch in batches for row in batch.to_pylist()),
                itemgetter("tile"),
            ):
                if links := list(
                    shingles.find_component_links(list(tile_rows), *match_params)
                ):
                    yield pa.record_batch(
                        [pa.array(ids, pa.int64()) for ids in zip(*links)],
                        ["node", "component"],
                    )

        ordered = (
            spread(tiles, "tile")
            .sortWithinPartitions("tile", "slice")
            .withColumn("text", expr("binary(text)"))
        )
        return ordered.mapInArrow(find_tile_links, "node bigint, component bigint")
