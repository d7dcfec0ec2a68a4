"""A merge-on-read Parquet table that supports batch upserts and deletes by key.

The table is partitioned into buckets. Each batch adds a delta layer to the buckets it touches, and reads merge
each bucket's layers, with newer ones taking precedence. A batch is committed once its manifest, which lists the layers
of all buckets, exists in `changes/`. Readers therefore never see a partial batch, and batch writes are idempotent.
"""

import json
from collections import deque
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from geoconflate.operators.joins import null_safe_join
from geoconflate.operators.key_filter import anti_join, semi_join
from geoconflate.storage import files

SINGLE_BUCKET_EXPR = "0"


class _Layer(NamedTuple):
    bucket: int
    folder: str
    size: int


class KeyedTable:
    """A keyed table partitioned by `bucket`, an integer SQL expression over `keys` that must never change.

    Compaction is size-tiered: once a bucket has `fan_in` layers of similar size, they are merged. A row is rewritten
    only when its layer at least doubles, so bytes written scale with the keys updated, not with the table's history.

    `keep_batches` sets how many previous snapshots are retained for time travel. Older files are deleted only if
    this instance wrote them. Use `unused_layers` to list files left over from earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket: str = SINGLE_BUCKET_EXPR,
        fan_in: int = 8,
        keep_batches: int | None = None,
    ):
        self.keys = list(keys)
        self._bucket = bucket
        self._fan_in = fan_in
        self._keep_batches = keep_batches
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, _deleted boolean, _batch bigint"
        self._own_files = files.ManagedFiles(spark)
        self._superseded: deque[list[str]] = deque()

    def next_batch(self) -> int:
        """Return the id following the last committed batch, or 0 if the table has never been written."""
        return max(self._batches(), default=-1) + 1

    def upsert(
        self, df: DataFrame, deleted: DataFrame | None = None, batch: int | None = None
    ) -> None:
        """Replace all rows for each key in `df`, and delete the keys in `deleted` that are not in `df`."""
        batch = self.next_batch() if batch is None else batch
        if files.exists(self._spark, self._entry_path(batch)):
            return
        previous_batch = self._last_batch(before=batch)
        old_layers = self._layers(previous_batch)
        changes_df = df.selectExpr("*", "false AS _deleted")
        if deleted is not None:
            tombstones_df = deleted.selectExpr(*self.keys, "true AS _deleted")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        new_layers = self._write(
            changes_df.selectExpr("*", f"{batch}L AS _batch"), batch
        )
        layers = self._compacted(old_layers + new_layers, batch)
        manifest = {
            "bucket": self._bucket,
            "previous": previous_batch,
            "layers": layers,
            "written": new_layers,
        }
        self._own_files.write_text(self._entry_path(batch), json.dumps(manifest))
        if self._keep_batches is not None:
            self._expire(
                [
                    self._entry_path(previous_batch),
                    *self._paths({*old_layers, *new_layers} - set(layers)),
                ]
            )

    def read(
        self,
        before: int | None = None,
        buckets: Collection[int] | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch `before`.

        Only the given `buckets` are scanned. `where` is a predicate on the key columns, used for file skipping.
        """
        bucket_layers = _group_layers_by_bucket(self._layers(self._last_batch(before)))
        bucket_layers = [
            layers
            for bucket, layers in bucket_layers.items()
            if buckets is None or bucket in buckets
        ]
        base_df = _drop_tombstones(
            self._scan(layers[0] for layers in bucket_layers).filter(where)
        )
        max_layers = max(map(len, bucket_layers), default=1)
        if max_layers == 1:
            return base_df
        changes_df = self._scan(
            layer for layers in bucket_layers for layer in layers[1:]
        ).filter(where)
        unchanged_df = anti_join(
            base_df, changes_df.select(*self.keys).distinct(), null_safe=True
        )
        return unchanged_df.unionByName(
            _drop_tombstones(
                changes_df if max_layers == 2 else self._newest(changes_df)
            )
        )

    def lookup(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Semi-join the result of `read` with `lookup_df` on all of the latter's columns, which need not be keys.

        The semi-join is applied before the delta layers are merged, so the base layers are scanned only once.
        """
        bucket_layers = _group_layers_by_bucket(
            self._layers(self._last_batch(before))
        ).values()
        base_df = semi_join(
            _drop_tombstones(self._scan(layers[0] for layers in bucket_layers)),
            lookup_df,
        )
        max_layers = max(map(len, bucket_layers), default=1)
        if max_layers == 1:
            return base_df
        changes_df = self._scan(
            layer for layers in bucket_layers for layer in layers[1:]
        )
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*self.keys).distinct(), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            semi_join(
                _drop_tombstones(
                    changes_df if max_layers == 2 else self._newest(changes_df)
                ),
                lookup_df,
            )
        )

    def keys_in(self, batches: Sequence[int]) -> DataFrame:
        """Return the keys upserted or deleted by the given batches, including duplicates."""
        return self._changes_in(batches).select(*self.keys)

    def rows_in(self, batches: Sequence[int]) -> DataFrame:
        """Return the rows upserted by the given batches."""
        return _drop_tombstones(self._changes_in(batches))

    def rows_left_by(self, batches: Sequence[int]) -> DataFrame:
        """Return the rows upserted by `batches`, excluding any replaced or deleted by a later one of those batches."""
        changes_df = self._changes_in(batches)
        return _drop_tombstones(
            self._newest(changes_df) if len(batches) > 1 else changes_df
        )

    def unused_layers(self) -> list[str]:
        """List layer directories not referenced by the current snapshot. Delete them only while no job is running."""
        batch_dirs = [
            f"{self._path}/layers/{name}"
            for name in files.names(self._spark, f"{self._path}/layers")
        ]
        paths = {
            f"{parent}/{name}"
            for parent in batch_dirs
            for name in files.get_subfolder_sizes(self._spark, parent)
        }
        return sorted(
            paths.difference(self._paths(self._layers(self._last_batch(None))))
        )

    def _batches(self) -> list[int]:
        manifests = (
            name
            for name in files.names(self._spark, f"{self._path}/changes")
            if name.endswith(".json")
        )
        return [int(name.removesuffix(".json")) for name in manifests]

    def _last_batch(self, before: int | None) -> int | None:
        """Find the last committed batch. Streaming ids are consecutive, so try `before - 1` first to skip a listing."""
        if before and files.exists(self._spark, self._entry_path(before - 1)):
            return before - 1
        batches = self._batches()
        last_batch = max(
            (batch for batch in batches if before is None or batch < before),
            default=None,
        )
        next_batch = min(
            (batch for batch in batches if last_batch is None or batch > last_batch),
            default=None,
        )
        if next_batch is not None and self._entry(next_batch)["previous"] != last_batch:
            raise ValueError(f"The state before batch {before} is no longer kept.")
        return last_batch

    def _entry_path(self, batch: int | None) -> str:
        return f"{self._path}/changes/{batch}.json"

    def _entry(self, batch: int) -> dict:
        manifest = json.loads(files.read_text(self._spark, self._entry_path(batch)))
        if manifest["bucket"] != self._bucket:
            raise ValueError(
                f"The table at {self._path} was written with other buckets: {manifest['bucket']}"
            )
        return manifest

    def _layers(self, batch: int | None, manifest_key: str = "layers") -> list[_Layer]:
        """Return the active layers as of `batch`, oldest first per bucket, or with "written" only those it wrote."""
        return (
            []
            if batch is None
            else [_Layer(*layer) for layer in self._entry(batch)[manifest_key]]
        )

    def _changes_in(self, batches: Sequence[int]) -> DataFrame:
        return self._scan(
            layer for batch in batches for layer in self._layers(batch, "written")
        )

    def _paths(self, layers: Iterable[_Layer]) -> list[str]:
        return [f"{self._path}/{layer.folder}" for layer in layers]

    def _scan(self, layers: Iterable[_Layer]) -> DataFrame:
        if paths := self._paths(layers):
            return self._spark.read.schema(self._schema).parquet(*paths)
        return self._spark.createDataFrame([], self._schema).limit(0)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        """Keep only the changes from the latest batch for each key."""
        latest_batch_df = changes_df.groupBy(*self.keys).agg(
            F.max("_batch").alias("_batch")
        )
        return null_safe_join(
            changes_df, latest_batch_df, [*self.keys, "_batch"], "left_semi"
        )

    def _write(self, changes_df: DataFrame, batch: int) -> list[_Layer]:
        """Write one layer per bucket to a new directory. Bucketed tables are sorted by key for data skipping."""
        output_dir = self._own_files.new_folder(f"{self._path}/layers/{batch}-")
        bucketed_df = changes_df.selectExpr("*", f"{self._bucket} AS _bucket")
        if self._bucket != SINGLE_BUCKET_EXPR:
            bucketed_df = bucketed_df.hint("rebalance", "_bucket").sortWithinPartitions(
                "_bucket", *self.keys
            )
        bucketed_df.write.partitionBy("_bucket").parquet(output_dir)
        sizes = files.get_subfolder_sizes(self._spark, output_dir)
        rel_path = output_dir.removeprefix(f"{self._path}/")
        if not sizes:
            self._own_files.discard(output_dir)
        return [
            _Layer(int(name.removeprefix("_bucket=")), f"{rel_path}/{name}", size)
            for name, size in sizes.items()
        ]

    def _compacted(self, layers: list[_Layer], batch: int) -> list[_Layer]:
        """Compact eligible layers and return the new layer list. Tombstones are purged once no older layer remains."""
        bucket_layers = _group_layers_by_bucket(layers)
        to_compact = {
            layer
            for group in bucket_layers.values()
            for layer in _select_layers_to_compact(group, self._fan_in)
        }
        if not to_compact:
            return layers
        fully_compacted_buckets = [
            bucket for bucket, group in bucket_layers.items() if group[0] in to_compact
        ]
        should_retain = ~(
            col("_deleted") & expr(self._bucket).isin(fully_compacted_buckets)
        )
        compacted_layers = self._write(
            self._newest(self._scan(to_compact)).filter(should_retain), batch
        )
        return [layer for layer in layers if layer not in to_compact] + compacted_layers

    def _expire(self, superseded_paths: list[str]) -> None:
        self._superseded.append(superseded_paths)
        while len(self._superseded) > self._keep_batches:
            for path in self._superseded.popleft():
                self._own_files.discard(path)


def _group_layers_by_bucket(layers: Iterable[_Layer]) -> dict[int, list[_Layer]]:
    bucket_layers: dict[int, list[_Layer]] = {}
    for layer in layers:
        bucket_layers.setdefault(layer.bucket, []).append(layer)
    return bucket_layers


def _select_layers_to_compact(layers: list[_Layer], fan_in: int) -> list[_Layer]:
    """Return the longest suffix of at least `fan_in` layers whose oldest is no larger than the rest combined."""
    suffixes = (layers[start:] for start in range(len(layers) - fan_in + 1))
    return next(
        (
            suffix
            for suffix in suffixes
            if suffix[0].size <= sum(layer.size for layer in suffix[1:])
        ),
        [],
    )


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter("NOT _deleted").drop("_deleted", "_batch")
