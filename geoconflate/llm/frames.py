"""Shared DataFrame utilities for the corpus operators, built only on native Spark SQL functions."""

import operator
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    floor,
    get,
    getbit,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from geoconflate.operators.joins import null_safe_join
from geoconflate.session import get_parallelism

HOT_KEYS = 10_000

_BITMAP_BITS = 2**15


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`, so array lambdas can use it without recomputing it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute running sums or maxima of a non-negative array. Stride doubling keeps the cost at O(n log n)."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(lit(2), power).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(values) + 1))), values, scan_step
        )

    return bind_once(numbers, scan)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def struct_excluding(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns except `excluded` into a struct, escaping special characters in their names."""
    return struct(
        *(f"`{name.replace('`', '``')}`" for name in df.drop(*excluded).columns)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting existing columns with the same names."""
    name = temp_column_name()
    return _expand_struct(df.withColumn(name, struct_col), name)


def _expand_struct(df: DataFrame, name: str, without: str | None = None) -> DataFrame:
    fields = [field for field in df.schema[name].dataType.names if field != without]
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def skew_aware_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, frequency_col: str
) -> DataFrame:
    """Null-safe left join of `rows` to a lookup table that is unique on `key`. Lookup columns win on name conflicts.

    The top `HOT_KEYS` keys by `frequency_col` are broadcast, so their rows are never shuffled and no other key
    can account for more than 1 / `HOT_KEYS` of the rows. Both inputs are read twice, so materialize them first.
    """
    name = temp_column_name()
    entry = col(name)
    packed_df = lookup_df.select(struct("*").alias(name))
    hot_keys_df = broadcast(
        packed_df.orderBy(entry[frequency_col].desc(), entry[key]).limit(HOT_KEYS)
    )
    join_condition = col(key).eqNullSafe(entry[key])
    cold_rows_df = rows.join(hot_keys_df, join_condition, "anti").join(
        packed_df, join_condition, "left"
    )
    return _expand_struct(
        rows.join(hot_keys_df, join_condition).union(cold_rows_df), name, without=key
    )


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate on `key` so that adaptive query execution (AQE) can split skewed keys across tasks.

    AQE only does this when both sides are shuffled, and a plain equi-join would reuse the aggregate's partitioning.
    """
    return null_safe_join(rows, agg_df.hint("merge"), [key], how)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, filter_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key` may be in `keys` and those whose key definitely is not, without a shuffle.

    The keys are hashed into a Bloom filter of `filter_bits` bits, which bounds the broadcast size regardless of
    key count. A fuller filter only adds false positives to the first DataFrame. `key` must have the same type
    on both sides, and null keys never match.
    """
    bitmap_id_col = temp_column_name()
    bitmap_col = temp_column_name()
    bit_index = pmod(xxhash64(key), lit(filter_bits))
    bitmap_id = floor(bit_index / _BITMAP_BITS)
    bit_offset = bit_index % _BITMAP_BITS
    bitmaps = keys.groupBy(bitmap_id.alias(bitmap_id_col)).agg(
        bitmap_construct_agg(bit_offset).alias(bitmap_col)
    )
    byte = conv(
        F.hex(substr(bitmap_col, (bit_offset / 8).cast("int") + 1, lit(1))), 16, 10
    ).cast("int")
    bit = when(col(key).isNotNull(), getbit(byte, (bit_offset % 8).cast("int")))
    is_set = (bitmap_id == col(bitmap_id_col)) & (bit == 1)
    return rows.join(broadcast(bitmaps), is_set, "semi"), rows.join(
        broadcast(bitmaps), is_set, "anti"
    )


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a per-group cumulative sum for each of `values`, without sorting a whole group in a single task.

    `bucket` must be non-decreasing in `order_by` order. Sums are computed within each bucket, then offset by
    the totals of the group's preceding buckets. `df` is read twice.
    """
    rows = df.withColumns(
        {"_cell": struct(*group_cols, bucket.alias("_bucket")), **values}
    )
    totals = rows.groupBy("_cell").agg(*(F.sum(name).alias(name) for name in values))
    by_group = Window.partitionBy(
        *(f"_cell.{column}" for column in group_cols)
    ).orderBy("_cell._bucket")
    offsets = totals.select(
        "_cell",
        *(
            (F.sum(name).over(by_group) - col(name)).alias(f"_{name}")
            for name in values
        ),
    )
    by_bucket = (
        Window.partitionBy("_cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {name: col(f"_{name}") + F.sum(name).over(by_bucket) for name in values}
    return (
        rows.join(offsets.hint("merge"), "_cell")
        .withColumns(sums)
        .drop(*offsets.columns)
    )


def bucket_count(spark: SparkSession) -> int:
    """Return a power-of-two bucket count that spreads even the largest group over a few buckets per task."""
    return 2 ** (get_parallelism(spark).bit_length() + 1)


def hash_bucket(spark: SparkSession, hashed: Column) -> Column:
    """Bucket a 64-bit hash by its leading bits, which gives uniform buckets that preserve hash order."""
    return shiftright(hashed, 65 - bucket_count(spark).bit_length())


def bounded_sample(
    df: DataFrame, limit: int, hashed: Column, rows: int | None = None
) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `limit` rows. `rows` is the row count of `df`, if known.

    Rows are filtered within their partitions before sorting, so only about twice the limit is shuffled.
    """
    stride = max(1, (df.count() if rows is None else rows) // (2 * limit))
    return df.filter(pmod(hashed, lit(stride)) == 0).orderBy(hashed).limit(limit)
