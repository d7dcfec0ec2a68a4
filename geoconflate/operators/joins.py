"""Skew-resistant join, ranking and repartitioning helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, pmod, xxhash64

from geoconflate.session import get_parallelism
from geoconflate.storage import files
from geoconflate.storage.scratch import materialize

ROWS_PER_SALT_BUCKET = 1000
INPUT_BYTES_PER_TASK = 1024**3

_SAMPLES_PER_HOT_BLOCK = 50
_SINGLE_TASK_BYTES = 1024 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by `columns`, or round-robin, before work that is expensive relative to its input size.

    Uses at least one partition per core and scales with input size, regardless of the shuffle partition setting.
    """
    return df.repartition(
        max(
            get_parallelism(df.sparkSession),
            files.get_input_bytes(df) // INPUT_BYTES_PER_TASK,
        ),
        *columns,
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table whose files are too small to split across all cores. Larger tables are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        _SINGLE_TASK_BYTES < files.get_input_bytes(df) <= _MIN_SPLIT_BYTES * cores
    )
    return (
        df.repartition(cores)
        if is_small and files.count_input_files(df) < cores
        else df
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a file-backed table is within the auto-broadcast join threshold."""
    return (
        0
        < files.get_input_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping only the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def salted_block_join(
    left: DataFrame, right: DataFrame, rows_per_bucket: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Join two candidate tables on their `block` column, salting blocks that are skewed on the right.

    A skewed block is split into salt buckets, and its left rows are replicated to every bucket. No pair is lost,
    and a row matches at most about `rows_per_bucket` rows in one task. A task's work is then proportional to its
    input size, which is what adaptive query execution balances. Both sides are usually exploded far beyond
    the planner's estimate, so neither is ever broadcast. Pass the smaller one as `right`.
    """
    sample, samples_per_bucket = _sample_for_skew_detection(right, rows_per_bucket)
    skewed_blocks = (
        sample.groupBy("block")
        .agg(expr(f"ceil(count(*) / {samples_per_bucket}) AS slices"))
        .filter("slices > 1")
    )
    if skewed_blocks.isEmpty():
        return left.join(right.hint("merge"), "block").drop("block")
    skewed_blocks = materialize(skewed_blocks)
    salt = pmod(xxhash64(*right.columns), expr("coalesce(slices, 1)"))
    right = (
        right.join(skewed_blocks, "block", "left")
        .withColumn("slice", salt)
        .drop("slices")
    )
    all_salts = expr("explode(sequence(0L, coalesce(slices, 1) - 1))")
    left = (
        left.join(skewed_blocks, "block", "left")
        .withColumn("slice", all_salts)
        .drop("slices")
    )
    return left.join(right.hint("merge"), ["block", "slice"]).drop("block", "slice")


def tile_skewed_blocks(
    left: DataFrame, right: DataFrame, rows_per_side: int
) -> DataFrame:
    """Union two tables with the same schema, adding `is_right` and replacing `block` with `tile`.

    Each left/right pair of rows in a block shares exactly one tile. Most blocks map to a single tile. Skewed blocks
    are salted on both sides, so that a tile holds at most about `rows_per_side` rows from each.
    """
    combined = left.selectExpr("*", "false AS is_right").unionByName(
        right.selectExpr("*", "true AS is_right")
    )
    sample, samples_per_side = _sample_for_skew_detection(combined, rows_per_side)
    bucket_counts = sample.groupBy("block").agg(
        expr(f"count_if(NOT is_right) DIV {samples_per_side} + 1 AS lefts"),
        expr(f"count_if(is_right) DIV {samples_per_side} + 1 AS rights"),
    )
    skewed_blocks = bucket_counts.filter("lefts * rights > 1")
    if skewed_blocks.isEmpty():
        return combined.withColumnRenamed("block", "tile")
    with_bucket_counts = combined.join(
        materialize(skewed_blocks), "block", "left"
    ).fillna(1, ["lefts", "rights"])
    salt = pmod(xxhash64(*left.columns), expr("if(is_right, rights, lefts)")).alias(
        "own"
    )
    salted = with_bucket_counts.select(
        "*",
        salt,
        expr("explode(sequence(0L, if(is_right, lefts, rights) - 1)) AS other"),
    )
    tile_expr = (
        "xxhash64(block, if(is_right, other, own), if(is_right, own, other)) AS tile"
    )
    return salted.selectExpr(*combined.drop("block").columns, tile_expr)


def _sample_for_skew_detection(
    rows: DataFrame, skew_threshold: int
) -> tuple[DataFrame, int]:
    """Return a sample large enough to detect blocks of `skew_threshold` rows, and the threshold scaled to it.

    Sampling error affects only load balancing, not correctness.
    """
    sample_threshold = min(skew_threshold, _SAMPLES_PER_HOT_BLOCK)
    return rows.sample(sample_threshold / skew_threshold, seed=0), sample_threshold


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be skewed on both sides, using `salted_block_join`."""
    return salted_block_join(
        left.withColumn("block", col(key)), right.withColumnRenamed(key, "block")
    )


def top_k_per_group(
    df: DataFrame, group_by: str, order_by: str, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1. `group_by` and `order_by` are SQL column lists.

    Spark keeps only `k` rows per group and input partition before the shuffle, so large groups do not cause skew.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {group_by} ORDER BY {order_by}) AS {rank}",
    )
    return ranked.filter(f"{rank} <= {k}")


def add_bucketed_row_number(
    df: DataFrame, group_by: str, bucket: str, order_by: str, name: str
) -> DataFrame:
    """Number the rows of each group from 1 without sorting a whole group in a single task.

    `bucket` must be an expression with bounded cardinality that is non-decreasing in `order_by` order.
    Rows are numbered within their bucket, then offset by the total size of the preceding buckets.
    """
    bucketed = materialize(df.selectExpr("*", f"{bucket} AS _bucket"))
    bucket_sizes = bucketed.groupBy(group_by, "_bucket").count()
    offsets = bucket_sizes.selectExpr(
        group_by,
        "_bucket",
        f"sum(count) OVER (PARTITION BY {group_by} ORDER BY _bucket) - count AS _shift",
    )
    row_number = expr(
        f"_shift + row_number() OVER (PARTITION BY {group_by}, _bucket ORDER BY {order_by})"
    )
    return (
        bucketed.join(offsets, [group_by, "_bucket"])
        .withColumn(name, row_number)
        .drop("_bucket", "_shift")
    )
