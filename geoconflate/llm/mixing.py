"""Source mixing to target weights by Sainte-Laguë apportionment of fixed-size blocks, in pure Spark SQL.

Each source's documents are concatenated in a seeded order and repeated until they reach the source's target, and
the resulting token stream is split into blocks. Each block position in the mix (a seat) is allocated in turn to the
source with the highest quotient target / (2 * seats allocated + 1). Consecutive seats form a shard, so every shard
has integer quotas close to the weights. A seeded shuffle then assigns each source's blocks to its quotas.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    log1p,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from geoconflate.llm.corpus import words
from geoconflate.llm.frames import (
    bucket_count,
    hash_bucket,
    skew_aware_lookup,
    with_running_sums,
    temp_column_name,
)
from geoconflate.operators.joins import null_safe_join, spread
from geoconflate.storage.scratch import materialize

_CLAIMS_PER_ROW = 65_536
_STREAM_LENGTH_EXPR = "bigint(round(target))"


@dataclass(frozen=True)
class MixSettings:
    """Mixing parameters. The mix has `share` times the corpus's token count, using no token over `max_repeats` times."""

    share: float = 1.5
    max_repeats: int = 2
    block_size: int = 128
    blocks_per_shard: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_repeats, self.block_size, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "share must not be negative, and repeats, block size and shard size must be positive."
            )


def compute_word_counts(documents: DataFrame) -> DataFrame:
    """Return a materialized (doc_id, source, size) table of word counts. A null text has no words."""
    return materialize(
        documents.select(
            "doc_id", "source", size(words(col("text"))).cast("long").alias("size")
        )
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `weight_cycle` round-robin to sources in code point order, nulls last."""
    order = col("source").asc_nulls_last()
    sources = (
        sizes.select("source")
        .distinct()
        .repartitionByRange(order)
        .withColumn("part", spark_partition_id())
    )
    ranked = with_running_sums(
        materialize(sources), [], col("part"), [order], rank=lit(1)
    )
    index = ((col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in weight_cycle])[index].alias("weight")
    )


class Mix:
    """Mixes the materialized table `sizes` (doc_id, source, size) according to `weights` (source, weight).

    Sizes can be in any token unit. Null is treated as a regular source. A source without a positive weight is
    not sampled, and the weights of a source listed more than once are summed. Every row counts as a document,
    even if its id is null or duplicated; documents of size 0 are never selected. Ties between quotients are
    broken by source order. Empty input gives empty output.
    Long documents are split across as many blocks as needed, and their text is never read.
    The result depends only on the rows and settings, not on row order or cluster configuration.
    """

    def __init__(
        self,
        sizes: DataFrame,
        weights: DataFrame,
        settings: MixSettings = MixSettings(),
    ):
        self._spark = sizes.sparkSession
        self._settings = settings
        self._sizes = sizes.selectExpr(
            "doc_id", "source", "greatest(bigint(size), 0) AS size"
        )
        # Sum as decimals so that the result does not depend on row order.
        self._weights = weights.groupBy("source").agg(
            expr("sum(cast(weight AS decimal(24, 9))) AS weight")
        )

    @cached_property
    def sources(self) -> DataFrame:
        """Per-source totals (source, n_documents, source_size, target). Any shortfall is redistributed by weight."""
        totals = self._sizes.groupBy("source").agg(
            count("*").alias("n_documents"), F.sum("size").alias("source_size")
        )
        capacity = col("source_size") * self._settings.max_repeats
        weighted = null_safe_join(totals, self._weights, ["source"], "left")
        weighted = materialize(
            weighted.withColumns(
                {"weight": expr("greatest(weight, 0)"), "supply": capacity}
            )
        )
        requested = when(
            col("weight") > 0, col("weight") * self._tokens_per_weight(weighted)
        ).otherwise(0.0)
        return weighted.select(
            *totals.columns, least(requested, "supply").alias("target")
        )

    def _tokens_per_weight(self, sources: DataFrame) -> float:
        """Compute tokens per unit of weight by water-filling, iterating until no further source is exhausted."""
        rate = 0.0
        while True:
            is_exhausted = (col("weight") > 0) & (col("weight") * rate >= col("supply"))
            sum_cols = (
                col("source_size"),
                when(is_exhausted, col("supply")),
                when(~is_exhausted, col("weight")),
            )
            total_tokens, capped_tokens, uncapped_weight = sources.agg(
                *map(F.sum, sum_cols)
            ).first()
            if not uncapped_weight:
                return float("inf")
            next_rate = (
                self._settings.share * total_tokens - (capped_tokens or 0)
            ) / float(uncapped_weight)
            if next_rate <= rate:
                return rate
            rate = next_rate

    @cached_property
    def quotas(self) -> DataFrame:
        """Per-shard quotas (shard, source, quota, first_draw).

        `quota` is the source's block count in this shard, and `first_draw` is its total in all preceding shards.
        """
        settings = self._settings
        quotients = self._claims().select(
            "source", "draw", expr("target / (2 * draw + 1) AS quotient")
        )
        progress = settings.block_size / (2 * col("quotient"))
        bucket = floor(log1p(progress) * bucket_count(self._spark))
        ranked = with_running_sums(
            quotients,
            [],
            bucket,
            [desc("quotient"), asc_nulls_last("source")],
            seat=lit(1),
        )
        shard = expr(f"(seat - 1) div {settings.blocks_per_shard} AS shard")
        grouped = ranked.groupBy(shard, "source")
        return materialize(
            grouped.agg(count("*").alias("quota"), F.min("draw").alias("first_draw"))
        )

    def _claims(self) -> DataFrame:
        """Generate one (source, target, draw) row per block of each source's stream, parallelised across tasks."""
        last_block = f"({_STREAM_LENGTH_EXPR} - 1) div {self._settings.block_size}"
        block_ranges = self.sources.filter(f"{_STREAM_LENGTH_EXPR} > 0").selectExpr(
            "source",
            "target",
            f"{last_block} AS last",
            f"explode(sequence(0, {last_block}, {_CLAIMS_PER_ROW})) AS first",
        )
        draw_expr = f"explode(sequence(first, least(last, first + {_CLAIMS_PER_ROW - 1}))) AS draw"
        return spread(block_ranges, "source", "first").selectExpr(
            "source", "target", draw_expr
        )

    @cached_property
    def blocks(self) -> DataFrame:
        """The selected blocks of each source's stream and their assigned shards, as (source, block, shard).

        Each source contributes a contiguous range of its seeded stream, so at most one of its documents is
        truncated. Quotas are filled from that range in a seeded order, one pass over the source at a time.
        Only a source's last block can be partial, so a target much smaller than one block is still met.
        """
        settings = self._settings
        quotas = skew_aware_lookup(self.quotas, self.sources, "source", "source_size")
        slots = spread(quotas, "shard", "source").selectExpr(
            "source",
            "source_size",
            "shard",
            "explode(sequence(first_draw, first_draw + quota - 1)) AS draw",
        )
        source_blocks = slots.selectExpr(
            "source",
            "draw AS block",
            f"draw * {settings.block_size} div source_size AS pass",
            f"xxhash64({settings.seed}, source, draw) AS lot",
        )
        bucket = struct("pass", hash_bucket(self._spark, col("lot")))
        shuffled = with_running_sums(
            source_blocks, ["source"], bucket, ["lot", "block"], place=lit(1)
        )
        shuffled = shuffled.selectExpr("source", "block", "place - 1 AS draw")
        return null_safe_join(shuffled, slots.hint("merge"), ["source", "draw"]).select(
            "source", "block", "shard"
        )

    @cached_property
    def _pieces(self) -> DataFrame:
        """Every pass over every document, split at block boundaries. `shard` is null for unselected spans."""
        settings = self._settings
        block_size = self._settings.block_size
        shuffle_key = xxhash64(lit(settings.seed), "doc_id", "size")
        bucket = hash_bucket(self._spark, shuffle_key)
        order = [shuffle_key, "doc_id", "size"]
        with_totals = skew_aware_lookup(
            self._sizes, self.sources, "source", "n_documents"
        ).drop("n_documents")
        ranked = with_running_sums(
            with_totals, ["source"], bucket, order, position=lit(1), through=col("size")
        )
        passes = ranked.selectExpr(
            "*", f"explode(sequence(0, {settings.max_repeats - 1})) AS pass"
        )
        with_offsets = passes.selectExpr(
            "*", "pass * source_size + through - size AS begin"
        )
        block_range = f"if(size > 0, sequence(begin div {block_size}, (begin + size - 1) div {block_size}), NULL)"
        document_blocks = with_offsets.selectExpr(
            "*", f"explode_outer({block_range}) AS block"
        )
        spans = document_blocks.selectExpr(
            "*",
            f"greatest(block * {block_size} - begin, 0) AS start",
            f"least((block + 1) * {block_size} - begin, {_STREAM_LENGTH_EXPR} - begin, size) AS end",
        )
        with_shards = null_safe_join(
            spans, self.blocks.hint("merge"), ["source", "block"], "left"
        )
        return with_shards.withColumn("shard", expr("if(start < end, shard, NULL)"))

    def spans(self) -> DataFrame:
        """Return the token spans to write to each shard: (shard, source, block, doc_id, pass, start, exclusive end)."""
        selected = self._pieces.filter("shard IS NOT NULL")
        return selected.select(
            "shard", "source", "block", "doc_id", "pass", "start", "end"
        )

    def documents(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source) per input row. `taken` includes repeated tokens."""
        by_document = self._pieces.groupBy(
            "source", "position", "doc_id", "size", "source_size", "target"
        )
        token_counts = by_document.agg(
            expr("sum(if(shard IS NULL, 0, end - start)) AS taken")
        )
        return token_counts.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def resample(self, documents: DataFrame) -> DataFrame:
        """Repeat each row of `documents` as many times as the mix samples it, preserving all columns.

        Truncated documents are rounded to whole copies. Rows with the same id and source use their mean copy count.
        """
        struct_col = temp_column_name()
        copy_col = temp_column_name()
        by_id = self.documents().filter("size > 0").groupBy("doc_id", "source")
        copy_counts = by_id.agg(
            expr("int(round(sum(taken) / sum(size))) AS copies")
        ).filter("copies > 0")
        join_condition = expr(
            f"doc_id <=> {struct_col}.doc_id AND source <=> {struct_col}.source"
        )
        joined = documents.join(
            materialize(copy_counts).select(struct("*").alias(struct_col)),
            join_condition,
        )
        return joined.withColumn(
            copy_col, expr(f"explode(sequence(1, {struct_col}.copies))")
        ).drop(struct_col, copy_col)
