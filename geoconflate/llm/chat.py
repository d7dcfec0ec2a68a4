"""Convert chat logs to training text by deduplicating cumulative snapshots and rendering the remaining conversations.

Services often log the full history with every request, so most logged conversations are a prefix
of a longer one. A rolling hash identifies every prefix of turns, and an anti-join removes the
conversations whose full hash matches a proper prefix of another.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    md5,
    replace,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from geoconflate.llm.corpus import or_empty
from geoconflate.llm.frames import (
    prefix_scan,
    bind_once,
    join_aggregate,
    with_running_sums,
    with_struct_fields,
)
from geoconflate.operators.joins import null_safe_join
from geoconflate.storage.scratch import materialize

_TURNS_PER_BUCKET = 1024
_TURN_COLUMNS = ["conv_id", "turn", "role", "digest"]
_DIGEST_HALVES = "high", "low"


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>"
    separator: str = "\n"
    unknown_role: str = "unknown"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of turns (role, text) as a struct (text, trained_spans)."""

        def render_turn(turn: Column) -> Column:
            role = self._defused(coalesce(turn["role"], lit(self.unknown_role)))
            content = concat(
                self._defused(or_empty(turn["text"])), lit(self.after_text)
            )
            line = concat(
                lit(self.before_role),
                role,
                lit(self.after_role),
                content,
                lit(self.separator),
            )
            trained_length = when(
                turn["role"].isin(*self.trained_roles), length(content)
            )
            return struct(line.alias("line"), trained_length.alias("trained"))

        def build_span(trained_length: Column, line_end: Column) -> Column:
            end = line_end.cast("long") - len(self.separator)
            return when(
                trained_length.isNotNull(),
                struct((end - trained_length).alias("start"), end.alias("end")),
            )

        def concat_turns(rendered_turns: Column) -> Column:
            line_ends = prefix_scan(
                transform(rendered_turns["line"], lambda line: length(line))
            )
            spans = array_compact(
                zip_with(rendered_turns["trained"], line_ends, build_span)
            )
            return struct(
                concat_ws("", rendered_turns["line"]).alias("text"),
                spans.alias("trained_spans"),
            )

        return bind_once(transform(turns, render_turn), concat_turns)

    def _defused(self, content: Column) -> Column:
        """Escape turn markers in `content` with a zero-width space to prevent injection of fake turns."""
        for marker in (self.before_role, self.after_text):
            if len(marker.strip()) > 1:
                content = replace(
                    content,
                    lit(marker),
                    lit(f"{marker[0]}\N{ZERO WIDTH SPACE}{marker[1:]}"),
                )
        return content


class ChatLog:
    """The conversations in a DataFrame of `turns` (conv_id, turn, role, text). Other columns are ignored.

    Turns are ordered by `turn` and compared by role and text, with null distinct from empty; the turn numbers
    only determine order. Null numbers sort last, and ties are broken by role and the text's MD5 digest. Duplicate
    rows count once, and rows with a null conv_id are dropped. Empty input produces empty output.
    Finding the maximal conversations shuffles only digests; texts are shuffled once, for rendering.
    """

    def __init__(self, turns: DataFrame):
        hashed_turns = turns.select(
            "conv_id", "turn", "role", "text", unhex(md5("text")).alias("digest")
        )
        self._turns = hashed_turns.filter("conv_id IS NOT NULL")

    @cached_property
    def _numbered(self) -> DataFrame:
        bucket = expr(f"struct(turn IS NULL, floor(turn / {_TURNS_PER_BUCKET}))")
        turns = self._turns.select(*_TURN_COLUMNS).distinct()
        return materialize(
            with_running_sums(
                turns, ["conv_id"], bucket, _TURN_COLUMNS, position=lit(1)
            )
        )

    @cached_property
    def prefixes(self) -> DataFrame:
        """One row (conv_id, n_turns, prefix, whole) for every prefix of every conversation.

        `prefix` holds the running sums of two 64-bit hashes of each turn and its position, so even a very long
        conversation can be hashed in parallel across tasks.
        """
        hashes = (
            xxhash64(lit(half), "position", "role", "digest").alias(half)
            for half in _DIGEST_HALVES
        )
        turns = self._numbered.select("conv_id", "position", *hashes)
        increments = {half: col(half).cast("decimal(20)") for half in _DIGEST_HALVES}
        rolling_hashes = with_running_sums(
            turns,
            ["conv_id"],
            expr(f"position div {_TURNS_PER_BUCKET}"),
            ["position"],
            **increments,
        )
        lengths = turns.groupBy("conv_id").agg(count("*").alias("length"))
        return materialize(
            join_aggregate(rolling_hashes, lengths, "conv_id").selectExpr(
                "conv_id",
                "position AS n_turns",
                "struct(high, low) AS prefix",
                "position = length AS whole",
            )
        )

    def maximal(self) -> DataFrame:
        """Return (conv_id, n_turns, n_copies) for conversations that are not a prefix of a longer one.

        Identical conversations are deduplicated, keeping the smallest conv_id.
        """
        grouped_by_hash = self.prefixes.filter("whole").groupBy("prefix", "n_turns")
        deduplicated = grouped_by_hash.agg(
            F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
        )
        proper_prefixes = (
            self.prefixes.filter("NOT whole").select("prefix", "n_turns").distinct()
        )
        return deduplicated.join(proper_prefixes, ["prefix", "n_turns"], "anti").select(
            "conv_id", "n_turns", "n_copies"
        )

    def render(
        self, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 1000
    ) -> DataFrame:
        """Render the maximal conversations as (conv_id, part, n_turns, n_copies, text, trained_spans).

        A conversation with more than `turns_per_part` turns is split across rows, whose texts concatenate in
        `part` order. `trained_spans` are the (start, end) code point offsets in `text`, end exclusive, of the
        trained roles' messages, including the end marker. A null text is rendered as empty.
        """
        parts = self._numbered.selectExpr(
            *_TURN_COLUMNS, f"(position - 1) div {turns_per_part} AS part"
        )
        turns_with_part = null_safe_join(
            self._turns, materialize(parts.filter("part > 0")), _TURN_COLUMNS, "left"
        ).fillna({"part": 0})
        collected_turns = turns_with_part.groupBy("conv_id", "part").agg(
            expr(
                "sort_array(collect_set(struct(turn IS NULL, turn, role, hex(digest), text))) AS turns"
            )
        )
        maximal_parts = self.maximal().selectExpr(
            "*", f"explode(sequence(0, (n_turns - 1) div {turns_per_part})) AS part"
        )
        maximal_turns = collected_turns.join(maximal_parts, ["conv_id", "part"])
        return with_struct_fields(maximal_turns, template.render(col("turns"))).drop(
            "turns"
        )
