"""Byte-level token alignment between two tokenizers, used to transfer embeddings or logits from one to the other.

Within a task, all work is done on Arrow columns. Token lists are flattened with their parent indices, cumulative sums
give each token's end byte offset in its document, and a hash join on (document, end) finds the boundaries both
tokenizers share. Tasks count linked id pairs with `Table.group_by`, and Spark merges the partial counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    inline,
    monotonically_increasing_id,
    try_validate_utf8,
)
from pyspark.sql.types import StructType

from geoconflate.llm.batches import iter_slices
from geoconflate.llm.frames import struct_excluding, temp_column_name
from geoconflate.llm.vocabularies import Vocabulary, split_space_prefixed_words
from geoconflate.storage.scratch import materialize

MAX_FREQUENT_PAIRS = 500_000

_ALIGNMENT_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, repeats array<int>"
_ID_BITS = 32

# Each distinct word is encoded once per large slice. Alignment needs far more memory, so it uses smaller slices.
_ENCODE_SLICE_BYTES = 32 * 1024**2
_ALIGNED_WORDS = 50_000
_PAIRS_PER_SLICE = 2_000_000


@dataclass(frozen=True)
class TokenAligner:
    """Aligns tokenizer `a` with tokenizer `b`. Each text is prefixed with one space before tokenization."""

    a: Vocabulary
    b: Vocabulary

    def align(self, documents: DataFrame) -> DataFrame:
        """Replace `text` with its alignment columns, overwriting columns of the same name. Requires no shuffle.

        Shared token boundaries split the `n_a` and `n_b` tokens into `n_groups` groups. `groups` lists their ids,
        as in `a1,a2|b1;a3|b2,b3`. A link is a pair of tokens whose bytes overlap, counted in `n_links`. `pairs`
        holds the distinct linked id pairs, packed as a * 2^32 + b, and `repeats` holds the link count of each.

        A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenizer fails to round-trip it.
        A very long text is aligned in chunks of words, and needs about twenty times its size in memory.
        Rows are processed independently, so duplicate rows and empty DataFrames pass through.
        """
        added_fields = StructType.fromDDL(_ALIGNMENT_SCHEMA)
        packed = documents.select(
            struct_excluding(documents, "text", *added_fields.names),
            try_validate_utf8("text"),
        )
        packed = packed.toDF("row", "text")
        schema = StructType([packed.schema["row"], *added_fields])

        def align_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            formatter = _GroupFormatter(
                max(len(self.a.token_bytes), len(self.b.token_bytes))
            )
            for batch in batches:
                for batch_slice in iter_slices(
                    batch, pc.binary_length(batch["text"]), _ENCODE_SLICE_BYTES
                ):
                    word_indices, a, b = self._encode(batch_slice["text"])
                    encoded = pa.record_batch(
                        {"row": batch_slice["row"], "words": word_indices}
                    )
                    for chunk in iter_slices(
                        encoded, pc.list_value_length(word_indices), _ALIGNED_WORDS
                    ):
                        yield pa.record_batch(
                            [chunk["row"], *_align(chunk["words"], a, b, formatter)],
                            schema.names,
                        )

        return packed.mapInArrow(align_batches, schema).select(
            "row.*", *added_fields.names
        )

    def _encode(self, texts: pa.Array) -> tuple[pa.ListArray, "_Encoded", "_Encoded"]:
        """Return each text's word dictionary indices (empty if it has no tokens) and both encodings of the words."""
        words = split_space_prefixed_words(texts)
        dict_encoded = words.flatten().dictionary_encode()
        a = _Encoded(self.a, dict_encoded.dictionary)
        b = _Encoded(self.b, dict_encoded.dictionary)
        round_trips = (
            pc.and_(a.spells_word, b.spells_word)
            .take(dict_encoded.indices)
            .to_numpy(zero_copy_only=False)
        )
        has_tokens = np.logical_and.reduceat(round_trips, words.offsets.to_numpy()[:-1])
        word_counts = pc.list_value_length(words).to_numpy()
        return (
            _build_list_array(
                word_counts * has_tokens,
                dict_encoded.indices.filter(np.repeat(has_tokens, word_counts)),
            ),
            a,
            b,
        )


class _Encoded:
    """One tokenizer's token ids for a list of distinct words."""

    def __init__(self, vocabulary: Vocabulary, words: pa.StringArray):
        self._ids = vocabulary.encode(words)
        self._token_sizes = pc.binary_length(vocabulary.token_bytes)
        decoded_tokens = pa.ListArray.from_arrays(
            self._ids.offsets, vocabulary.token_bytes.take(self._ids.values)
        )
        self.spells_word = pc.equal(
            pc.binary_join(decoded_tokens, b""), words.cast(pa.binary())
        )

    def tokens(self, words: pa.RecordBatch) -> pa.Table:
        """Explode `words` (document, word) into one row per token: (place, id, document, end, through).

        `place` is the token's index. `end` is its end byte offset in the document, and `through` in the whole batch.
        """
        id_lists = self._ids.take(words["word"])
        ids = pc.list_flatten(id_lists)
        documents = words["document"].take(pc.list_parent_indices(id_lists))
        end_offsets = pc.cumulative_sum(self._token_sizes.take(ids)).to_numpy()
        last_tokens = pc.run_end_encode(documents).run_ends.to_numpy() - 1
        document_starts = np.repeat(
            np.r_[np.int32(0), end_offsets[last_tokens[:-1]]],
            np.diff(last_tokens, prepend=-1),
        )
        indices = np.arange(len(ids), dtype=np.int32)
        return pa.table(
            {
                "place": indices,
                "id": ids,
                "document": documents,
                "end": end_offsets - document_starts,
                "through": end_offsets,
            }
        )


class _GroupFormatter:
    """Serializes groups using a lookup table of every token id with each trailing delimiter."""

    def __init__(self, n_ids: int):
        self._n_ids = n_ids
        self._signed_ids = pa.array(
            [
                f"{token_id}{delimiter}"
                for delimiter in ",|;"
                for token_id in range(n_ids)
            ]
        )

    def write(
        self,
        a: pa.Table,
        b: pa.Table,
        a_end_mask: np.ndarray,
        b_end_mask: np.ndarray,
        token_counts: np.ndarray,
    ) -> pa.Array:
        """Format each document's groups, given its combined `a` and `b` token count. Groups end with a semicolon."""
        a_ends = np.flatnonzero(a_end_mask) + 1
        b_ends = np.flatnonzero(b_end_mask) + 1
        a_positions = np.arange(len(a)) + np.repeat(
            np.r_[0, b_ends[:-1]], np.diff(a_ends, prepend=0)
        )
        b_positions = np.arange(len(b)) + np.repeat(a_ends, np.diff(b_ends, prepend=0))
        lookup_indices = np.empty(len(a) + len(b), np.int32)
        lookup_indices[a_positions] = a["id"].to_numpy() + a_end_mask * np.int32(
            self._n_ids
        )
        lookup_indices[b_positions] = b["id"].to_numpy() + b_end_mask * np.int32(
            2 * self._n_ids
        )
        _, offsets, text = self._signed_ids.take(lookup_indices).buffers()
        starts = np.frombuffer(offsets, np.int32)[np.r_[0, np.cumsum(token_counts)]]
        return pa.StringArray.from_buffers(
            len(token_counts), pa.py_buffer(starts), text
        )


def _align(
    texts: pa.ListArray, a: _Encoded, b: _Encoded, formatter: _GroupFormatter
) -> list[pa.Array]:
    """Compute the `_ALIGNMENT_SCHEMA` columns. Tokens never span words, so chunks of words align independently."""
    documents = pc.list_parent_indices(texts).cast(pa.int32())
    words = pa.record_batch({"document": documents, "word": pc.list_flatten(texts)})

    def count_by_document(rows: pa.Table) -> np.ndarray:
        return np.bincount(rows["document"].to_numpy(), minlength=len(texts))

    counts = np.zeros((3, len(texts)), np.int64)
    formatted_chunks = [pa.repeat("", len(texts))]
    links = [pa.schema({"document": pa.int32(), "pair": pa.int64()}).empty_table()]
    for start in range(0, len(words), 2 * _ALIGNED_WORDS):
        a_tokens, b_tokens = (
            encoding.tokens(words.slice(start, 2 * _ALIGNED_WORDS))
            for encoding in (a, b)
        )
        boundaries = _find_shared_boundaries(a_tokens, b_tokens)
        a_end_mask = _indices_to_mask(boundaries["a"], len(a_tokens))
        b_end_mask = _indices_to_mask(boundaries["b"], len(b_tokens))
        chunk_counts = np.array(
            [count_by_document(rows) for rows in (a_tokens, b_tokens, boundaries)]
        )
        counts += chunk_counts
        formatted_chunks.append(
            formatter.write(
                a_tokens,
                b_tokens,
                a_end_mask,
                b_end_mask,
                chunk_counts[0] + chunk_counts[1],
            )
        )
        links.append(_find_token_links(a_tokens, b_tokens, a_end_mask))

    n_a, n_b, n_groups = counts
    groups = pc.ascii_rtrim(pc.binary_join_element_wise(*formatted_chunks, ""), ";")
    pairs = (
        pa.concat_tables(links)
        .group_by(["document", "pair"], use_threads=False)
        .aggregate([([], "count_all")])
    )
    pairs = pairs.take(np.argsort(pairs["document"].to_numpy(), kind="stable"))
    pair_columns = (
        pairs["pair"].combine_chunks(),
        pairs["count_all"].combine_chunks().cast(pa.int32()),
    )
    return [
        n_a,
        n_b,
        n_groups,
        n_a + n_b - n_groups,
        groups,
        *(
            _build_list_array(count_by_document(pairs), values)
            for values in pair_columns
        ),
    ]


def _find_shared_boundaries(a: pa.Table, b: pa.Table) -> pa.Table:
    """Return (document, end, a, b) with the indices of token pairs that end at the same byte of a document."""
    join_keys = ["document", "end"]
    left, right = (
        tokens.select([*join_keys, "place"]).rename_columns([*join_keys, name])
        for tokens, name in ((a, "a"), (b, "b"))
    )
    return left.join(right, join_keys, join_type="inner", use_threads=False)


def _find_token_links(a: pa.Table, b: pa.Table, a_end_mask: np.ndarray) -> pa.Table:
    """Return (document, pair) for each link. An `a` token links to every `b` token that overlaps its byte range."""
    b_sizes = np.diff(b["through"].to_numpy(), prepend=0)
    last_overlap = np.repeat(b["place"].to_numpy(), b_sizes)[
        a["through"].to_numpy() - 1
    ]
    first_overlap = np.r_[np.int32(0), (last_overlap + a_end_mask)[:-1]]
    a_indices = np.repeat(a["place"].to_numpy(), last_overlap - first_overlap + 1)
    # Between consecutive links one of the two indices advances, except at a group boundary, where both do.
    b_indices = (
        np.arange(len(a_indices))
        - a_indices
        + (np.cumsum(a_end_mask) - a_end_mask)[a_indices]
    )
    pairs = (
        a["id"].to_numpy().astype(np.int64)[a_indices] << _ID_BITS
        | b["id"].to_numpy()[b_indices]
    )
    return pa.table({"document": a["document"].take(a_indices), "pair": pairs})


def _indices_to_mask(indices: pa.ChunkedArray, length: int) -> np.ndarray:
    mask = np.zeros(length, bool)
    mask[indices.to_numpy()] = True
    return mask


def _build_list_array(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)], values)


class LinkStatistics:
    """Corpus-wide link counts over the output of `TokenAligner.align`.

    The input is materialized, so drop unneeded columns first.
    Every row counts as a document, even if its id is null or duplicated.
    """

    def __init__(self, aligned: DataFrame):
        self._row_id = temp_column_name()
        self._aligned = materialize(
            aligned.withColumn(self._row_id, monotonically_increasing_id())
        )
        partial_counts = self._aligned.select("pairs").mapInArrow(
            _count_pairs, "pair bigint, count_all bigint"
        )
        counts = partial_counts.groupBy("pair").agg(
            F.sum("count_all").alias("documents")
        )
        # Each window partition is bounded by the size of the other vocabulary.
        max_count_expr = (
            f"max(documents) OVER (PARTITION BY shiftright(pair, {_ID_BITS}))"
        )
        self._counts = materialize(
            counts.selectExpr("*", f"documents = {max_count_expr} AS is_best")
        )

    def pair_counts(self) -> DataFrame:
        """Return (a_id, b_id, documents, is_best): each pair's document frequency and whether it is a_id's highest."""
        id_exprs = (
            f"int(shiftright(pair, {_ID_BITS})) AS a_id",
            f"int(pair & {2**_ID_BITS - 1}) AS b_id",
        )
        return self._counts.selectExpr(*id_exprs, "documents", "is_best")

    def documents(self, frequent_pairs: int = MAX_FREQUENT_PAIRS) -> DataFrame:
        """Replace `pairs` and `repeats` with `n_best` and `count_sum`, overwriting columns of the same name.

        `n_best` counts the links that are best for their `a` id, including ties, and `count_sum` sums the document
        frequencies of all links. The `frequent_pairs` most common pairs are broadcast, so the join on the
        remaining pairs has no hot keys.
        """
        top_pairs = (
            self._counts.orderBy(desc("documents"), "pair")
            .limit(frequent_pairs)
            .toArrow()
        )
        broadcast_pairs = self._aligned.sparkSession.sparkContext.broadcast(
            top_pairs.combine_chunks()
        )
        row = struct_excluding(
            self._aligned, self._row_id, "pairs", "repeats", "n_best", "count_sum"
        )
        packed = self._aligned.select(
            row.alias("row"), col(self._row_id).alias("row_id"), "pairs", "repeats"
        )
        added_fields_ddl = "row_id bigint, n_best bigint, count_sum bigint, rare array<struct<pair bigint, repeats int>>"
        schema = StructType(
            [packed.schema["row"], *StructType.fromDDL(added_fields_ddl)]
        )

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for batch_slice in iter_slices(
                    batch, pc.list_value_length(batch["pairs"]), _PAIRS_PER_SLICE
                ):
                    yield pa.record_batch(
                        [
                            batch_slice["row"],
                            batch_slice["row_id"],
                            *_aggregate_frequent_pairs(
                                batch_slice, broadcast_pairs.value
                            ),
                        ],
                        schema.names,
                    )

        frequent_totals = materialize(packed.mapInArrow(aggregate_batches, schema))
        broadcast_pairs.destroy()
        rare_totals = (
            frequent_totals.select("row_id", inline("rare"))
            .join(self._counts, "pair")
            .groupBy("row_id")
            .agg(
                expr("sum(if(is_best, repeats, 0)) AS more_best"),
                expr("sum(repeats * documents) AS more_counts"),
            )
        )
        return frequent_totals.join(rare_totals, "row_id", "left").selectExpr(
            "row.*",
            "n_best + coalesce(more_best, 0) AS n_best",
            "count_sum + coalesce(more_counts, 0) AS count_sum",
        )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = pa.table({"pair": pc.list_flatten(batch["pairs"])})
        yield from pairs.group_by("pair", use_threads=False).aggregate(
            [([], "count_all")]
        ).to_batches()


def _aggregate_frequent_pairs(
    rows: pa.RecordBatch, frequent_pairs: pa.Table
) -> list[pa.Array]:
    """Return each row's n_best and count_sum over `frequent_pairs`, and the list of its remaining pairs."""
    links = pa.record_batch(
        {
            "pair": pc.list_flatten(rows["pairs"]),
            "repeats": pc.list_flatten(rows["repeats"]),
        }
    )
    offsets = np.r_[0, np.cumsum(pc.list_value_length(rows["pairs"]).to_numpy())]
    match_indices = pc.index_in(links["pair"], frequent_pairs["pair"].combine_chunks())

    def sum_by_row(values: pa.Array) -> np.ndarray:
        return np.diff(
            np.r_[
                0, pc.cumulative_sum(values.cast(pa.int64()).fill_null(0)).to_numpy()
            ][offsets]
        )

    sums = (
        sum_by_row(
            pc.multiply(
                frequent_pairs[column].cast(pa.int64()).take(match_indices),
                links["repeats"],
            )
        )
        for column in ("is_best", "documents")
    )
    return [
        *sums,
        _build_list_array(
            sum_by_row(match_indices.is_null()),
            links.filter(match_indices.is_null()).to_struct_array(),
        ),
    ]
