"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

A task that starts mid-file cannot tell whether it is inside quotes. The first pass therefore scans each split from
every possible initial state, recording the final state and the first record boundary. Chaining these results in
file order resolves the actual boundaries, and the second pass parses the byte ranges between them.
Only split metadata is shuffled, never data rows.
"""

import io
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoconflate.sources import csv_records
from geoconflate.sources.downloads import ByteRangeReader, iter_rows, open_source

_RANGE_SCHEMA = "path string, start bigint, end bigint"
_SCAN_RESULT_SCHEMA = (
    f"{_RANGE_SCHEMA}, next_states array<int>, record_starts array<bigint>"
)


def read_in_splits(
    files_df: DataFrame, schema: str, split_bytes: int, tasks: int
) -> DataFrame:
    """Read the CSV files in `files_df` (path, length), mapping columns by position and skipping headers.

    A malformed record fails the job.
    """
    split_starts = files_df.where("length > 0").selectExpr(
        "*", f"explode(sequence(0, length - 1, {split_bytes})) AS start"
    )
    splits = split_starts.selectExpr(
        "path", "start", f"least(start + {split_bytes}, length) AS end"
    )
    scan_schema, row_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_SCAN_RESULT_SCHEMA, schema)
    )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(
            [split | _scan(**split) for split in iter_rows(batches)], scan_schema
        )

    def parse_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in iter_rows(batches):
            yield from _parse(row_schema, **byte_range)

    partition_id = expr(f"int(pmod(hash(path) + start DIV {split_bytes}, {tasks}))")
    scanned = splits.repartitionById(tasks, partition_id).mapInArrow(
        scan_splits, _SCAN_RESULT_SCHEMA
    )
    ranges = scanned.groupBy("path").applyInArrow(_resolve_record_ranges, _RANGE_SCHEMA)
    return ranges.repartitionById(tasks, partition_id).mapInArrow(parse_ranges, schema)


def _scan(path: str, start: int, end: int) -> dict:
    """Return the final state and first record boundary of a byte range for each possible initial state."""
    state_prefixes, record_starts = list(csv_records.LEADS), [None] * len(
        csv_records.LEADS
    )
    with open_source(path) as file:
        reader = ByteRangeReader(file, start, end)
        # CSV delimiters and quotes are ASCII, and decoding as Latin-1 keeps character offsets equal to byte offsets.
        while text := reader.read(csv_records.BLOCK_SIZE_CHARS).decode("latin-1"):
            for state, prefix in enumerate(state_prefixes):
                if record_starts[state] is None and (
                    offset := csv_records.find_first_record_end(prefix, text)
                ):
                    record_starts[state] = start + offset
            transitions = {
                prefix: csv_records.advance_scan_state(prefix, text)
                for prefix in set(state_prefixes)
            }
            state_prefixes, start = [
                transitions[prefix] for prefix in state_prefixes
            ], start + len(text)
    return {
        "next_states": list(map(csv_records.LEADS.index, state_prefixes)),
        "record_starts": record_starts,
    }


def _resolve_record_ranges(scanned: pa.Table) -> pa.Table:
    """Chain the scan results for one file's splits into record-aligned byte ranges."""
    state = csv_records.LEADS.index(csv_records.AT_FIELD_START)
    boundaries = {0}
    for split in scanned.sort_by("start").to_pylist():
        if split["start"]:
            boundaries.add(split["record_starts"][state] or 0)
        state = split["next_states"][state]
    ranges = pairwise(sorted({*boundaries, split["end"]}))
    return pa.Table.from_pylist(
        [{"path": split["path"], "start": start, "end": end} for start, end in ranges]
    )


def _parse(
    schema: pa.Schema, path: str, start: int, end: int
) -> Iterator[pa.RecordBatch]:
    null_options = {
        "null_values": [""],
        "strings_can_be_null": True,
        "quoted_strings_can_be_null": False,
    }
    options = csv.ParseOptions(newlines_in_values=True), csv.ConvertOptions(
        column_types=schema, **null_options
    )
    with open_source(path) as file:
        open_text = partial(
            ByteRangeReader(file, start, end).as_text, "utf-8" if start else "utf-8-sig"
        )
        for text, is_complete in csv_records.iter_record_blocks(
            open_text, len(schema), header=not start
        ):
            # Prepend a blank line so that a leading U+FEFF in a value is not stripped as a byte-order mark.
            block = f"\n{text}".encode()
            try:
                if not is_complete:
                    raise ValueError(
                        f"a record never ends, or lacks its {len(schema)} fields: {text[:100]}"
                    )
                read_options = csv.ReadOptions(
                    use_threads=False, block_size=len(block), column_names=schema.names
                )
                yield from csv.read_csv(
                    io.BytesIO(block), read_options, *options
                ).to_batches()
            except ValueError as error:
                raise ValueError(
                    f"[MALFORMED_CSV_RECORD] In {path}, bytes {start} to {end}: {error}"
                ) from error
