"""Incremental detection of record boundaries in CSV text whose quoted fields may contain line breaks.

A quote is special only at the start of a field, so the scanner is always in one of three states. Each state is
represented by a prefix (see `LEADS`): the shortest text that puts the scanner in that state.
"""

import re
from collections.abc import Callable, Iterator
from typing import TextIO

BLOCK_SIZE_CHARS = 1024**2

AT_FIELD_START, IN_BARE_FIELD, IN_QUOTES = LEADS = ("", " ", '"')

QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{QUOTED_TEXT_PATTERN}"|(?!"))[^,\n]*+'
RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_ONE_RECORD = re.compile(rf"{RECORD_PATTERN}\n")
_WHOLE_RECORDS = re.compile(rf"(?:{RECORD_PATTERN}\n)*+")
_FIELD_AND_COMMA_RE = re.compile(f"{_FIELD_PATTERN},")
_LAST_FIELD_RE = re.compile(
    rf'(?:{_FIELD_PATTERN},)*+(?:(?P<open>{QUOTED_TEXT_PATTERN})\Z|(?:{QUOTED_TEXT_PATTERN}")?(?P<bare>.)?)',
    re.DOTALL,
)


def find_first_record_end(state_prefix: str, text: str) -> int | None:
    """Return the offset in `text` just past the first line feed that ends a record, or None if there is none."""
    record_match = _ONE_RECORD.match(state_prefix + text)
    return record_match.end() - len(state_prefix) if record_match else None


def advance_scan_state(state_prefix: str, text: str) -> str:
    """Return the scanner state after consuming `text`."""
    text = state_prefix + text
    last_field = _LAST_FIELD_RE.match(text, _find_last_record_end(text))
    return (
        IN_QUOTES
        if last_field["open"]
        else IN_BARE_FIELD if last_field["bare"] else AT_FIELD_START
    )


def iter_record_blocks(
    open_text: Callable[[], TextIO],
    num_fields: int,
    header: bool = True,
    block_size: int = BLOCK_SIZE_CHARS,
) -> Iterator[tuple[str, bool]]:
    """Yield (text, is_complete) blocks, skipping any header. Complete blocks hold only newline-terminated records.

    A record larger than a block is scanned to its end without buffering, then reread by a second reader.
    If it terminates with exactly `num_fields` fields, it is yielded as one complete block regardless of length.
    Otherwise, for example after an unclosed quote, it is yielded in chunks marked incomplete.
    """
    chunks = _iter_chunks(open_text(), block_size)
    range_reader = _ForwardRangeReader(open_text(), block_size)
    offset, buffer = 0, ""
    if header:
        offset, field_count, buffer = _scan_record("", chunks, num_fields)
        if field_count is None:
            yield from ((chunk, False) for chunk in range_reader.pieces(0, offset))
    while buffer := buffer + next(chunks, ""):
        if length := _find_last_record_end(buffer):
            yield buffer[:length], True
            buffer = buffer[length:]
        else:
            length, field_count, buffer = _scan_record(buffer, chunks, num_fields)
            if field_count == num_fields:
                yield "".join(range_reader.pieces(offset, length)).ljust(
                    length, "\n"
                ), True
            else:
                yield from (
                    (chunk, False) for chunk in range_reader.pieces(offset, length)
                )
        offset += length


def _find_last_record_end(text: str) -> int:
    return _WHOLE_RECORDS.match(text).end() if '"' in text else text.rfind("\n") + 1


def _iter_chunks(text: TextIO, chunk_size: int) -> Iterator[str]:
    """Yield the text in chunks, adding a trailing line feed if it is missing."""
    last_chunk = "\n"
    while chunk := text.read(chunk_size):
        yield (last_chunk := chunk)
    if not last_chunk.endswith("\n"):
        yield "\n"


def _scan_record(
    text: str, chunks: Iterator[str], num_fields: int
) -> tuple[int, int | None, str]:
    """Scan the record at the start of `text` and return its length, its field count and the leftover text.

    The field count is None for an unterminated record. Counting stops once it exceeds `num_fields`.
    """
    length = 0
    comma_count = 0
    state_prefix = AT_FIELD_START
    while text is not None:
        end = find_first_record_end(state_prefix, text)
        prefixed_text = state_prefix + text
        pos = 0
        while comma_count < num_fields and (
            field_match := _FIELD_AND_COMMA_RE.match(prefixed_text, pos)
        ):
            comma_count = comma_count + 1
            pos = field_match.end()
        if end is not None:
            return length + end, comma_count + 1, text[end:]
        length = length + len(text)
        state_prefix = advance_scan_state(state_prefix, text)
        text = next(chunks, None)
    return length, None, ""


class _ForwardRangeReader:
    """Forward-only reader for character ranges of a text stream. Ranges must be requested in ascending order."""

    def __init__(self, text: TextIO, chunk_size: int):
        self._text = text
        self._piece_size = chunk_size
        self._offset = 0

    def pieces(self, offset: int, length: int) -> Iterator[str]:
        for _ in self._up_to(offset):
            pass
        return self._up_to(offset + length)

    def _up_to(self, end: int) -> Iterator[str]:
        while self._offset < end and (
            chunk := self._text.read(min(self._piece_size, end - self._offset))
        ):
            self._offset += len(chunk)
            yield chunk
