"""Streaming JSON parser for executors. It handles files of any size by buffering only the current value."""

import codecs
import json
import re
from collections.abc import Iterator
from itertools import count
from typing import Any, NamedTuple

import pyarrow as pa

MALFORMED = (ValueError, RecursionError)
CHUNK_BYTES = 256 * 1024

_WHITESPACE_RE = re.compile(r"[ \t\n\r]*")
# A parse result or error this close to the end of the buffer may be due to a truncated number, literal or escape.
_LOOKAHEAD_CHARS = 16


class JsonValue(NamedTuple):
    """A value's raw JSON `text` and its parsed `outline`, in which numbers and non-ASCII strings are not reliable."""

    text: str
    outline: Any


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


class JsonCursor:
    """A cursor over a UTF-8 JSON file that validates everything it consumes.

    Anything but strict JSON raises one of `MALFORMED`. Bytes are decoded as Latin-1, which preserves
    the ASCII structural characters and keeps character offsets equal to byte offsets.
    """

    def __init__(self, file: pa.NativeFile, chunk_bytes: int = CHUNK_BYTES):
        self._file, self._chunk_bytes = file, chunk_bytes
        self._decoder = json.JSONDecoder(
            parse_float=len, parse_int=len, parse_constant=_reject_constant
        )
        self._text, self._start, self._at = "", 0, 0
        if (
            file.size() >= len(codecs.BOM_UTF8)
            and file.read_at(len(codecs.BOM_UTF8), 0) == codecs.BOM_UTF8
        ):
            self._start = len(codecs.BOM_UTF8)

    def tell(self) -> int:
        """Return the current byte offset in the file."""
        return self._start + self._at

    def seek(self, offset: int) -> None:
        """Rewind to an offset previously returned by `tell`."""
        if offset < self._start:
            self._text, self._start = "", offset
        self._at = offset - self._start

    def peek(self) -> str:
        """Skip whitespace and return the next character without consuming it, or an empty string at EOF."""
        while True:
            self._at = _WHITESPACE_RE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_more():
                return self._text[self._at : self._at + 1]

    def value(self, if_small: bool = False) -> JsonValue | None:
        """Consume and return the next value.

        With `if_small`, an array or object that exceeds one chunk is left unconsumed and None is returned.
        """
        limit_size = self.peek() in ("[", "{") and if_small
        while True:
            at_eof = self._start + len(self._text) == self._file.size()
            try:
                outline, end = self._decoder.raw_decode(self._text, self._at)
                if at_eof or end <= len(self._text) - _LOOKAHEAD_CHARS:
                    text, self._at = self._text[self._at : end], end
                    return JsonValue(text.encode("latin-1").decode(), outline)
            except json.JSONDecodeError as error:
                maybe_truncated = (
                    error.msg.startswith("Unterminated")
                    or error.pos > len(self._text) - _LOOKAHEAD_CHARS
                )
                if at_eof or not maybe_truncated:
                    raise ValueError(
                        f"{error.msg}: byte {self._start + error.pos}"
                    ) from None
            if limit_size and len(self._text) - self._at >= self._chunk_bytes:
                return None
            self._read_more()

    def skip(self) -> None:
        """Consume and discard the next value, regardless of its size."""
        if self.value(if_small=True) is None:
            for _ in self.items() if self.peek() == "[" else self.members():
                self.skip()

    def items(self) -> Iterator[int]:
        """Iterate over an array, yielding each index with the cursor at its item. The caller must consume the item."""
        return self._parts("[", "]")

    def members(self) -> Iterator[str]:
        """Iterate over an object, yielding each key with the cursor at its value. The caller must consume the value."""
        for _ in self._parts("{", "}"):
            self._expect('"')
            key = self.value().outline
            self._take(":")
            yield key

    def finish(self) -> None:
        """Check that only whitespace remains."""
        self._expect("")

    def _parts(self, open_char: str, close_char: str) -> Iterator[int]:
        self._take(open_char)
        for index in count():
            if self.peek() == close_char:
                break
            if index:
                self._take(",")
            yield index
        self._take(close_char)

    def _expect(self, character: str) -> None:
        if self.peek() != character:
            raise ValueError(f"Expecting {character or 'the end'}: byte {self.tell()}")

    def _take(self, character: str) -> None:
        self._expect(character)
        self._at += 1

    def _read_more(self) -> bool:
        """Discard consumed text and at least double the remaining buffer, so that long values are rarely reparsed."""
        remaining = self._text[self._at :]
        end = self._start + len(self._text)
        size = min(max(self._chunk_bytes, len(remaining)), self._file.size() - end)
        if size:
            self._text, self._start, self._at = (
                remaining + self._file.read_at(size, end).decode("latin-1"),
                self.tell(),
                0,
            )
        return size > 0
