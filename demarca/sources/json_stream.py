"""Incrementally parse JSON documents that may be too large to fit in memory."""

import json
import re
from collections.abc import Iterator
from typing import TextIO

CHARS_AT_ONCE = 2**22

# A value ending or an error occurring this close to the end of the buffer may indicate truncation.
_BUFFER_MARGIN = 16
_NON_WHITESPACE_PATTERN = re.compile(r"[^ \t\n\r]")


class JsonStream:
    """Streaming parser that raises ``ValueError`` on anything other than strict JSON.

    ``position`` is the current offset in characters.
    """

    def __init__(self, file: TextIO):
        self._file = file
        self._text = ""
        self._at = 0
        self._dropped = 0
        # Values are only validated, so skip number conversion. int rejects NaN and Infinity.
        self._decoder = json.JSONDecoder(
            parse_float=len, parse_int=len, parse_constant=int
        )

    @property
    def position(self) -> int:
        return self._dropped + self._at

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or ``""`` at EOF."""
        while not (match := _NON_WHITESPACE_PATTERN.search(self._text, self._at)):
            self._at = len(self._text)
            if not self._read_more():
                return ""
        self._at = match.start()
        return match[0]

    def take(self, *expected: str) -> str:
        if (token := self.peek()) not in expected:
            raise ValueError(
                f"Expected one of {expected} at character {self.position}."
            )
        self._at += len(token)
        return token

    def value(self) -> str:
        """Consume the next value and return its raw JSON text."""
        self.peek()
        while True:
            try:
                end = self._decoder.raw_decode(self._text, self._at)[1]
            except json.JSONDecodeError as error:
                is_truncated = error.msg.startswith(
                    "Unterminated"
                ) or self._is_near_end(error.pos)
                if not (is_truncated and self._read_more()):
                    raise
            else:
                if not (self._is_near_end(end) and self._read_more()):
                    text, self._at = self._text[self._at : end], end
                    return text

    def entries(self, open_token: str, close_token: str) -> Iterator[None]:
        """Yield before each entry of an object or array. The caller must consume the entry."""
        self.take(open_token)
        token = self.take(close_token) if self.peek() == close_token else ","
        while token == ",":
            yield
            token = self.take(",", close_token)

    def key(self) -> str:
        if self.peek() != '"':
            raise ValueError(f"Expected a key at character {self.position}.")
        key = json.loads(self.value())
        self.take(":")
        return key

    def _is_near_end(self, offset: int) -> bool:
        return offset > len(self._text) - _BUFFER_MARGIN

    def _read_more(self) -> bool:
        """Refill the buffer, growing it fourfold so that a long value needs only a few scans."""
        if chunk := self._file.read(
            max(CHARS_AT_ONCE, 3 * (len(self._text) - self._at))
        ):
            self._dropped += self._at
            self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)
