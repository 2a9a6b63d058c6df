"""Words of UTF-8 texts, taken a block at a time so that a very long text needs little memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: How much of a text is split into words at once.
BLOCK_BYTES = 1 << 20

_BLANK = re.compile(rb"[ \t-\r]")


def word_blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The blank-separated words of a text in order, in lists; blocks are cut at blanks only."""
    start = 0
    while start < len(text):
        blank = _BLANK.search(text, start + size)
        end = blank.start() if blank else len(text)
        yield text[start:end].split()
        start = end
