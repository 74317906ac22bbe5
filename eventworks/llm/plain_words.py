"""Words of a text as bytes: runs of digits, letters and all characters beyond ASCII."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of one part of a long text, so that its words are never all in memory together.
PART_BYTES = 1 << 20
#: A-Z become a-z; every other ASCII character that is no digit or letter becomes a space.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def plain(text: bytes | None) -> bytes:
    """The text's words in lower case (A-Z only), each where it stood, between spaces; null is empty."""
    return (text or b"").translate(_PLAIN)


def parts(words: bytes, most: int = PART_BYTES) -> Iterator[bytes]:
    """Cut between words into parts of little more than ``most`` bytes."""
    start = 0
    while start < len(words):
        end = words.find(b" ", start + most)
        end = len(words) if end < 0 else end
        yield words[start:end]
        start = end
