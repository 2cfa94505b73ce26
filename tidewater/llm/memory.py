"""Results that a worker remembers between texts, within a fixed number of bytes."""

from __future__ import annotations

from collections.abc import Callable

#: Bytes that one memory takes at most, about.
MEMORY_BYTES = 128 << 20
#: Longer texts rarely come again and are not remembered.
LONGEST = 40
#: Bytes of a key, its value and their place in the table beside their own length.
_ENTRY_BYTES = 190


class BoundedMemory(dict):
    """Remembers ``make(text)`` of texts and forgets those not asked for in a long time.

    When it is full, what it holds becomes its older half; texts there are
    forgotten next unless they are asked for again.  None is not remembered.
    """

    def __init__(self, make: Callable[[str], bytes | None], room: int = MEMORY_BYTES):
        super().__init__()
        self.make, self.half, self.left = make, room // 2, room // 2
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes | None:
        found = self.older.get(text)
        if found is None:
            found = self.make(text)
        if found is not None:
            self.keep(text, found)
        return found

    def keep(self, text: str, value: bytes) -> None:
        """Remembers ``value`` unless ``text`` is long."""
        if len(text) > LONGEST:
            return
        # a character beyond Latin-1 takes up to four bytes
        self.left -= _ENTRY_BYTES + len(value) + (len(text) if text.isascii() else 4 * len(text))
        if self.left < 0:
            self.older, self.left = dict(self), self.half
            self.clear()
        self[text] = value
