"""External induced sorting: suffixes in order, with common-prefix lengths, by disk-backed queues.

A suffix that starts a rising stretch after a fall is a seed. Once the seeds are in order, every
other suffix follows from the one behind it: reading suffixes in order and putting each one's
left neighbour at the end of the queue of its first byte leaves every queue in order. The queues
hold (position, common prefix with the entry before) and move to disk beyond a buffer. Only the
first `depth` bytes matter here, so seeds are sorted to that depth and prefixes counted up to it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

BUFFER = 1 << 20  # entries of a queue held in memory
ENTRY = np.dtype([("at", "<i8"), ("common", "<i2")])


class Queue:
    """First in, first out, and readable again; entries beyond the buffer go to a temporary file."""

    def __init__(self) -> None:
        self.parts: list[np.ndarray] = []
        self.held = self.stored = 0  # entries in memory and on disk
        self.file = None

    def __len__(self) -> int:
        return self.stored + self.held

    def push(self, entries: np.ndarray) -> None:
        self.parts.append(entries)
        self.held += len(entries)
        if self.held > BUFFER:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(0, 2)
            for part in self.parts:
                self.file.write(part.tobytes())
            self.stored += self.held
            self.parts, self.held = [], 0

    def get(self, start: int, end: int) -> np.ndarray:
        """Entries from start to end, or fewer where the stored ones end in between."""
        if start < self.stored:
            self.file.seek(start * ENTRY.itemsize)
            return np.frombuffer(
                self.file.read((min(end, self.stored) - start) * ENTRY.itemsize), ENTRY
            )
        if len(self.parts) > 1:
            self.parts = [np.concatenate(self.parts)]
        return self.parts[0][start - self.stored : end - self.stored]

    def read(self) -> Iterator[np.ndarray]:
        """All entries in order, in bounded pieces, those included that are pushed meanwhile."""
        done = 0
        while done < len(self):
            piece = self.get(done, min(len(self), done + BUFFER))
            done += len(piece)
            yield piece

    def read_back(self) -> Iterator[np.ndarray]:
        """All entries from last to first, each piece reversed."""
        end = len(self)
        while end:
            start = max(0 if end <= self.stored else self.stored, end - BUFFER)
            yield self.get(start, end)[::-1]
            end = start

    def close(self) -> None:
        self.parts = []
        if self.file:
            self.file.close()


class _Inducer:
    """Puts left neighbours into queues, with their common prefixes, as sources are read."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text, self.depth = text, depth
        self.queues = [Queue() for _ in range(256)]
        # The least common prefix among the sources since each queue's last entry; -1: none yet.
        self.least = np.full(256, -1, dtype=np.int16)

    def read(self, sources: np.ndarray, wanted) -> None:
        if not len(sources):
            return
        common = sources["common"]
        before = sources["at"] - 1
        first = self.text[before]
        use = np.flatnonzero((before >= 0) & wanted(first))
        use = use[np.argsort(first[use], kind="stable")]
        byte = first[use]
        start = np.zeros(len(use), dtype=np.int64)
        new = np.ones(len(use), dtype=bool)
        new[1:] = byte[1:] != byte[:-1]
        start[1:] = np.where(new[1:], 0, use[:-1] + 1)
        padded = np.append(common, np.int16(self.depth))
        seen = self.least.copy()
        self.least = np.minimum(self.least, common.min())
        if not len(use):
            return
        shared = np.minimum.reduceat(padded, np.stack([start, use + 1], axis=1).ravel())[::2]
        shared = np.where(new, np.minimum(shared, seen[byte]), shared)
        entries = np.empty(len(use), ENTRY)
        entries["at"], entries["common"] = before[use], np.minimum(shared + 1, self.depth)
        for low, high in zip(np.flatnonzero(new), [*np.flatnonzero(new)[1:], len(use)]):
            self.queues[byte[low]].push(entries[low:high])
            rest = common[use[high - 1] + 1 :]
            self.least[byte[low]] = rest.min() if len(rest) else self.depth


def _sort_seeds(text: np.ndarray, seeds: np.ndarray, depth: int) -> np.ndarray:
    """Seeds in order of their first `depth` bytes, word by word; only ties go on to the next."""
    order, common = seeds, np.zeros(len(seeds), dtype=np.int16)
    open_ = np.arange(len(seeds))  # places whose order isn't settled
    group = np.zeros(len(seeds), dtype=np.int64)
    for offset in range(0, depth, 8):
        if not len(open_):
            break
        at, word = order[open_] + offset, np.zeros(len(open_), dtype=np.uint64)
        for k in range(8):
            word = (word << np.uint64(8)) | text[np.minimum(at + k, len(text) - 1)]
        by = np.lexsort((word, group[open_]))
        order[open_], word = order[open_][by], word[by]
        same_group = np.zeros(len(open_), dtype=bool)
        same_group[1:] = group[open_][1:] == group[open_][:-1]
        differ = np.zeros(len(open_), dtype=np.uint64)
        differ[1:] = word[1:] ^ word[:-1]
        # Equal leading bytes of the two words.
        equal = sum(((differ >> np.uint64(8 * k)) == 0).astype(np.int16) for k in range(8))
        common[open_] = np.where(same_group, offset + equal, common[open_])
        joined = same_group & (differ == 0)
        group[open_] = np.cumsum(~joined)
        tied = joined.copy()
        tied[:-1] |= joined[1:]
        open_ = open_[tied]
    entries = np.empty(len(seeds), ENTRY)
    entries["at"], entries["common"] = order, np.minimum(common, depth)
    return entries


def _common(text: np.ndarray, a: int, b: int, depth: int) -> int:
    x, y = text[a : a + depth], text[b : b + depth]
    n = min(len(x), len(y))
    differ = np.flatnonzero(x[:n] != y[:n])
    return int(differ[0]) if len(differ) else n


def sorted_suffixes(data: bytes, depth: int) -> Iterator[np.ndarray]:
    """All suffixes of data in order of their first `depth` bytes, as pieces of ENTRY.

    `common` is the length of the prefix shared with the entry before, up to depth. data must
    not hold the byte 0xFF, which UTF-8 never does.
    """
    n = len(data)
    text = np.zeros(n + 1, dtype=np.uint8)  # the last byte, 0, is below all others
    text[:n] = np.frombuffer(data, np.uint8) + 1
    if not n:
        return
    # Whether the next different byte is larger; each place looks at the end of its run.
    ends = np.flatnonzero(text[1:] != text[:-1]).astype(np.int64)
    rising = np.append(np.repeat(text[ends + 1] > text[ends], np.diff(ends, prepend=-1)), True)
    seeds = _sort_seeds(text, np.flatnonzero(rising[1:] & ~rising[:-1]) + 1, depth)
    heads = np.searchsorted(text[seeds["at"]], np.arange(257))

    falls = _Inducer(text, depth)
    for byte in range(256):
        last = None
        for wave in falls.queues[byte].read():
            falls.read(wave, lambda first, byte=byte: first >= byte)
            last = int(wave["at"][-1])
        own = seeds[heads[byte] : heads[byte + 1]].copy()
        if len(own):
            own["common"][0] = 0 if last is None else _common(text, last, int(own["at"][0]), depth)
            falls.read(own, lambda first, byte=byte: first > byte)

    rises = _Inducer(text, depth)
    for byte in range(255, -1, -1):
        last = None
        for wave in rises.queues[byte].read():
            rises.read(wave, lambda first, byte=byte: first <= byte)
            last = int(wave["at"][-1])
        after = None  # common prefix of the entry before and the one now read, from last to first
        for piece in falls.queues[byte].read_back():
            back = piece.copy()
            back["common"][1:] = piece["common"][:-1]
            if after is None:
                after = 0 if last is None else _common(text, last, int(piece["at"][0]), depth)
            back["common"][0], after = after, piece["common"][-1]
            rises.read(back, lambda first, byte=byte: first < byte)

    for byte in range(256):
        last = None
        for piece in falls.queues[byte].read():
            yield piece
            last = int(piece["at"][-1])
        after = None
        for piece in rises.queues[byte].read_back():
            up = piece.copy()
            up["common"][1:] = piece["common"][:-1]
            if after is None:
                after = 0 if last is None else _common(text, last, int(piece["at"][0]), depth)
            up["common"][0], after = after, piece["common"][-1]
            yield up
        falls.queues[byte].close()
        rises.queues[byte].close()
