"""Remove passages that an earlier document already holds, byte for byte.

A byte goes if it lies in a string of `length` bytes that also starts in a document with a
smaller id. To find such strings across a whole corpus, every text is cut where the rarest-
looking short string (the least hash) within reach changes. Equal passages are cut alike
wherever they stand, so pieces with the same least hash meet in one shard, and only there can
they match. Where one short string is so frequent that its pieces would overfill a shard, they
are cut again by longer strings, in the end by whole strings of `length` bytes. Each shard
settles equal pieces at once. Of the others, those with a string whose hash another piece has too
get their suffixes put in order by external induced sorting; equal strings are then neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from layercake.llm.common import broadcast_if_small, materialize
from layercake.llm.induced_sort import sorted_suffixes

MARK = 14  # bytes of the short strings whose least hash decides a cut
CHUNK = 4 << 20  # bytes of text cut at a time; a longer text is cut whole
BLOCK = 1 << 15  # bytes hashed at a time, so that they stay in the processor's cache
SHARD = 16 << 20  # bytes of pieces that a shard holds, on average
SAMPLE = 64  # one in so many bytes is looked at to find frequent short strings
PROBE = 1 << 12  # bytes looked at in one place
GROWTH = 4  # bytes of pieces for each byte of text, as neighbouring pieces overlap
NO_ID = np.iinfo(np.int64).max  # a null id comes after all others

SHARD_SCHEMA = "shard int, size int, data binary, ids binary, sums binary, starts binary, counts binary, marks binary"
COVER_SCHEMA = "id long, sum long, start int, end int"


def _marks(text: np.ndarray, length: int, heavy: list[np.ndarray]) -> np.ndarray:
    """For each string of `length` bytes, the least hash of any MARK bytes within it.

    Hashes in the first array of `heavy` give way to those of longer strings, and so on. A mark
    depends on nothing but the string, so equal strings have equal marks.
    """
    marks = np.empty(len(text) - length + 1, dtype=np.uint64)
    for i in range(0, len(marks), BLOCK):
        part = text[i : i + BLOCK + length - 1]
        found = _block_marks(part, length, MARK)
        for size, frequent in zip(((MARK + length) // 2, length), heavy):
            # Neighbours mostly have the same mark, so one of each run is looked up.
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            if (hit := np.isin(found[first], frequent)).any():
                at = np.repeat(hit, np.diff(np.append(first, len(found))))
                found[at] = _block_marks(part, length, size)[at]
        marks[i : i + BLOCK] = found
    return marks


def _block_marks(text: np.ndarray, length: int, mark: int) -> np.ndarray:
    h, size = text.astype(np.uint64) + np.uint64(1), 1
    factor = np.uint64(0x9E3779B97F4A7C15)
    while size < mark:
        step = min(size, mark - size)
        h = h[:-step] * factor + h[step:]
        h ^= h >> np.uint64(29)
        size += step
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    width, reach = length - size + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        h = np.minimum(h[:-step], h[step:])
        reach += step
    return h


def _groups(pieces: list[bytes]) -> np.ndarray:
    """A number for each piece, the same for equal ones."""
    known: dict[bytes, int] = {}
    return np.array([known.setdefault(p, len(known)) for p in pieces], dtype=np.int64)


def _least(ids: np.ndarray, groups: np.ndarray) -> np.ndarray:
    least = np.full(groups.max(initial=-1) + 1, NO_ID)
    np.minimum.at(least, groups, ids)
    return least


def _cover(ids, sums, starts, ends) -> pa.RecordBatch:
    """Covered stretches of documents, those that touch joined."""
    order = np.lexsort((starts, sums, ids))
    ids, sums, starts, ends = ids[order], sums[order], starts[order], ends[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (ids[1:] != ids[:-1]) | (sums[1:] != sums[:-1]) | (starts[1:] > ends[:-1])
    first = np.flatnonzero(new)
    ends = np.maximum.reduceat(ends, first) if len(first) else ends
    columns = (ids[first], sums[first], starts[first], ends)
    types = (np.int64, np.int64, np.int32, np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(c.astype(t)) for c, t in zip(columns, types)], ["id", "sum", "start", "end"]
    )


def _zip(data: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=5).compress(data, asbytes=True)


def _unzip(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, codec="zstd", asbytes=True)


def _pack(values: np.ndarray, kind: type) -> bytes:
    return _zip(values.astype(kind).tobytes())


def _pack_marks(marks: np.ndarray) -> bytes:
    """Three bytes of each mark: enough to rule out most pieces that match nothing."""
    return marks.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :3].tobytes()


def _unpack_marks(data: bytes) -> np.ndarray:
    marks = np.zeros((len(data) // 3, 4), dtype=np.uint8)
    marks[:, :3] = np.frombuffer(data, np.uint8).reshape(-1, 3)
    return marks.view("<u4").ravel()


def _unpack(data: bytes, count: int, kind: type) -> np.ndarray:
    size = count * np.dtype(kind).itemsize
    return np.frombuffer(_unzip(data, size), kind)


def _chunks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[list, list, list]]:
    """Documents of at least `length` bytes, in chunks: (ids, checksums, texts)."""
    ids, sums, texts, held = [], [], [], 0
    for batch in batches:
        for id, sum_, text in zip(*(batch.column(c) for c in ("id", "sum", "text"))):
            if len(data := text.as_py()) >= length:
                ids.append(id.as_py())
                sums.append(sum_.as_py())
                texts.append(data)
                held += len(data)
                if held >= CHUNK:
                    yield ids, sums, texts
                    ids, sums, texts, held = [], [], [], 0
    if texts:
        yield ids, sums, texts


def _weigh(
    batches: Iterator[pa.RecordBatch], length: int, heavy: list[np.ndarray], sample: int
) -> Iterator[pa.RecordBatch]:
    """The bytes of pieces that each mark has in a sample of the text."""
    for _, _, texts in _chunks(batches, length):
        text = np.frombuffer(b"".join(texts), np.uint8)
        parts = [text[i : i + PROBE + length - 1] for i in range(0, len(text) - length + 1, PROBE * sample)]
        marks = np.concatenate([_marks(p, length, heavy) for p in parts])
        first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
        sizes = np.diff(np.append(first, len(marks))) + length - 1
        found, group = np.unique(marks[first], return_inverse=True)
        held = np.bincount(group, weights=sizes).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(held)], ["mark", "held"])


def _cut(
    batches: Iterator[pa.RecordBatch], length: int, shards: int, heavy: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Cut texts into pieces and pack them by shard.

    Of equal pieces in a chunk, only those of the smallest id travel as text. The others are
    known to be repeats and travel as stretches, in rows without data.
    """
    for ids, sums, texts in _chunks(batches, length):
        data = b"".join(texts)
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        marks = _marks(np.frombuffer(data, np.uint8), length, heavy)
        # A piece starts where the mark changes, and at the start of a document.
        inside = np.ones(len(marks), dtype=bool)
        for end in ends[:-1].tolist():
            inside[end - length + 1 : end] = False
        new = inside.copy()
        new[1:] &= (marks[1:] != marks[:-1]) | ~inside[:-1]
        first = np.flatnonzero(new)
        owner = np.searchsorted(ends, first, side="right")
        stops = np.minimum(np.append(first[1:], len(marks)), ends[owner] - length + 1) + length - 1
        counts, mark = stops - first - length + 1, marks[first]
        del marks, inside, new  # they are as long as the text
        pieces = [data[a:b] for a, b in zip(first.tolist(), stops.tolist())]
        groups = _groups(pieces)
        id, sum_ = np.array(ids, dtype=np.int64)[owner], np.array(sums, dtype=np.int64)[owner]
        start = first - (ends - sizes)[owner]
        repeat = id > _least(id, groups)[groups]
        shard = (mark >> np.uint64(32)).astype(np.int64) % shards
        # Stretches known already go to any shard; together, as there are few once joined.
        known = _cover(id[repeat], sum_[repeat], start[repeat], start[repeat] + (stops - first)[repeat])
        order = np.flatnonzero(~repeat)
        order = order[np.argsort(shard[order], kind="stable")]
        bounds = np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1))
        rows = []
        for low, high in zip(bounds[:-1], bounds[1:]):
            part = order[low:high]
            blob = b"".join([pieces[i] for i in part.tolist()])
            rows.append((
                int(shard[part[0]]), len(blob), _zip(blob),
                _pack(np.diff(id[part], prepend=0), np.int64), _pack(sum_[part], np.int64), _pack(start[part], np.int32),
                _pack(counts[part], np.int32), _pack_marks(mark[part]),
            ))
        if known.num_rows:
            k = [c.to_numpy() for c in known.columns]
            rows.append((
                int(k[0][0] % shards), -1, b"", _pack(np.diff(k[0], prepend=0), np.int64), _pack(k[1], np.int64),
                _pack(k[2], np.int32), _pack(k[3], np.int32), bytes(3 * len(k[0])),
            ))
        names = ["shard", "size", "data", "ids", "sums", "starts", "counts", "marks"]
        types = [pa.int32(), pa.int32()] + [pa.binary()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _match(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Find repeats shard by shard; rows arrive sorted by shard."""
    shard, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["size"] < 0:
                n = len(row["marks"]) // 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.cumsum(_unpack(row["ids"], n, np.int64))),
                     pa.array(_unpack(row["sums"], n, np.int64)),
                     *(pa.array(_unpack(row[c], n, np.int32)) for c in ("starts", "counts"))],
                    ["id", "sum", "start", "end"],
                )
                continue
            if row["shard"] != shard and rows:
                yield from _repeats(rows, length)
                rows = []
            shard = row["shard"]
            rows.append(row)
    if rows:
        yield from _repeats(rows, length)


def _shared(marks: np.ndarray) -> np.ndarray:
    """Which entries have a mark that occurs more than once."""
    _, group, counts = np.unique(marks, return_inverse=True, return_counts=True)
    return counts[group] > 1


def _repeats(rows: list[dict], length: int) -> Iterator[pa.RecordBatch]:
    """The stretches of one shard's pieces that a smaller id holds too."""
    marks = np.concatenate([_unpack_marks(r["marks"]) for r in rows])
    shared = _shared(marks)
    pieces: list[bytes] = []
    kept, seen = [], 0
    for r in rows:
        n = len(r["marks"]) // 3
        id, sum_ = np.cumsum(_unpack(r["ids"], n, np.int64)), _unpack(r["sums"], n, np.int64)
        start, count = (_unpack(r[c], n, np.int32).astype(np.int64) for c in ("starts", "counts"))
        use = np.flatnonzero(shared[seen : seen + n])
        seen += n
        if len(use):
            data = _unzip(r["data"], r["size"])
            stop = np.cumsum(count + length - 1)
            begin = stop - count - length + 1
            pieces += [data[a:b] for a, b in zip(begin[use].tolist(), stop[use].tolist())]
            kept.append((id[use], sum_[use], start[use], count[use]))
    if not pieces:
        return
    id, sum_, start, count = (np.concatenate(c) for c in zip(*kept))
    groups = _groups(pieces)
    least = _least(id, groups)
    repeat = id > least[groups]
    found = [(id[repeat], sum_[repeat], start[repeat], start[repeat] + count[repeat] + length - 1)]

    # What is left: the first holder of each different piece. Those that may share a string are sorted.
    _, sample = np.unique(groups, return_index=True)
    rivals = sample[_shared(marks[shared][sample])]
    rivals = rivals[_rivals([pieces[i] for i in rivals.tolist()], length)]
    if len(rivals):
        own, low, high = _sorted_repeats([pieces[i] for i in rivals.tolist()], least[groups[rivals]], length)
        # Each holder of a piece gets the piece's stretches.
        hits = np.bincount(own, minlength=len(rivals))
        place = np.full(len(sample), -1)
        place[groups[rivals]] = np.arange(len(rivals))
        holders = np.flatnonzero(~repeat & (place[groups] >= 0))
        n = hits[place[groups[holders]]]
        first = (np.cumsum(hits) - hits)[place[groups[holders]]]
        hit = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        i = np.repeat(holders, n)
        found.append((id[i], sum_[i], start[i] + low[hit], start[i] + high[hit]))
    cover = _cover(*(np.concatenate(c) for c in zip(*found)))
    if cover.num_rows:
        yield cover


def _over_the_end(sizes: np.ndarray, length: int) -> np.ndarray:
    """Where, in pieces joined together, strings start that run over the end of their piece."""
    return (np.cumsum(sizes)[:, None] - np.arange(1, length)).ravel()


def _rivals(pieces: list[bytes], length: int) -> np.ndarray:
    """The pieces with a string whose hash another piece has too; the others can't match."""
    if not pieces:
        return np.zeros(0, dtype=np.int64)
    text, sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces])
    # Half of the hash, then the number of the piece: once sorted, equal hashes are neighbours.
    keys = np.repeat(np.arange(len(pieces), dtype=np.uint64), sizes)
    half = np.uint64(32)
    for i in range(0, len(text) - length + 1, BLOCK):
        hashes = _block_marks(text[i : i + BLOCK + length - 1], length, length)
        keys[i : i + len(hashes)] |= hashes >> half << half
    whole = np.ones(len(text), dtype=bool)
    whole[_over_the_end(sizes, length)] = False
    keys = np.sort(keys[whole])
    differ = keys[1:] ^ keys[:-1]
    at = np.flatnonzero((differ != 0) & (differ >> half == 0))
    rival = np.zeros(len(pieces), dtype=bool)
    for near in (at, at + 1):
        rival[(keys[near] & np.uint64(0xFFFFFFFF)).astype(np.int64)] = True
    return np.flatnonzero(rival)


def _sorted_repeats(
    pieces: list[bytes], owners: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches (piece, start, end) that a piece of a smaller owner holds too, in order."""
    data = b"".join(pieces)
    sizes = np.array([len(p) for p in pieces])
    offsets = np.cumsum(sizes) - sizes
    owner = np.repeat(owners, sizes)
    # A string that runs over the end of its piece belongs to nobody.
    over = _over_the_end(sizes, length)
    owner[over] = NO_ID
    covered = np.zeros(len(data), dtype=bool)
    held: list[np.ndarray] = []  # the last run of equal strings, which may go on in the next part

    def settle(run: np.ndarray, starts: np.ndarray) -> None:
        least = np.minimum.reduceat(owner[run], starts)
        covered[run] = owner[run] > np.repeat(least, np.diff(np.append(starts, len(run))))

    for part in sorted_suffixes(data, length):
        starts = np.flatnonzero(part["common"] < length)
        if not len(starts):
            held.append(part["at"])
            continue
        run = np.concatenate([*held, part["at"][: starts[0]]]) if held else part["at"][:0]
        if len(run):
            settle(run, np.zeros(1, dtype=np.int64))
        if starts[-1] > starts[0]:
            settle(part["at"][starts[0] : starts[-1]], starts[:-1] - starts[0])
        held = [part["at"][starts[-1] :]]
    if held:
        settle(np.concatenate(held), np.zeros(1, dtype=np.int64))
    covered[over] = False
    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
    low, high = edges[::2], edges[1::2]
    own = np.searchsorted(offsets, low, side="right") - 1
    return own, low - offsets[own], high - offsets[own] + length - 1


def _keyed(docs: DataFrame, id: str, text: str, columns: list[str]) -> DataFrame:
    """(doc, id, sum, text): sum tells apart the texts of a repeated id, and is 0 for others."""
    rows = docs.select(
        F.struct(*columns).alias("doc"),
        F.coalesce(F.col(id).cast("long"), F.lit(int(NO_ID))).alias("id"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )
    repeated = rows.groupBy("id").agg(F.count("*").alias("rows")).where("rows > 1")
    rows = rows.join(broadcast_if_small(materialize(repeated)), "id", "left")
    sum_ = F.when(F.col("rows").isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64("text"))
    return rows.select("doc", "id", sum_.alias("sum"), "text")


def _pieces(keyed: DataFrame, length: int) -> tuple[DataFrame, int]:
    """The packed pieces of all texts, and the number of shards that they are for.

    The sample only decides how texts are cut; what matches doesn't depend on it.
    """
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts, held = keyed.select("id", "sum", "text"), size * GROWTH
    heavy: list[np.ndarray] = []

    def weights() -> DataFrame:
        return texts.mapInArrow(partial(_weigh, length=length, heavy=heavy, sample=SAMPLE), "mark long, held long")

    while held > SHARD and len(heavy) < 2:
        sums = weights().groupBy("mark").agg(F.sum("held").alias("held"))
        found = sums.where(F.col("held") > SHARD // SAMPLE).select("mark").collect()
        if not found:
            break
        heavy = [*heavy, np.array([r["mark"] for r in found]).view(np.uint64)]
    if heavy:
        held = max(held, SAMPLE * (weights().agg(F.sum("held")).first()[0] or 0))
    shards = max(1, -(-held // SHARD))
    return texts.mapInArrow(partial(_cut, length=length, shards=shards, heavy=heavy), SHARD_SCHEMA), shards


def _stretches(keyed: DataFrame, length: int) -> DataFrame:
    """(id, sum, repeated): the stretches of each document that an earlier one holds."""
    pieces, shards = _pieces(keyed, length)
    by_shard = pieces.repartition(shards, "shard").sortWithinPartitions("shard")
    cover = by_shard.mapInArrow(partial(_match, length=length), COVER_SCHEMA)
    both = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")  # they travel as one number
    return cover.groupBy("id", "sum").agg(F.collect_list(both).alias("repeated"))


def _merged(repeated: pa.ListArray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches (row, start, end) of all texts in order, those that overlap or touch joined."""
    row = np.repeat(np.arange(len(repeated)), repeated.value_lengths().fill_null(0).to_numpy())
    both = repeated.flatten().to_numpy()
    # With the texts laid end to end, a gap between them, one pass does for all.
    offset = (np.cumsum(sizes + 1) - sizes - 1)[row]
    start, end = offset + (both >> 32), offset + (both & 0xFFFFFFFF)
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.ones(len(start), dtype=bool)
    new[1:] = start[1:] > end[:-1]
    last = np.append(new[1:], True)[: len(new)]
    return row[new], start[new] - offset[new], end[last] - offset[new]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's stretches and cut them out of its text."""
    for batch in batches:
        sizes = batch.column("size").to_numpy().astype(np.int64)
        row, start, end = _merged(batch.column("repeated"), sizes)
        bounds = np.searchsorted(row, np.arange(len(sizes) + 1))
        edges, texts = np.stack([start, end], axis=1).ravel().tolist(), []
        for data, size, a, b in zip(batch.column("text"), sizes.tolist(), bounds.tolist(), bounds[1:].tolist()):
            data, cuts = _unzip(data.as_py(), size), [0, *edges[2 * a : 2 * b], size]
            texts.append(b"".join([data[i:j] for i, j in zip(cuts[::2], cuts[1::2])]))
        pairs = pa.ListArray.from_arrays(
            pa.array(np.arange(len(row) + 1, dtype=np.int32) * 2), pa.array(edges, pa.int32())
        )
        removed = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pairs)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(texts, pa.binary()), removed], ["doc", "kept_bytes", "removed"]
        )


def _shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts for the shuffle."""
    for batch in batches:
        texts = batch.column("text")
        sizes = pa.array([len(t.as_py()) for t in texts], pa.int32())
        small = pa.array([_zip(t.as_py()) for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], small, sizes], [*batch.schema.names, "size"])


def remove_repeats(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    length: int = 50,
    columns: list[str] | None = None,
) -> DataFrame:
    """Add kept_bytes, the text without its repeated bytes, and removed, their stretches.

    A byte is repeated if it lies in a string of `length` bytes (20 at least) that also starts
    in an earlier document, one with a smaller id; a null id comes last. Strings are judged on
    the texts as given, overlaps count, and matches never cross documents. removed lists
    merged [start, end) byte offsets. Null and short texts lose nothing; rows of one id don't
    repeat each other. The added columns replace columns of those names. `columns` names those
    to return besides (all by default).
    """
    kept = [c for c in columns or docs.columns if c not in ("kept_bytes", "removed")]
    keyed = _keyed(docs, id, text, kept)
    schema = StructType([*keyed.schema.fields, StructField("size", IntegerType())])
    joined = keyed.mapInArrow(_shrink, schema).join(_stretches(keyed, length), ["id", "sum"], "left")
    stretches = ArrayType(ArrayType(IntegerType()))
    added = [StructField("kept_bytes", BinaryType()), StructField("removed", stretches)]
    rows = joined.select("doc", "text", "size", "repeated")
    return rows.mapInArrow(_remove, StructType([keyed.schema["doc"], *added])).select(
        "doc.*", "kept_bytes", "removed"
    )
