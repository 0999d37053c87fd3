"""Find passages of benchmark items in documents by a prefix-filtered join of word shingles.

Each item is cut into windows of consecutive words. A document can hold a window only if it
holds every shingle of it, so one is enough to join on: the rarest in the whole corpus. Where
a document has that shingle, the window's place follows; it is dropped if it would start
before the text or end after it, and otherwise compared word by word.

The benchmark is the query set. It is matched in blocks of a bounded number of windows, each
against all documents as they stream by, so documents are never shuffled.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

SHINGLE = 3  # words of a shingle; shorter windows are one shingle
BLOCK = 100_000  # windows sent to the tasks at a time
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

Words = tuple[bytes, ...]


def words_of(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text, A-Z lower-cased: runs of a-z, 0-9 and characters beyond ASCII."""
    return WORD.findall((text or b"").lower())


def _shingles(words: list[bytes] | Words, size: int) -> Iterator[Words]:
    return zip(*(words[i:] for i in range(size)))


def _windows(text: bytes | None, size: int) -> Iterator[Words]:
    words = words_of(text)
    return _shingles(words, min(size, len(words))) if words else iter(())


def _count(docs: DataFrame, wanted: set[Words]) -> dict[Words, int]:
    """How often the whole corpus holds each wanted shingle."""
    number = {s: i for i, s in enumerate(sorted(wanted))}
    lengths = sorted({len(s) for s in wanted})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[Words] = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                for n in lengths:
                    seen.update(filter(number.__contains__, _shingles(words, n)))
        yield pa.RecordBatch.from_pydict(
            {"shingle": pa.array([number[s] for s in seen], pa.int64()),
             "n": pa.array(list(seen.values()), pa.int64())}
        )

    sums = docs.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    by_number = {r["shingle"]: r["n"] for r in sums.collect()}
    return {s: by_number.get(i, 0) for s, i in number.items()}


def _index(windows: dict[Words, list], rarity: dict[Words, int]) -> dict[int, dict[Words, list]]:
    """For each shingle length: shingle -> (offset in the window, window, its items)."""
    index: dict[int, dict[Words, list]] = defaultdict(lambda: defaultdict(list))
    for window, items in windows.items():
        n = min(SHINGLE, len(window))
        at, rarest = min(
            enumerate(_shingles(window, n)), key=lambda s: (rarity[s[1]], s[1], s[0])
        )
        if rarity[rarest]:  # else no document can hold the window
            index[n][rarest].append((at, window, items))
    return {n: dict(by) for n, by in index.items()}


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """Add n_words, n_hit, items and spans to each document.

    A window is `window` consecutive words of an item, or all words of a shorter one. n_hit
    counts the document's words inside occurrences of windows, items lists the ids of the items
    they come from (sorted, without null), and spans lists the occurrences as merged
    [first word, end word] pairs. Null and empty texts have no words; empty items match
    nothing. The added columns replace columns of those names.
    """
    items = (
        benchmark.select(F.col(item_id).alias("id"), F.col(item_text).cast("binary").alias("text"))
        .orderBy("id", "text").toLocalIterator()
    )
    blocks: list[dict[Words, list]] = [{}]
    for item in items:
        for words in _windows(item["text"] and bytes(item["text"]), window):
            if len(blocks[-1]) >= BLOCK:
                blocks.append({})
            blocks[-1].setdefault(words, []).append(item["id"])
    id_type = benchmark.schema[item_id].dataType
    added = [
        StructField("n_words", LongType()),
        StructField("items", ArrayType(id_type)),
        StructField("spans", ArrayType(ArrayType(LongType()))),
    ]
    docs = docs.drop("n_words", "n_hit", "items", "spans")
    found = docs.select(
        F.struct("*").alias("doc"),
        F.col(text).cast("binary").alias("text"),
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in added),
    )
    texts = docs.select(F.col(text).cast("binary"))
    for windows in blocks:
        wanted = {s for w in windows for s in _shingles(w, min(SHINGLE, len(w)))}
        index = _index(windows, _count(texts, wanted)) if wanted else {}
        found = found.mapInArrow(_matcher(index), found.schema)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc.*", "n_words", hit.alias("n_hit"), "items", "spans")


def _matcher(index: dict[int, dict[Words, list]]):
    """A task that adds the occurrences of one block's windows to what earlier blocks found."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, items, spans = [], [], []
            old = zip(batch.column("text"), batch.column("items"), batch.column("spans"))
            for text, known, before in old:
                words = words_of(text.as_py())
                ids, places = set(known.as_py() or ()), before.as_py() or []
                for n, by in index.items():
                    hits = [(i, s) for i, s in enumerate(_shingles(words, n)) if s in by]
                    for i, shingle in hits:
                        for at, window, of in by[shingle]:
                            start, end = i - at, i - at + len(window)
                            if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                                places.append([start, end])
                                ids.update(x for x in of if x is not None)
                counts.append(len(words))
                items.append(sorted(ids))
                spans.append(_merge(places))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("text"), pa.array(counts, pa.int64()),
                 pa.array(items, batch.schema.field("items").type),
                 pa.array(spans, batch.schema.field("spans").type)],
                schema=batch.schema,
            )

    return match


def _merge(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged


def drop_leaked(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Keep the documents that hold no window of any benchmark item, with their own columns."""
    marked = find_leaks(docs.select(F.struct("*").alias("doc"), "text"), benchmark, **options)
    return marked.where("n_hit = 0").select("doc.*")
