"""Identify the language of texts with a string kernel and Nystroem landmarks.

Two texts are as similar as the n-grams of one to three characters that both hold: a blended
spectrum kernel over presence, normalised by the number of n-grams of each. Kernel ridge
regression, one class against the rest, is fitted on the similarities to a few landmark texts.
N-grams are hashed to a fixed number of features. As the kernel is a product of presence
vectors, the landmarks' weights fold into one matrix, and a batch of texts is scored by
multiplying its presence matrix with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

FEATURES = 1 << 14  # hashed n-grams
LONGEST = 3  # characters of the longest n-gram
UNKNOWN = "und"  # of texts that are null or hold no letter
ROWS = 256  # texts multiplied at a time
_WORDS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # FEATURES x labels
    bias: np.ndarray


def presence(text: str | None) -> np.ndarray | None:
    """Which hashed n-grams a whole text holds; None if it has no letter.

    Only letters count, lower-cased; whatever stands between words counts as one space.
    """
    words = " ".join(_WORDS.findall((text or "").lower()))
    if not any(c.isalpha() for c in words):
        return None
    codes = np.frombuffer(f" {words} ".encode("utf-32-le"), dtype="<u4")
    found, gram = np.zeros(FEATURES, dtype=bool), np.zeros(len(codes), dtype=np.uint32)
    for n in range(1, LONGEST + 1):
        gram = (gram[: len(codes) - n + 1] + codes[n - 1 :]) * np.uint32(0x9E3779B1)
        found[(gram ^ (gram >> 15)) % FEATURES] = True
    return found


def _presence_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [presence(t.as_py()) for t in batch.column("text")]
        bits = pa.array([None if x is None else np.packbits(x).tobytes() for x in found], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("label"), bits], ["label", "bits"])


def _unit_rows(packed: np.ndarray) -> np.ndarray:
    """Rows of packed presence bits as vectors of length 1."""
    x = np.unpackbits(packed, axis=1).astype(np.float32)
    x /= np.sqrt(x.sum(axis=1, keepdims=True))
    return x


def fit(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    sample: int = 4000,
    landmarks: int = 400,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Fit on about `sample` labelled texts, shared evenly among the labels.

    Rows without a label or a letter are ignored. Rows are drawn by a hash of their id, so
    reruns agree. The model has no label if no row is usable; it then knows no language.
    The drawn texts reach the driver as packed bits (2 KB each) and are unpacked in blocks.
    """
    draw = F.pmod(F.xxhash64(F.col(id), F.lit(7)), F.lit(1 << 20)) / float(1 << 20)
    rows = docs.select(F.col(label).alias("label"), F.col(text).alias("text"), draw.alias("draw")).where(
        "label is not null and text is not null"
    )
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    each = sample / len(counts)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, each / n))])
    drawn = rows.where(F.col("draw") < share[F.col("label")])
    got = drawn.mapInArrow(_presence_bits, "label string, bits binary").dropna().collect()
    got.sort(key=lambda r: (r["label"], bytes(r["bits"])))
    labels = sorted({r["label"] for r in got})
    if not labels:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    packed = np.array([np.frombuffer(r["bits"], np.uint8) for r in got])
    y = np.array([[1.0 if r["label"] == k else -1.0 for k in labels] for r in got])
    marks = _unit_rows(packed[np.random.default_rng(0).permutation(len(packed))[:landmarks]])
    # Nystroem features: similarities to the landmarks, whitened by those among the landmarks.
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    use = values > 1e-6 * values[-1]
    whiten = vectors[:, use] / np.sqrt(values[use])
    blocks = [packed[i : i + ROWS] for i in range(0, len(packed), ROWS)]
    z = np.concatenate([_unit_rows(b) @ marks.T for b in blocks]) @ whiten
    centre, mean = z.mean(axis=0), y.mean(axis=0)
    gram = (z - centre).T @ (z - centre) + ridge * len(z) * np.eye(z.shape[1])
    alpha = np.linalg.solve(gram, (z - centre).T @ (y - mean))
    weights = marks.T @ (whiten @ alpha).astype(np.float32)
    return LanguageModel(labels, weights, mean - centre @ alpha)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to each row; these replace columns of those names.

    Only the text is looked at, all of it. Texts that are null or hold no letter, and all
    texts if the model knows no language, get `und` and score 0.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index(text)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for start in range(0, batch.num_rows, ROWS):
                part = batch.column(at).slice(start, ROWS)
                found = [presence(t.as_py()) if model.labels else None for t in part]
                known = np.array([x is not None for x in found])
                best, score = np.zeros(len(found), int), np.zeros(len(found))
                if known.any():
                    x = np.array([f for f in found if f is not None], dtype=np.float32)
                    margins = x @ model.weights / np.sqrt(x.sum(axis=1, keepdims=True)) + model.bias
                    best[known] = margins.argmax(axis=1)
                    score[known] = np.clip((margins.max(axis=1) + 1) / 2, 0, 1)
                names += [model.labels[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores += score.tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(label, StructType([*docs.schema.fields, *added]))


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Drop the rows whose text is in no language at all; the columns stay as they are.

    If the model knows no language, every text with a letter stays.
    """
    if not model.labels:
        at = docs.columns.index(text)

        def lettered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [any(map(str.isalpha, t.as_py() or "")) for t in batch.column(at)]
                yield batch.filter(pa.array(found, pa.bool_()))

        return docs.mapInArrow(lettered, docs.schema)
    name = "_text"
    while name in docs.columns:
        name += "_"
    marked = docs.select(F.struct("*").alias("doc"), F.col(text).alias(name))
    return predict(marked, model, name).where(F.col("lang_pred") != UNKNOWN).select("doc.*")
