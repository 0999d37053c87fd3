"""Score texts for toxicity with a learned lexicon, matched fuzzily and weighed by context.

The lexicon comes from labelled texts: words, and stems that many words share, found almost
only in toxic ones. Its terms form a trie. A Levenshtein automaton runs over that trie, so a
word is compared with all terms at once and misspelled terms are caught too. The hits of a
text are then counted by context: in quotation marks or not, and how dense they are within a
window of words. A logistic regression turns the counts into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

STEMS = range(4, 8)  # letters of a stem
WINDOW = 50  # words within which hits count as dense
REMEMBERED = 500_000  # words whose match a task remembers at a time
FEATURES = 6
_TOKENS = re.compile(r"[^\W_]+")
# A quotation ends where the next one opens, so that unclosed marks cost no search to the end.
_QUOTED = re.compile(r'"[^"\n]*"|“[^“”\n]*”|«[^«»\n]*»|„[^„“”\n]*[“”]')


def _errors_allowed(term: str) -> int:
    """Misspelled letters that still count as the term; a stem ends in * and allows none."""
    return 0 if term.endswith("*") or len(term) < 5 else 1 if len(term) < 9 else 2


class FuzzyLexicon(dict):
    """word -> its fewest errors against any term, or None. Works words out when first asked.

    Automaton states are sets of (trie node, errors so far) and are built when first reached.
    """

    def __init__(self, terms: list[str], known: frozenset[str] = frozenset()):
        super().__init__()
        self.known = known  # words that resemble a term but mean something else
        self.children: list[dict[str, int]] = [{}]
        self.allowed, self.ends, self.stems = [0], {}, set()
        for term in terms:
            node, errors = 0, _errors_allowed(term)
            for c in term.rstrip("*"):
                self.allowed[node] = max(self.allowed[node], errors)
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                node = self.children[node][c]
            self.allowed[node] = max(self.allowed[node], errors)
            if term.endswith("*"):
                self.stems.add(node)
            else:
                self.ends[node] = errors
        self.letters = {c for node in self.children for c in node}
        self.moves: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._close({0: 0})

    def _close(self, state: dict[int, int]) -> frozenset:
        """Add the nodes reached by leaving out letters of a term."""
        todo = list(state.items())
        while todo:
            node, errors = todo.pop()
            for child in self.children[node].values():
                if errors + 1 <= self.allowed[child] and errors + 1 < state.get(child, 99):
                    state[child] = errors + 1
                    todo.append((child, errors + 1))
        return frozenset(state.items())

    def _move(self, state: frozenset, letter: str) -> frozenset:
        after: dict[int, int] = {}
        for node, errors in state:
            options = [(node, errors + 1)]
            options += [(n, errors + (c != letter)) for c, n in self.children[node].items()]
            for n, e in options:
                if e <= self.allowed[n] and e < after.get(n, 99):
                    after[n] = e
        return self._close(after)

    def __missing__(self, word: str) -> int | None:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = self._match(word)
        return found

    def _match(self, word: str) -> int | None:
        state = self.start
        for c in word:
            key = (state, c if c in self.letters else "")
            if (after := self.moves.get(key)) is None:
                after = self.moves[key] = self._move(*key)
            if not after:
                return None
            state = after
            if self.stems and any(n in self.stems and not e for n, e in state):
                return 0
        found = [e for n, e in state if e <= self.ends.get(n, -1)]
        return None if not found or (min(found) and word in self.known) else min(found)


def context_features(text: str | None, lexicon: FuzzyLexicon) -> list[float]:
    """What the regression looks at: counts of plain, misspelled and quoted hits, and density."""
    text = (text or "").lower()
    words = _TOKENS.findall(text)
    hits = [(i, w, e) for i, w in enumerate(words) if (e := lexicon[w]) is not None]
    if not hits:
        return [0.0] * FEATURES
    quoted: Counter[str] = Counter()
    for part in _QUOTED.findall(text):
        quoted.update(w for w in _TOKENS.findall(part) if lexicon[w] is not None)
    hit = Counter(w for _, w, _ in hits)
    cited = sum(min(n, hit[w]) for w, n in quoted.items())
    exact = sum(not e for _, _, e in hits)
    densest, first = 0, 0
    for last, (i, _, _) in enumerate(hits):
        while i - hits[first][0] >= WINDOW:
            first += 1
        densest = max(densest, last - first + 1)
    counts = (exact, len(hits) - exact, cited, densest, len({w for _, w, _ in hits}))
    return [*np.log1p(counts).tolist(), float(exact > 0)]


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray  # of the features, then the constant
    known: frozenset[str] = field(default_factory=frozenset)

    def lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(self.terms, self.known)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word and stem is found."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label")):
            words = set(_TOKENS.findall(text.as_py().lower()))
            stems = {w[:n] + "*" for w in words for n in STEMS if len(w) >= n}
            counts[not label.as_py()].update(words | stems)
    terms = list(counts[0])  # a term without a toxic text is never chosen, but others' counts add up
    terms += [t for t in counts[1] if t not in counts[0]]
    yield pa.RecordBatch.from_pydict(
        {"term": pa.array(terms, pa.string()),
         "toxic": pa.array([counts[0][t] for t in terms], pa.int64()),
         "clean": pa.array([counts[1][t] for t in terms], pa.int64())}
    )


def _choose_terms(found: dict[str, int]) -> list[str]:
    """Whole words, and a stem where no single word accounts for most of its texts."""
    chosen: list[str] = []
    best: Counter[str] = Counter()
    for term, n in found.items():
        if not term.endswith("*"):
            for size in STEMS:
                best[term[:size] + "*"] = max(best[term[:size] + "*"], n)
    stems = {t for t, n in found.items() if t.endswith("*") and n >= 1.5 * best[t]}
    for term in sorted(found, key=lambda t: (len(t.rstrip("*")), t)):
        covered = any(term[:size] + "*" in stems for size in STEMS if size < len(term.rstrip("*")))
        if not covered and (term in stems if term.endswith("*") else term[: len(term)] + "*" not in stems):
            chosen.append(term)
    return chosen


def fit(
    docs: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 20_000
) -> ToxicityModel:
    """Learn terms and weights from about `sample` labelled texts (label 1: toxic, 0: not).

    Rows are drawn by a hash of their id, so reruns agree; equal texts count once. Rows without
    a label or text are ignored. If either label is missing, every text scores the share of
    toxic ones (0 without any labels).
    """
    rows = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    total = rows.count()
    draw = F.pmod(F.xxhash64(F.col(id), F.lit(11)), F.lit(1 << 20)) / float(1 << 20)
    drawn = (
        rows.where(draw < F.lit(min(1.0, sample / max(total, 1))))
        .select(F.col(text).alias("text"), (F.col(label) == 1).alias("label"))
        .dropDuplicates(["text"])
        .withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))
        .persist()
    )
    sizes = {r["label"]: r["count"] for r in drawn.groupBy("label").count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not clean:
        share = toxic / max(toxic + clean, 1)
        odds = np.log((share + 1e-9) / (1 - share + 1e-9))
        return ToxicityModel([], np.array([0.0] * FEATURES + [odds]))
    counts = (
        drawn.select("text", "label").mapInArrow(_count_terms, "term string, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        # At least 2 % of the toxic texts, and 50 times as common there as among the clean ones.
        .where(F.col("toxic") >= max(3, 0.02 * toxic))
        .where(F.col("toxic") / toxic >= 50 * F.col("clean") / clean)
    )
    terms = _choose_terms({r["term"]: r["toxic"] for r in counts.collect()})

    # Look-alikes in half of the clean texts are words of their own; the other half tests that.
    def look_alikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            words = {w for t in batch.column("text") for w in _TOKENS.findall(t.as_py().lower())}
            found = [w for w in words if lexicon[w]]
            yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string())})

    half = drawn.where("half = 0 and not label").select("text")
    known = frozenset(r["word"] for r in half.mapInArrow(look_alikes, "word string").distinct().collect())
    model = ToxicityModel(terms, np.zeros(FEATURES + 1), known)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = model.lexicon()
        for batch in batches:
            rows = [context_features(t.as_py(), lexicon) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(rows, pa.list_(pa.float64()))], ["label", "x"]
            )

    test = drawn.where("half = 1 or label").select("text", "label")
    got = test.mapInArrow(examples, "label boolean, x array<double>").collect()
    drawn.unpersist()
    x = np.array([[*r["x"], 1.0] for r in got])
    y = np.array([float(r["label"]) for r in got])
    return ToxicityModel(terms, _logistic(x, y, np.where(y == 1, 1.0, 2.0)), known)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[-1, -1] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - penalty @ w
        step = np.linalg.solve((x.T * (weight * p * (1 - p) + 1e-9)) @ x + penalty, slope)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add score (0 to 1, higher is likelier toxic), from the whole text and nothing else.

    Null and empty texts get the score of a text without hits. A column named score is
    replaced.
    """
    docs = docs.drop("score")
    at = docs.columns.index(text)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = model.lexicon()
        for batch in batches:
            x = [[*context_features(t.as_py(), lexicon), 1.0] for t in batch.column(at)]
            x = np.array(x).reshape(-1, FEATURES + 1)
            values = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(values)], [*batch.schema.names, "score"]
            )

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
