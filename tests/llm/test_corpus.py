"""The corpus operators against brute force, on small made-up rows that include odd ones."""

import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from layercake.llm import (
    decontamination,
    embeddings,
    induced_sort,
    language,
    main_text,
    mixing,
    personal_data,
    repeated_passages,
    sharding,
    simhash,
    toxicity,
)
from layercake.llm.common import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, size string, copies string"
WORDS = "red blue green stone river cloud seven lamp otter pine wind glass moss fern".split()


def made_up_texts():
    """Random sentences, copies, near copies, shared passages and odd texts."""
    draw = random.Random(5)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(1, 60))) for _ in range(40)]
    texts += texts[:6] + [t + " end" for t in texts[:6]] + [texts[7] + " " + texts[9]]
    return texts + [None, "", "   ", "é" * 70, "é" * 60, "a" * 3000, "123 456"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}", "x", "y") for i, t in enumerate(made_up_texts())]
    rows += [rows[3], (None, "no id at all", None, None, None, None), (4, "other text", "en", None, "", "")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_chain_and_a_loop(spark):
    links = [(i, i + 1) for i in range(9)] + [(20, 21), (21, 22), (22, 20), (5, 5), (None, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 10)} | {(21, 20), (22, 20)}


def test_simhash_finds_every_pair_within_the_radius(docs, empty):
    got = simhash.simhash_groups(docs, radius=6).collect()
    rows = [(r.doc_id, simhash.fingerprint((r.text or "").encode())) for r in docs.collect()]
    bits = [v & (1 << 64) - 1 for _, v in rows]
    near = np.array([[(a ^ b).bit_count() <= 6 for b in bits] for a in bits])
    group = np.array([1 << 60 if i is None else i for i, _ in rows])
    place = np.arange(len(rows))
    for _ in rows:
        group = np.where(near, group[None, :], 1 << 60).min(axis=1)
        place = np.where(near, place[None, :], len(rows)).min(axis=1)
    want = sorted((str(i), f"{v & (1 << 64) - 1:016x}", str(g)) for (i, v), g in zip(rows, group.tolist()))
    assert sorted((str(r[0]), r[1], str(1 << 60 if r[2] is None else r[2])) for r in got) == want
    kept = simhash.drop_near_duplicates(docs, radius=6)
    assert kept.columns == docs.columns and kept.count() == len(set(place.tolist()))
    assert simhash.simhash_groups(empty).count() == 0


def test_fingerprints_that_differ_in_their_highest_bit_are_linked():
    base = 0x0123456789ABCDE0
    near, far = base ^ (1 << 63 | 1), base ^ (15 << 60 | 6)  # 2 and 6 bits from base
    block = [[v - (1 << 64) if v >> 63 else v for v in (base, near, far)]]
    pairs = pa.RecordBatch.from_pydict({"left": block, "right": block})
    links = [set(r.values()) for found in simhash._compare([pairs], 3) for r in found.to_pylist()]
    assert links == [set(block[0][:2])]


def test_leaks_match_a_direct_search(spark, docs, empty):
    texts = made_up_texts()
    items = [(1, texts[2]), (2, "stone river"), (3, None), (4, ""), (5, texts[2]), (6, texts[20][5:90])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_leaks(docs, bench, window=5)
    for row in got.collect():
        words = re.findall("[a-z0-9é]+", row.text or "")
        hit, found = set(), set()
        for item, text in items:
            own = re.findall("[a-z0-9é]+", text or "")
            n = min(5, len(own))
            for k in range(len(own) - n + 1 if own else 0):
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == own[k : k + n]:
                        hit.update(range(at, at + n))
                        found.add(item)
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))
    assert decontamination.find_leaks(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.drop_leaked(empty, bench).columns == empty.columns


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        taken = sum(r["size"] * r.copies for r in own)
        assert abs(taken - own[0].target) <= max(r["size"] for r in own)
        assert max(r.copies for r in own) <= 2
    total = sum(r["size"] for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)
    assert mixing.take_mix(docs).columns == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_mix_targets_follow_the_weights(spark):
    rows = [(i, "w " * 50, "en", s) for i, s in enumerate("a" * 40 + "b" * 40 + "c" * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {r.source: r.target for r in mixing.mix_sources(docs, share=0.5).collect()}
    assert targets == pytest.approx({"a": 1500.0, "b": 500.0, "c": 1000.0})


def test_mix_takes_documents_by_their_own_chances(spark):
    """Half of a source is taken; preferences 1, 2 and 8 give chances 1/4, 1/2 and 1.

    The eights are certain: they are at their limit, and the others share what is left.
    """
    likes = [1.0, 2.0, 8.0, 2.0] * 1000 + [None, float("nan"), -1.0, 0.0] * 250
    rows = [(i, "one two three", "s", like) for i, like in enumerate(likes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, liked double")
    mixed = mixing.mix_sources(docs, share=0.5, preference="liked").collect()
    assert sum(r.copies for r in mixed) == 2500
    taken = {}
    for r in mixed:
        like = r.liked if r.liked in (2.0, 8.0) else 1.0
        taken.setdefault(like, []).append(r.copies)
    share = {like: sum(copies) / len(copies) for like, copies in taken.items()}
    # 2500 documents = 1000 eights + factor * (2000 * 1 + 2000 * 2)
    assert share[8.0] == 1
    assert share[1.0] == pytest.approx(0.25, abs=0.04)
    assert share[2.0] == pytest.approx(0.5, abs=0.04)


def test_shards_are_even_and_keep_equal_texts_together(docs, empty):
    rows = sharding.shard_by_size(docs, shards=4).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert len({(r.text or "", r.shard) for r in rows}) == len({r.text or "" for r in rows})
    assert sharding.shard_by_size(empty, shards=4).count() == 0


def test_best_fit_takes_the_tightest_bin():
    draw = random.Random(2)
    sizes = [draw.randint(1, 60) for _ in range(300)]
    got, rooms, want = sharding.best_fit_decreasing(sizes, 100), [], [0] * 300
    for i in sorted(range(300), key=lambda i: (-sizes[i], i)):
        fits = [(room, b) for b, room in enumerate(rooms) if room >= sizes[i]]
        b = min(fits)[1] if fits else len(rooms)
        rooms += [] if fits else [100]
        rooms[b] -= sizes[i]
        want[i] = b
    assert got == want


def test_languages_are_told_apart(spark, docs, empty):
    draw, rows = random.Random(3), []
    for lang, letters in (("aa", "abcd"), ("bb", "cdef"), ("cc", "efgh")):
        rows += [(len(rows) + i, " ".join("".join(draw.choices(letters, k=5)) for _ in range(20)), lang) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(table.where("doc_id % 2 = 0"))
    scored = language.predict(table, model)
    assert scored.where("doc_id % 2 = 1 and lang <> lang_pred").count() == 0
    odd = {r.text: r.lang_pred for r in language.predict(docs, model).collect()}
    assert odd[None] == odd[""] == odd["123 456"] == "und" and odd["other text"] != "und"
    assert language.predict(docs, language.fit(empty)).where("lang_pred <> 'und'").count() == 0


def test_texts_with_letters_stay_when_no_language_is_known(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(unlabelled, language.fit(unlabelled))
    want = [r for r in unlabelled.collect() if re.search("[a-zé]", r.text or "")]
    assert sorted(map(str, kept.collect())) == sorted(map(str, want)) and kept.columns == docs.columns


def test_lexicon_matches_like_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    terms = ["lamp", "otter", "waterfall", "stones"]  # allow 0, 1, 2 and 1 errors
    lexicon, draw = toxicity.FuzzyLexicon(terms), random.Random(4)
    for _ in range(2000):
        word = list(draw.choice(terms))
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(word) + 1)
            word[at : at + draw.randint(0, 1)] = draw.choice(["", "o", "t", "z"])
            word = word or ["z"]
        word = "".join(word)
        fits = [d for t, n in zip(terms, (0, 1, 2, 1)) if (d := distance(word, t)) <= n]
        assert lexicon[word] == (min(fits) if fits else None), word
    assert toxicity.FuzzyLexicon(["ott*"])["otters"] == 0


def test_toxicity_without_labels_and_with_odd_texts(docs):
    labelled = docs.withColumn("toxic", F.lit(None).cast("int"))
    scores = toxicity.score(docs, toxicity.fit(labelled)).collect()
    assert all(0 <= r.score < 0.01 for r in scores) and len(scores) == docs.count()


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = (
        '<body><div id="menu">Home</div><div class="post-{0}"><h2>T &amp; x</h2><ul><li>one<li>two</ul>'
        '<p>long   text {0}<br>b<div class="comments"><p>no</div></div><script>1<2</script><footer>f</footer>'
    )
    rows = [(1, "http://a.b/1", page.format(1)), (2, "http://a.b/2", page.format(2)), (3, None, None), (4, "x", "")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    texts = {r.page_id: r.main_text for r in found.collect()}
    assert texts == {1: "T & x\none\ntwo\nlong text 1 b", 2: "T & x\none\ntwo\nlong text 2 b", 3: "", 4: ""}


def test_main_text_keeps_headlines_outside_the_body_of_long_articles(spark):
    page = "<body><nav>n</nav><article><h1>Title {0}</h1><div class=body><p>{1}</div></article>"
    long = " ".join(["word"] * 2000)
    rows = [(f"http://a.b/{i}", page.format(i, long)) for i in range(3)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "url string, html string"))
    assert sorted(r.main_text for r in found.collect()) == [f"Title {i}\n{long}" for i in range(3)]
    assert main_text.article(rows[0][1], None) == f"Title 0\n{long}"


def test_wrappers_named_like_asides_keep_their_article():
    story = "<h1>Title</h1><p>a story of some length that is the page's text</p>"
    comments = "<div class=comments>" + "<div class=comment><p>a short reply to it</p></div>" * 9 + "</div>"
    side = "<div class=sidebar><p>more to read</p></div>"
    want = "Title\na story of some length that is the page's text"
    for page in (
        f"<div class='content-sidebar-wrap'><article>{story}</article>{side}</div>",
        f"<div class='main has-sidebar'><div>{story}</div>{side}</div>",
        f"<html class='no-ads'><body><div>{story}</div>{side}",
        f"<div class='has-sidebar'><div>{story}</div>{comments}</div>",
        f"<article>{story}</article><div class=ad>{'an offer ' * 50}</div>",
    ):
        assert "\n".join(text for _, text, _ in main_text.blocks(page)) == want, page


def test_suffixes_are_in_order_with_their_common_prefixes(monkeypatch):
    monkeypatch.setattr(induced_sort, "BUFFER", 5)  # so that queues move to disk
    draw = random.Random(1)
    for _ in range(200):
        text = bytes(draw.choices(b"ab ", k=draw.randint(0, 40)))
        got = [(int(e["at"]), int(e["common"])) for p in induced_sort.sorted_suffixes(text, 6) for e in p]
        heads = [text[i : i + 6] for i, _ in got]
        assert heads == sorted(heads) and len(set(got)) == len(text)
        for a, b, (_, common) in zip(heads, heads[1:], got[1:]):
            assert a[:common] == b[:common] and a[common : common + 1] != b[common : common + 1] or a == b


def test_repeats_match_a_direct_search(docs, empty):
    rows = [(1 << 62 if r.doc_id is None else r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    first: dict[bytes, int] = {}
    for id, text in rows:
        for k in range(len(text) - 49):
            first[text[k : k + 50]] = min(id, first.get(text[k : k + 50], id))
    want = []
    for id, text in rows:
        gone = {p for k in range(len(text) - 49) if first[text[k : k + 50]] < id for p in range(k, k + 50)}
        kept = bytes(c for p, c in enumerate(text) if p not in gone)
        want.append((id, hashlib.sha256(kept).hexdigest()))
    got = repeated_passages.remove_repeats(docs).collect()
    assert sorted((1 << 62 if r.doc_id is None else r.doc_id, hashlib.sha256(r.kept_bytes).hexdigest()) for r in got) == sorted(want)
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_a_frequent_phrase_does_not_fill_one_shard(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD", 1 << 17)
    monkeypatch.setattr(repeated_passages, "SAMPLE", 1)
    draw = random.Random(6)
    around = ["".join(draw.choices("abcdefghij ", k=60)) for _ in range(6000)]
    texts = [f"{a}a phrase that is in every text{b}" for a, b in zip(around[::2], around[1::2])]
    texts += [t[30:110] for t in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    keyed = repeated_passages._keyed(docs, "doc_id", "text", ["doc_id"])
    pieces, shards = repeated_passages._pieces(keyed, 50)
    held = [r[1] for r in pieces.where("size > 0").groupBy("shard").agg(F.sum("size")).collect()]
    assert max(held) < 2 * sum(held) / shards
    kept = {r.doc_id: bytes(r.kept_bytes).decode() for r in repeated_passages.remove_repeats(docs).collect()}
    assert kept == {i: t if i < 3000 else "" for i, t in enumerate(texts)}


def test_only_pieces_that_may_repeat_are_sorted(monkeypatch):
    draw = random.Random(7)
    around = ["".join(draw.choices("abcdefghij ", k=60)) for _ in range(2000)]
    texts = [f"{a}a phrase that is in every text{b}" for a, b in zip(around[::2], around[1::2])]
    texts.append("x" * 30 + texts[5][20:120])
    columns = [pa.array(range(len(texts))), pa.array([0] * len(texts)), pa.array([t.encode() for t in texts])]
    batch = pa.RecordBatch.from_arrays(columns, ["id", "sum", "text"])
    rows = [r for b in repeated_passages._cut(iter([batch]), 50, 1, []) for r in b.to_pylist() if r["size"] > 0]
    in_order, held = repeated_passages.sorted_suffixes, []

    def watched(data, depth):
        held.append(len(data))
        return in_order(data, depth)

    monkeypatch.setattr(repeated_passages, "sorted_suffixes", watched)
    found = [r for b in repeated_passages._repeats(rows, 50) for r in b.to_pylist()]
    assert found == [{"id": 1000, "sum": 0, "start": 30, "end": 130}]
    assert 0 < sum(held) < 2000


def test_texts_without_ids_lose_only_what_they_repeat(spark):
    repeated = "a passage that an earlier document already holds, word for word: "
    own = "this text repeats nothing, so that it has to stay as it was given: "
    # The numbers are chosen so that both texts have the same 32-bit hash.
    rows = [(1, repeated), (None, repeated + "3580"), (None, own + "155471")]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {bytes(r.kept_bytes).decode() for r in got.collect()} == {repeated, "3580", own + "155471"}


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 16))
    x = np.concatenate([x, x[:20] + rng.normal(size=(20, 16)) * 0.05, x[:5], 2 * x[:3]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: r.n_links for r in embeddings.embedding_groups(table).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    want = ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist() + [0] * 5
    assert got == dict(enumerate(want))


def test_personal_data_spans(spark, docs):
    # Addresses and numbers are made up.
    texts = ["a@b.cc_x@d.ee é a@b..c", "1.2.3.4.5.6.7.8 1.2.3.400", "+1 (222) 333-4444 )", "4111 1111-1111 1111", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = personal_data.find_personal_data(table, personal_data.fit(docs)).collect()
    spans = {r.doc_id: [r.text[s.start : s.end] for s in r.found] for r in found if r.text}
    assert spans == {
        0: ["a@b.cc", "_x@d.ee"],
        1: ["1.2.3.4", "5.6.7.8"],
        2: ["+1 (222) 333-4444"],
        3: ["4111 1111-1111 1111"],
    }


def test_headlines_and_sections_named_like_asides_stay_in_articles():
    story = "<p>a story of some length that is the page's text</p>"
    text = "a story of some length that is the page's text"
    replies = "<div class=comment><p>a reply that is rather longer than the post itself</p></div>" * 9
    links = "<div class=related-posts><a href=x>another story</a> <a href=y>one more</a></div>"
    for page, want in (
        (f"<article><header class=entry-header><h1>Title</h1></header>{story}</article>", f"Title\n{text}"),
        (f"<article><div class=post-header><h1>Title</h1></div>{story}{links}</article>", f"Title\n{text}"),
        (f"<article>{story}<h2 id=related-work>Others</h2><section id=search>{story}</section></article>",
         f"{text}\nOthers\n{text}"),
        (f"<body><div class=post>{story}</div><div id=comments>{replies}</div>", text),
        (f"<body class='comments-open'><div class=post>{story}</div>", text),
    ):
        assert "\n".join(text for _, text, _ in main_text.blocks(page)) == want, page


def test_long_texts_take_linear_time(spark):
    # Each of these took minutes when the time grew with the square of the length.
    start = time.monotonic()
    assert main_text.article("<p>x</p>" + "<a " * 300_000 + "<!-- <a", None).startswith("x\n<a <a")
    lexicon = toxicity.FuzzyLexicon(["badword"])
    assert toxicity.context_features("badword " + "«" * 1_000_000, lexicon) is not None
    numbers = " ".join(f"10.0.{i % 256}.1" for i in range(50_000))
    table = spark.createDataFrame([(1, numbers)], "doc_id int, text string")
    [row] = personal_data.find_personal_data(table, personal_data.fit(table)).collect()
    assert len(row.found) == 50_000
    assert all(numbers[s.start : s.end].startswith("10.0.") for s in row.found[::999])
    assert time.monotonic() - start < 60
