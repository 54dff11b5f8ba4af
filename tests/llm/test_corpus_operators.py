"""Each corpus operator against a plain computation on small made-up rows, odd ones included."""

import itertools
import math
import os
import random
import re
import tracemalloc
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradeloom.llm import bpe, components, frequent, html_text, language, lm, mixing, neighbours, quality, sharding, simhash, warc

DOCS = "doc_id long, text string, lang string, source string, size string, place int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def words(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts in two invented languages; copies, nulls, blanks, a repeated row and a long text.
    rows = [(i, words(i, 60 + i), "xa", f"s{i % 3}", "clash", 1) for i in range(30)]
    rows += [(100 + i, words(i, 60 + i, "mnopqrst"), "xb", None, "clash", 2) for i in range(20)]
    rows += [(200, words(3, 63), "xa", "s0", None, None), (201, None, None, "s1", None, None), (202, "", "xa", "s1", None, None)]
    rows += [(None, words(77, 80), "xa", "s2", None, None), (203, " \n ", None, None, None, None), (5, words(5, 65), "xa", "s2", "clash", 1)]
    rows += [(204, words(9, 30_000), "xa", "s0", None, None), (205, "Wörter<|endoftext|>It's 12!", "xb", None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_mix_meets_targets(docs):
    p = mixing.plan_mix(docs).select("doc.doc_id", "doc.source", "size", "source_size", "target", "copies").toPandas()
    assert len(p) == docs.count() and p["copies"].max() <= 3
    per = p.fillna({"source": "~"}).groupby("source").agg(target=("target", "first"), size=("size", "sum"), given=("source_size", "first"))
    assert (per["size"] == per["given"]).all() and per["target"].sum() == pytest.approx(per["size"].sum())
    limits, open_, left = dict(3 * per["size"]), dict(zip(per.index, [1, 2, 3, 1], strict=True)), per["size"].sum()
    want = {}
    while open_:
        level = left / sum(open_.values())
        over = [s for s, w in open_.items() if w * level > limits[s]]
        for s in over or list(open_):
            want[s] = min(limits[s], open_[s] * level)
        left -= sum(want[s] for s in over)
        open_ = {s: w for s, w in open_.items() if over and s not in over}
    assert per["target"].to_dict() == pytest.approx(want)
    taken = (p["size"] * p["copies"]).groupby(p["source"].fillna("~")).sum()
    assert (abs(taken - per["target"]) <= p["size"].groupby(p["source"].fillna("~")).max()).all()
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == p["copies"].sum()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_are_even_and_move_little(spark, docs):
    records = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")).where("size < 10000")
    records = records.withColumn("vslot", sharding.slot_of("doc_id", slots=64))
    slots = sharding.slot_bytes(records, 64)
    first = sharding.assign_slots(slots, 4)
    placed = sharding.shard_records(records, slots, first).toPandas()
    by = placed.groupby("shard")
    assert by["size"].sum().max() - by["size"].sum().min() <= slots.agg(F.max("bytes")).first()[0]
    assert all(sorted(x) == list(range(len(x))) for _, x in by["position"])
    grown = dict(sharding.assign_slots(slots, 5, first).collect())
    moved = {s for s, shard in first.collect() if grown[s] != shard}
    assert set(grown.values()) == set(range(5)) and len(moved) < 32


def test_quality_statistics_and_verdicts(spark):
    assert quality.text_statistics("a b c a b c\nx #\nx #\n\n")[:5] == (10, 10, 2, 1, 6)
    assert quality.text_statistics(None)[:5] == (0, 0, 0, 0, 0)
    assert quality.repeated_words([b"a"] * 4) == 4
    good = [(i, words(i, 80), 1) for i in range(80)]
    bad = [(100 + i, " ".join(w + "###" for w in words(500 + i, 80).split()), 0) for i in range(40)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    kept = {r.doc_id for r in quality.judge_documents(rows, rows.where("doc_id % 2 = 0")).where("kept").collect()}
    assert len(kept & set(range(80))) >= 76 and len(kept - set(range(80))) <= 2
    assert quality.keep_good(rows, rows.limit(0)).count() == 120


def test_near_copies_match_brute_force(spark, docs):
    found = simhash.with_component_ids(simhash.near_copies(docs, limit=12)).toPandas()
    fps = found["fingerprint"].to_numpy().view(np.uint64)
    root = list(range(len(fps)))
    for i, j in itertools.combinations(range(len(fps)), 2):
        if int(fps[i] ^ fps[j]).bit_count() <= 12 and root[i] != root[j]:
            root = [root[i] if r == root[j] else r for r in root]
    smallest = found["doc_id"].groupby(root).transform("min")
    assert (smallest.fillna(-1) == found["component_id"].fillna(-1)).all() and len(found) == docs.count()
    one = simhash.keep_one_copy(docs)
    assert one.columns == docs.columns and {201, 3, 5} <= {r.doc_id for r in one.collect()}
    assert one.where("doc_id in (200, 202, 203)").count() == 0 and one.where("doc_id = 5").count() == 1
    assert simhash.keep_one_copy(docs.limit(0)).count() == 0


def test_hot_nodes_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rows = spark.createDataFrame([(i ^ (i << 40),) for i in range(64)], "fingerprint long")
    groups = components.connected_components(simhash.linked_fingerprints(rows, 4))
    assert groups.count() == 64 and groups.select("group").distinct().count() == 1


@pytest.mark.parametrize("most", [10_000, 2])
def test_rows_of_a_frequent_key_all_find_their_entry(spark, monkeypatch, most):
    monkeypatch.setattr(frequent, "FREQUENT", most)
    rows = spark.createDataFrame([(i % 9 if i % 3 else 1, i) for i in range(90)] + [(None, -1), (50, -2)], "k long, i long")
    table = rows.where("k < 50").groupBy("k").agg(F.min("i").alias("first"), F.count("*").alias("n"))
    found = frequent.join_counted(rows, table, "k").toPandas()
    assert sorted(found["i"]) == list(range(90)) and (found["first"] == found.groupby("k")["i"].transform("min")).all()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 50)] + [(7, 7)]
    groups = components.connected_components(spark.createDataFrame(links, "a long, b long")).toPandas()
    assert sorted(groups.groupby("group").size()) == [50, 61]
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("frequent", [200_000, 50])
def test_encoding_equals_the_tokenizer(docs, monkeypatch, frequent):
    monkeypatch.setattr(bpe, "FREQUENT", frequent)
    with open(TOKENIZER, encoding="utf-8") as f:
        tokenizer = bpe.load(f.read())
    rows = docs.toPandas()
    want = []
    for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((str(doc_id), len(ids), *(sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)))))
    found = bpe.encode_and_decode(docs, TOKENIZER).toPandas()
    assert sorted(want) == sorted((str(r.doc_id), r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in found.itertuples())
    ids = [sha256(" ".join(map(str, r.ids)).encode()).hexdigest() for r in bpe.encode(docs, TOKENIZER).collect()]
    assert sorted(ids) == sorted(w[2] for w in want)
    assert bpe.encode(docs.limit(0), TOKENIZER).count() == 0


def test_a_rare_word_is_encoded_once(monkeypatch):
    asked = []
    monkeypatch.setattr(bpe, "encode_words", lambda words, _: asked.append(words.to_pylist()) or pa.array([[len(w)] for w in words.to_pylist()], pa.list_(pa.int32())))
    known = bpe.KnownWords(pa.array(["the"]), pa.array([[7]], pa.list_(pa.int32())), None)
    assert known.encode(pa.array(["rare", "the"])).to_pylist() == [[4], [7]]
    assert known.encode(pa.array(["the", "other", "rare"])).to_pylist() == [[7], [5], [4]]
    assert asked == [["rare"], ["other"]]
    monkeypatch.setattr(bpe, "REMEMBERED", 2)
    assert known.encode(pa.array(["rare", "the"])).to_pylist() == [[4], [7]]
    assert asked[2:] == [["rare"]] and len(known.words) == 2


def test_main_text_of_pages():
    # A made-up page with unclosed elements and everything that is not the article.
    page = """<html><head><title>no</title><script>var t="</p>"</script></head><body class="has-menu"><header>no</header>
    <nav><ul><li><a>no</a></ul></nav><div class="cookie-notice">no, no.</div><article><header><h1>Title &amp; more</h1></header>
    <p>First <b>bold</b>er\n line, with a comma.<br>And more.<p>Second one, also long enough to count.</article>
    <section id="comments"><p>A long comment, with many words, that is not the article.</section><form>no</form><footer>no"""
    assert html_text.main_text(page) == "Title & more First bolder line, with a comma. And more. Second one, also long enough to count."
    assert html_text.main_text(None) == html_text.main_text("<p>") == ""


def test_deeply_nested_pages_take_little_memory():
    # Made-up pages of nothing but nested elements, with some text in each.
    tracemalloc.start()
    for opening in ("<div>a, b", "<div class='sidebar'>a, b"):
        text = html_text.main_text("<p>Hello, world. This is the text, for once.</p>" + opening * 50_000)
        assert "Hello" in text
    assert tracemalloc.get_traced_memory()[1] < 60e6
    tracemalloc.stop()


def test_main_text_of_other_layouts():
    # Made-up pages whose wrappers and headers carry names of page furniture.
    prose = "<p>A long paragraph, with words, of the article. It goes on, and on.</p>"
    want = "Title A long paragraph, with words, of the article. It goes on, and on."
    comments = f"<div id='comments'>{9 * prose}</div>"
    assert html_text.main_text(f"<body><div class='page has-sidebar'><h1>Title</h1>{prose}</div>{comments}") == want
    assert html_text.main_text(f"<body><div class='content-sidebar-wrap'><h1>Title</h1>{prose}{comments}</div>") == want
    assert html_text.main_text(f"<article><div class='article-header'><h1>Title</h1></div>{prose}</article>{comments}") == want
    assert html_text.main_text(f"<body><h1>Title</h1>{prose}<ul><li>one<li>two</ul>") == want + " one two"
    assert html_text.main_text(f"<body><h1>Title</h1>{prose}<div class='sidebar'><p>Short, no.</div>") == want


def test_neighbours_recall(spark):
    x = np.random.default_rng(1).normal(size=(600, 16)).astype("float32")
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(0, x[0].tolist()), (900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(df, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for q in range(0, 600, 100):
        d = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(1))
        d[q] = np.inf
        mine = found[found["query_id"] == q].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, 11)) and np.allclose(mine["score"], d[mine["vec_id"]])
        hits += len(set(mine["vec_id"]) & set(np.argsort(d)[:10]))
    assert hits >= 54 and len(found) == 60
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_neighbour_index_prunes():
    x = np.random.default_rng(2).normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    codes = neighbours.RotatedCodes.fit(x, 10, 0.95)
    index, probed, reranked, hits = neighbours.WordIndex(codes.encode(x)), 0, 0, 0
    for v, code in zip(x[:50], index.codes, strict=False):
        apart = np.bitwise_count(index.codes ^ code).sum(1, dtype=int)
        for reach in (codes.reach, 100):
            assert set(np.flatnonzero(apart <= reach)) <= set(index.probe(code, reach))
        found = index.within(code, codes.reach, codes.radius)
        probed, reranked = probed + len(index.probe(code, codes.reach)), reranked + len(found)
        hits += len(np.intersect1d(found, np.argsort(((x - v) ** 2).sum(1))[1:11]))
    assert hits >= 450 and probed < 0.4 * 50 * len(x) and reranked < 0.1 * 50 * len(x)


def test_neighbours_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST_ROWS", 50)
    monkeypatch.setattr(neighbours, "MOST_ROWS", 60)
    monkeypatch.setattr(neighbours, "MOST_QUERIES", 20)
    x = np.random.default_rng(3).normal(size=(700, 8))
    df = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(x)], "vec_id long, embedding array<double>, block string")
    found = neighbours.nearest(df, F.col("vec_id") % 10 == 0, k=3).toPandas()
    assert found.groupby("query_id")["rank"].apply(lambda r: sorted(r) == [1, 2, 3]).all() and len(found) == 210
    near = {q: set(np.argsort(((x - x[q]) ** 2).sum(1))[1:4]) for q in range(0, 700, 10)}
    assert sum(v in near[q] for q, v in zip(found["query_id"], found["vec_id"], strict=True)) >= 189


def test_language_by_compression(spark, docs):
    # Two made-up languages, each with syllables of its own.
    syllables = {"xa": ["bada", "cefo", "gahe", "dibo", "fegu"], "xb": ["mono", "perq", "stur", "nopi", "tasp"]}
    rows = [(i, words(i, 30, syllables[x]), x) for i, x in enumerate(["xa", "xb", "xa"] * 20)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(known.where("doc_id < 40"))
    found = known.where("doc_id >= 40").select("lang", language.language(F.col("text"), model).alias("found")).collect()
    assert len(found) == 20 and all(r.lang == r.found.lang and 0 < r.found.margin <= 1 for r in found)
    odd = docs.where("doc_id in (201, 202, 203)").select(language.language(F.col("text"), model).alias("found"))
    assert {(r.found.lang, r.found.margin) for r in odd.collect()} == {("und", 0.0)}
    assert {model.classify(t)[0] for t in ("½", "x²"[1:], "Ⅷ 12_", "٣")} == {"und"} and model.classify("x²")[0] != "und"
    assert language.keep_identified(docs).columns == docs.columns
    assert language.keep_identified(docs.limit(0)).count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(unlabelled)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3


def test_copies_count_once_in_a_dictionary(spark):
    # Made-up texts, each there five times.
    rows = [(words(i, 20), "xa") for i in range(6)] * 5
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"), docs_per_language=3)
    assert sum(t.encode() in model.dictionaries["xa"] for t, _ in rows[:6]) == 3


def test_long_texts_keep_their_language(spark):
    # Two made-up languages, each with 2,000 words of its own; one text is 2,500 times longer than the others.
    rng = random.Random(5)
    known = {x: words(i, 2000, letters).split() for i, (x, letters) in enumerate({"xa": "abcdefghijkl", "xb": "ghijklmnopqr"}.items())}
    rows = [(i, " ".join(rng.choices(known[x], k=400)), x) for i, x in enumerate(["xa", "xb"] * 20)]
    rows.append((40, " ".join(rng.choices(known["xa"], k=1_000_000)), "xa"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id between 1 and 39"))
    short, long = (model.classify(rows[i][1]) for i in (0, 40))
    assert short[0] == long[0] == "xa" and long[1] > short[1] / 2
    assert language.keep_identified(docs).count() == 41


def test_elias_fano_reads_any_span():
    rng = np.random.default_rng(3)
    for n, top in ((0, 1), (1, 9), (9000, 10**6), (5000, 2**47)):
        values = np.sort(rng.integers(0, top, n))
        stored = lm.EliasFano(values)
        for a, b in [(0, n), *np.sort(rng.integers(0, n + 1, (10, 2)))]:
            assert (stored.read(a, b) == values[a:b]).all()


def test_trie_finds_what_it_holds():
    rng = np.random.default_rng(4)
    for n in (0, 1, 5000):
        # Few contexts, so that one has very many followers.
        codes = np.unique(rng.integers(0, 5, n) << 27 | rng.integers(0, 2**14, n))
        asked = np.r_[codes, rng.integers(0, 2**30, 500), [2**54 - 1]]
        held = dict(zip(codes.tolist(), range(len(codes)), strict=True))
        found = lm.Trie(codes, np.arange(len(codes)), 27).look_up(asked, -1, run=100)
        assert found.tolist() == [held.get(x, -1) for x in asked.tolist()]


def test_scores_match_plain_counts(docs):
    learn = F.col("doc_id") % 5 != 1
    found = lm.score_texts(docs, learn, 3.0).toPandas()
    rows = docs.withColumn("learn", F.coalesce(learn, F.lit(False))).toPandas()
    texts = [["^", "^", *re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), x or "")), "$ "] for x in rows["text"]]
    seen, contexts = Counter(), Counter()
    for t in itertools.compress(texts, rows["learn"]):
        for i, k in itertools.product(range(2, len(t)), range(3)):
            seen[tuple(t[i - k : i + 1])] += 1
            contexts[tuple(t[i - k : i])] += 1
    n, v = contexts[()], sum(len(x) == 1 for x in seen)

    def chance(context, word):
        if not context:
            return (seen[word,] + 0.5) / (n + 0.5 * (v + 1))
        return (seen[*context, word] + 3 * chance(context[1:], word)) / (contexts[context] + 3)

    def total(words):
        return sorted(sum(math.log10(chance(tuple(t[i - words : i]), t[i])) for i in range(2, len(t))) for t in texts)

    assert np.allclose(sorted(found["base_score"]), total(0)) and np.allclose(sorted(found["score"]), total(2), rtol=1e-3)
    assert sorted(found["n_known"]) == sorted(sum(seen[w,] > 0 for w in t[2:]) for t in texts)
    assert set(found["train_tokens"]) == {n}
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0
    untaught = lm.score_texts(docs, F.lit(False)).toPandas()
    assert (untaught["score"].abs() < 1e-9).all() and set(untaught["n_known"]) == {0}


def test_archive_round_trip(spark, scratch):
    pages = spark.createDataFrame([(1, "u1", "<p>é"), (2, "u2", "<p>é"), (3, None, None), (4, "u4", ""), (None, "u", "x"), (2, "u2", "<p>é")], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch}/a")
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == 3
    records = warc.read_archive(spark, f"{scratch}/a").withColumn("whole", warc.record_bytes())
    got = sorted((r.page_id or 0, bytes(r.payload).decode(), r.kind) for r in records.withColumn("kind", warc.field("WARC-Type")).collect())
    assert got == [(0, "x", "response"), (1, "<p>é", "revisit"), (2, "<p>é", "response"), (2, "<p>é", "response"), (3, "", "revisit"), (4, "", "response")]
    assert bytes(records.where("page_id = 1").first().whole).startswith(b"WARC/1.1\r\nWARC-Type: revisit\r\n")
    for r in records.collect():
        # Lengths in both heads are those of what follows them.
        head, rest = bytes(r.whole).split(b"\r\n\r\n", 1)
        assert int(head.split(b"\r\nContent-Length: ")[1]) == len(rest) - 4 and rest.endswith(b"\r\n\r\n")
        http, body = rest[:-4].split(b"\r\n\r\n", 1)
        assert body == (b"" if b"Type: revisit" in head else bytes(r.payload)) and (b"WARC-Profile" in head) == (b"Type: revisit" in head)
        assert int(http.split(b"Content-Length: ")[1]) == len(r.payload)
