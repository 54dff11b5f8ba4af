"""Phrases against a plain count of every phrase."""

import random
import re
from collections import Counter

from tests.compare import same_rows
from tradeloom.llm import phrases


def plain(rows, least, top):
    counts = Counter()
    for text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            counts.update((lang or "und", tuple(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    for (lang, p), a in candidates.items():
        cut = min((2000000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p)))
        if any(100 * b >= 80 * a for (other, q), b in candidates.items() if other == lang and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))):
            continue
        n = sum(b for (other, q), b in counts.items() if other == lang and len(q) == 1)
        out.append((lang, -cut[0], -a, " ".join(p).encode(), counts[lang, p[: cut[1]]], counts[lang, p[cut[1] :]], n))
    out.sort()
    ranks = Counter()
    found = []
    for lang, score, a, phrase, left, right, n in out:
        ranks[lang] += 1
        if ranks[lang] <= top:
            found.append((lang, ranks[lang], phrase.decode(), -a, left, right, n, -score))
    return found


def test_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_CHARS", 3000)
    rng = random.Random(2)
    # Made-up texts of few words, some of them glued together; odd spaces, signs and rows among them.
    words = ["new", "York", "city", "of", "The", "é", "ÉA", "x\x00", "state", "a\u00a0b"]
    rows = []
    for i in range(150):
        parts = [rng.choice(["new York city", "the state of", *words]) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for _ in range(rng.randint(1, 60))]
        rows.append(("".join(parts), rng.choice(["en", "en", "fr", None])))
    rows += [(None, "en"), ("", None), (". , .", "fr"), ("one", "de"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int").repartition(3)
    for least, top in ((5, 2000), (12, 7)):
        found = phrases.collocations(docs, least, top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        want = plain(rows, least, top)
        assert want and same_rows(want, found.collect())
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert phrases.collocations(docs, least=10**6).count() == 0


def test_rare_pairs_are_not_spelled_out(spark, monkeypatch):
    spelled = spark.sparkContext.accumulator(0)

    class Counting(phrases.Words):
        def counted(self, at, words):
            found = super().counted(at, words)
            spelled.add(len(found) if words > 1 else 0)
            return found

    monkeypatch.setattr(phrases, "Words", Counting)
    # Made-up texts: 60 frequent words, each pair of which stands together once or twice, and one frequent pair.
    rows = [(f"w{i} w{j}, new york", "en") for i in range(60) for j in range(60)]
    single, found = phrases.count_phrases(spark.createDataFrame(rows, "text string, lang string").coalesce(1), 30)
    assert [tuple(r) for r in found.collect()] == [("en", "new york", 3600)]
    assert single.count() == 62 and spelled.value < 100
