"""Token alignment against a plain version that encodes whole texts and compares every pair."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import sentencepiece
from tokenizers import Tokenizer

from tests.compare import same_rows
from tradeloom.llm import alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(rows):
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    letters, docs, counts = alignment.byte_letters(), [], Counter()
    for doc_id, text in rows:
        found = a.encode(" " + (text or ""), add_special_tokens=False)
        sides = [[(i, bytes(letters[x] for x in t)) for i, t in zip(found.ids, found.tokens, strict=True)]]
        sides.append([(i, bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")])
        groups, ends = [], []
        if text and all(b"".join(t for _, t in s) == (" " + text).encode() for s in sides):
            for s in sides:
                at, mine = 0, {}
                for i, t in s:
                    at += len(t)
                    mine[at] = i
                ends.append(mine)
            common = sorted(set(ends[0]) & set(ends[1]))
            groups = [[[i for end, i in mine.items() if low < end <= high] for mine in ends] for low, high in zip([0, *common], common, strict=False)]
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        counts.update(set(links))
        docs.append((doc_id, groups, links))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return [
        (
            doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
            sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links),
            sha256(";".join("|".join(",".join(map(str, s)) for s in g) for g in groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, groups, links in docs
    ]


def test_equals_a_plain_version(spark, monkeypatch):
    rng = random.Random(3)
    # Made-up texts of many scripts with every kind of white space and names of special tokens.
    parts = ["The", "unbelievable", "Straße", "日本語", "naïve", "1234567", "it's", "<|endoftext|>", "</s>", "<0x41>", "🙂", "...", "\n", "\n\n", "\t", "\u00a0", "aaaaaaaaaa", "\x00"]
    rows = [(i, rng.choice(["", "", " "]) + "".join(rng.choice(parts) + rng.choice(["", " ", " ", " ", " ", "  ", "\n"] if i % 2 else [" "]) for _ in range(rng.randint(1, 30))).rstrip(" " if i % 3 else "")) for i in range(120)]
    rows += [(200, None), (201, ""), (202, " "), (203, "x"), (None, "The end"), (3, rows[3][1]), (204, "The\r\n end﻿"), (205, "word " * 3000 + "end"), (206, "a▁b")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, pair int").repartition(3)
    want = plain(rows)
    for frequent in (300_000, 20):
        monkeypatch.setattr(alignment, "FREQUENT", frequent)
        assert same_rows(want, alignment.align(docs, *FILES).collect())
    assert sum(r[1] > 0 for r in want) > 100
    assert alignment.align(docs.limit(0), *FILES).count() == 0
