"""Linked tokens against a plain version that encodes whole texts and compares all pairs. The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import token_links as tl
from tessera.llm.tokens import byte_of_letter


def plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = byte_of_letter()
    own = []
    for text in texts:
        x, y = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        xs = [bytes(letters[c] for c in a.id_to_token(i)) for i in x]
        ys = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y]
        whole = (" " + (text or "")).encode()
        own.append((x, y, xs, ys) if b"".join(xs) == whole == b"".join(ys) else ([], [], [], []))
    links, groups = [], []
    for x, y, xs, ys in own:
        ends = [[sum(map(len, s[: i + 1])) for i in range(len(s))] for s in (xs, ys)]
        links.append(Counter(
            (i, j) for i, e, s in zip(x, ends[0], xs, strict=True) for j, f, t in zip(y, ends[1], ys, strict=True) if max(e - len(s), f - len(t)) < min(e, f)
        ))
        parts, last = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            parts.append("|".join(",".join(str(i) for i, e in zip(ids, e, strict=True) if last < e <= cut) for ids, e in ((x, ends[0]), (y, ends[1]))))
            last = cut
        groups.append(parts)
    counts = Counter(p for own_links in links for p in own_links)
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return [
        (len(x), len(y), len(g), sum(k.values()), sum(n for p, n in k.items() if counts[p] == highest[p[0]]), sum(n * counts[p] for p, n in k.items()),
         hashlib.sha256(";".join(g).encode()).hexdigest() if x else "")
        for (x, y, _, _), k, g in zip(own, links, groups, strict=True)
    ]


ODD = [
    None, "", " ", "   ", "\n", "a", "a  b", "a   b\n\n  c", "x\ny", " leading", "trailing  ", "\ttab\t\tx", "a▁b", "<s> </s> <|endoftext|> <0x0A> <unk>",
    "line\r\nend;\r\n  }\r", "漢字かな交じり文。　全角", "näive café", "1234567 3.14159", "it's we'll 'd", "a\x1cb \x1c c\x00d", " x  y", "👩‍👩‍👧 🙂", "Ğ þ ÿ ﻿x", "the the the the the the",
]


def test_matches_whole_texts(spark):
    random.seed(5)
    words = ["the", "thereof", "word", "Wörter", "ion", "über", "12", "x=1;", "...", "don't", "\n", " ", "\t", "日本", "—"]
    texts = ODD + [random.choice(["", " "]).join(random.choice(words) + random.choice([" ", " ", "", "\n"]) for _ in range(random.randrange(60))) for _ in range(150)]
    rows = [(i, t, 0, 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, text string, block long, place long").repartition(4)
    found, pairs = tl.token_links(df)
    got = {r[0]: tuple(r[1:]) for r in found.collect()}
    for i, want in enumerate(plain(texts)):
        assert got[i] == want, (texts[i], got[i], want)
    assert pairs.where("best").select("a").distinct().count() == pairs.select("a").distinct().count()


def test_no_and_repeated_rows(spark):
    empty, pairs = tl.token_links(spark.createDataFrame([], "id long, text string"))
    assert empty.collect() == [] == pairs.collect()
    twice, _ = tl.token_links(spark.createDataFrame([(None, "same text"), (None, "same text")], "id long, text string"))
    rows = twice.collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].count_sum == 2 * rows[0].n_links
