"""License notices against a plain search through the words. The texts are made up for the tests."""

from __future__ import annotations

import random
import re

from tessera.llm.license_texts import NOTICES, PHRASES
from tessera.llm.licenses import WHOLE, license_notices

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, notices):
    own, out = words(text), set()
    for i, (label, notice) in enumerate(notices):
        n = words(notice)
        out |= {(i, label, at) for at in range(len(own)) if own[at : at + len(n)] == n}
    return len(own), out


def search(spark, texts, notices):
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "id long, text string, row long, label string")
    documents, found = license_notices(df, notices)
    rows = {r.row: (r.id, r.n_words) for r in documents.collect()}
    assert sorted(i for i, _ in rows.values()) == list(range(len(texts)))
    out = {i: (n, set()) for i, n in rows.values()}
    for r in found.collect():
        out[rows[r.row][0]][1].add((r.template, r.label, r.start, round(r.share, 3)))
    return out


def test_short_notices_stand_word_for_word(spark):
    random.seed(1)
    short = [n for n in PHRASES + NOTICES if len(words(n[1])) <= WHOLE]
    pool = sorted({w for _, n in short for w in words(n)}) + ["Été", "漢字", "cc", "by", "cc"]
    texts = [None, "", "  ", "Under the MIT License", "CC BY-NC-by nc cc/by/nc", "under the\n\nmit-license, under THE mit license", "ŰNDER the mit license", "under the mit licenses"]
    texts += [random.choice([" ", ", "]).join([random.choice(pool) for _ in range(40)] + words(random.choice(short)[1]) * random.randrange(3)) for _ in range(200)]
    texts += ["cc by nc " * 5000]
    got = search(spark, texts, short)
    for i, text in enumerate(texts):
        n, places = plain(text, short)
        assert got[i] == (n, {(*p, 1.0) for p in places}), text


def test_altered_copies_of_long_notices(spark):
    random.seed(2)
    long = {label: (i, notice) for i, (label, notice) in enumerate(PHRASES + NOTICES) if len(words(notice)) > WHOLE}
    filler = " ".join(random.choice(["lorem", "ipsum", "of", "the", "software"]) for _ in range(3000))
    texts, want = [], []
    for label, (i, notice) in long.items():
        own = notice.split()
        changed = own[:8] + ["(really)"] + own[8:16] + own[18:]
        texts += [f"{filler} {notice} {filler}", f"{filler} {' '.join(changed)}", f"{filler} {' '.join(own[: len(own) // 2])} {filler}"]
        want += [{i}, {i}, set()]
    got = search(spark, texts, PHRASES + NOTICES)
    index = {i for i, _ in long.values()}
    for i, expected in enumerate(want):
        assert {p[0] for p in got[i][1]} & index == expected, texts[i][-300:]


def test_no_and_repeated_rows(spark):
    documents, found = license_notices(spark.createDataFrame([], "id string, text string"), PHRASES)
    assert documents.collect() == [] == found.collect()
    documents, found = license_notices(spark.createDataFrame([(None, "cc by nc")] * 2, "id string, text string"), PHRASES)
    assert documents.count() == found.count() == 2
