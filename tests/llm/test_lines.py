"""Boilerplate lines and repeated passages go; everything else stays."""

from __future__ import annotations

from collections import defaultdict

from tessera.llm.boilerplate import remove_boilerplate, widespread
from tessera.llm.repeats import document_repeats, remove_repeats, units

NOTICE = "All rights reserved by nobody."


def own(i):
    return f"Line {i} tells of matter {i * 7} and nothing else at all, ever."


def test_lines_of_many_sites_go(spark):
    copied = "\n".join(own(900 + j) for j in range(5))
    rows = [(i, f"{own(i)}\n  {NOTICE.upper() if i % 2 else NOTICE}\n\n{own(i + 100)}", f"s{i % 12}", "x") for i in range(24)]
    rows += [(50 + i, f"{own(i + 200)}\nOn nine sites.", f"s{i % 9}", None) for i in range(18)]
    rows += [(100 + i, copied, f"s{i}", None) for i in range(12)]
    rows += [(200, None, None, None), (201, "", None, None), (None, f"{own(1)}\n{NOTICE}\n{own(2)}", None, "x"), (None, f"{own(1)}\n{NOTICE}\n{own(2)}", None, "x")]
    got = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string, line string"))
    assert got.columns == ["doc_id", "text", "source", "line", "n_removed"]
    want = []
    for doc_id, text, source, _ in rows:
        has = bool(text) and NOTICE.lower() in text.lower()
        kept = "\n".join(x for x in text.split("\n") if x.strip().lower() != NOTICE.lower()) if has else text
        want.append((doc_id, kept, source, int(has)))
    assert sorted(((r.doc_id, r.text, r.source, r.n_removed) for r in got.collect()), key=str) == sorted(want, key=str)


def test_line_ends_of_other_systems(spark):
    rows = [(i, f"{own(i)}\r\n{NOTICE}\r\n{own(i + 100)}" if i % 2 else f"{own(i)}\n\u00a0{NOTICE}\t\n{own(i + 100)}", f"s{i}") for i in range(18)]
    got = {r.doc_id: r.text for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: f"{own(i)}\r\n{own(i + 100)}" if i % 2 else f"{own(i)}\n{own(i + 100)}" for i, *_ in rows}


def test_texts_of_mostly_boilerplate_are_cleaned(spark):
    licence = [f"Clause {j} of a licence that many different sites show in full." for j in range(3)]
    article = [f"Part {j} of an article that many sites print under their own name." for j in range(6)]
    footer = "A footer that only short posts have, longer than they are."
    texts = ["\n".join([*(own(10 * i + j) for j in range(5)), *licence]) for i in range(12)]
    texts += ["\n".join([f"Short {i}.", *licence]) for i in range(12)]
    texts += [f"Post {i}.\n{footer}" for i in range(12)]
    texts += ["\n".join([f"Site {i}", *article]) for i in range(12)]
    rows = [(i, t, f"s{i % 12}") for i, t in enumerate(texts)]
    got = {r.doc_id: r.text for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: "\n".join(x for x in t.split("\n") if x not in [*licence, footer]) for i, t, _ in rows}


def test_spread_is_exact_near_the_threshold(spark):
    rows = [(line, f"s{i}") for line, sites in enumerate((95, 99, 100, 101, 130, 5)) for i in range(sites)] * 2
    got = widespread(spark.createDataFrame(rows, "line long, site string"), 100)
    assert sorted(r.line for r in got.collect()) == [2, 3, 4]


def plain(docs, min_words=5):
    first = defaultdict(lambda: 2**63)
    for d, t in docs:
        for *_, digest, _ in units(t or "", min_words):
            first[digest] = min(first[digest], d)
    return {d: None if t is None else "".join(
        t[a:b] for a, b in _rest(len(t), [(s, e) for s, e, g, again in units(t, min_words) if again or d > first[g]])
    ) for d, t in docs}


def _rest(size, spans):
    edges = [0, *(x for s in spans for x in s), size]
    return zip(edges[::2], edges[1::2])


def test_repeated_passages_stay_once(spark, scratch):
    passage = " ".join(own(i) for i in range(6))
    docs = [(9, f"é𝄞 start here. {passage} The end of it."), (3, passage.upper()), (5, f"{own(1)} {own(1)}\n{own(1)}"), (7, "Yes. Yes. Yes."), (1, None), (2, ""), (4, "word " * 50_000)]
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as start").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in document_repeats(spark, scratch).collect()}
    assert {d: r.text for d, r in got.items()} == plain(docs)
    assert got[9].text == "é𝄞 start here. The end of it." and {s.kept_in for s in got[9].removed} == {3}
    assert docs[0][1][got[9].removed[0].start : got[9].removed[0].end].startswith("Line 0 tells")
    odd = spark.createDataFrame([(None, passage), (None, passage), (3, passage)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in remove_repeats(odd).collect()) == [(0, ""), (0, ""), (3, passage)]
    assert remove_repeats(odd.limit(0)).count() == 0


def test_passages_of_short_sentences_go(spark):
    short = "He came. He saw. Nobody won. So it goes. It rained. Then."
    chinese = "今天天气很好我们去公园散步。"
    thai = "วันนี้อากาศดีมากเราไปเดินเล่น"
    rows = [
        (1, short), (2, short), (3, f"All new here. {short} And now on."), (4, f"{chinese}然后回家。"), (5, f"他说。{chinese}"),
        (6, f"{thai} จบ"), (7, f"ใหม่ {thai}"), (8, "No. " * 7), (9, "Too short. Yes."), (10, "Too short. Yes."),
    ]
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {d: r.text for d, r in got.items()} == dict(rows) | {2: "", 3: "All new here. And now on.", 5: "他说。", 7: "ใหม่ "}
    assert all(a.end <= b.start for r in got.values() for a, b in zip(r.removed, r.removed[1:]))


def test_only_long_runs_go(spark):
    phrase, passage = own(1), f"{own(2)}\n\n{own(3)}"
    rows = [(1, f"{phrase} {own(50)} {passage}"), (2, f"{own(60)} {phrase} {own(61)}"), (3, f"{own(70)}\n{passage}\n{own(71)}"), (4, phrase)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), min_run=20)
    assert {r.doc_id: r.text for r in got.collect()} == dict(rows) | {3: f"{own(70)}\n{own(71)}"}
