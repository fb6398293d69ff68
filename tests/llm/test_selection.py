from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from rowguard.llm.html_text import render, visible_text
from rowguard.llm.language import predict_languages, train_language_model
from rowguard.llm.source_mix import mix_sources, take_mix
from rowguard.llm.url_filter import judge_urls
from rowguard.llm.vector_search import nearest_vectors


def test_mix_comes_near_the_targets_and_repeats(docs, doc_rows, no_docs):
    mix = mix_sources(docs).collect()
    assert sorted(map(tuple, mix), key=str) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()), key=str)
    assert len(mix) == len(doc_rows)
    for source in ("a", "b", None):
        own = [r for r in mix if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
    assert all(0 <= r.copies <= 3 for r in mix)
    assert abs(sum({r.source: r.target for r in mix}.values()) - sum(r.size for r in mix)) < 1e-3
    assert take_mix(docs).columns == docs.columns
    assert mix_sources(no_docs).count() == 0


def test_url_rules_and_aliases(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow")], "host string, path string, verdict string")
    link = '<link rel="canonical" href="{}">'
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    rows = [
        (1, "http://X.A.net/en/1?q", None, "net/", "allow"),
        (2, "http://b.net/en/1", "", "net/", "block"),
        (3, "http://b.net", None, None, "allow"),
        (4, None, None, None, "allow"),
        (5, "no scheme", link.format("http://b.net/"), None, "allow"),
        (6, "http://c.org/x", link.format("http://b.net/p"), None, "block"),
        (7, "http://d.org/y#z", refresh.format("http://c.org/x"), None, "block"),
        (8, "http://c.org/x", None, None, "block"),
        (9, "http://e.org/1", link.format("http://b.net/q"), None, "allow"),
        (10, "http://e.org/2", link.format("//a.net/en/"), None, "allow"),
        (11, "http://e.org/1", link.format("/2"), None, "allow"),
    ]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id bigint, url string, html string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {r[0]: (("a.net/en/" if r[0] == 1 else r[3]), r[4]) for r in rows}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_nearest_vectors_match_all_pairs(spark):
    rng = random.Random(3)
    rows = [(k, [float(rng.randrange(-3, 4)) / 8 for _ in range(6)]) for k in range(90)]
    rows += [(20, rows[20][1]), (None, rows[1][1]), (200, None), (201, [math.nan] * 6), (202, [None] * 6), (203, [1.0]), (204, [])]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), k=5).collect()
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and None not in v and not any(map(math.isnan, v))]
    want = []
    for a, (i, v) in enumerate(whole):
        if i is not None and i % 20 == 0:
            score = [(-sum(x * y for x, y in zip(v, w, strict=False)), j is None, j or 0) for b, (j, w) in enumerate(whole) if b != a]
            want += [(i, k + 1, None if s[1] else s[2], -s[0]) for k, s in enumerate(sorted(score)[:5])]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_languages_of_held_out_documents(spark, sf01, docs):
    rows = spark.read.parquet(f"{sf01}/documents.parquet")
    held = F.col("doc_id") % 4 == 0
    model = train_language_model(rows.where(~held))
    found = predict_languages(rows.where(held), model)
    assert found.where("lang = lang_pred").count() > 0.95 * found.count()
    odd = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(docs, model).collect() if not any(map(str.isalpha, r.text or ""))}
    assert len(odd) > 3 and set(odd.values()) == {("und", 0.0)}


def test_languages_with_only_copies_are_learned(spark):
    texts = {"de": "der Hund und die Katze", "fr": "le chien et le chat", "fi": "koira ja kissa", "tr": "kedi ve köpek"}
    rows = spark.createDataFrame([(lang, text) for lang, text in texts.items() for _ in range(50)], "lang string, text string")
    model = train_language_model(rows, per_language=1)
    assert sorted(c for vote in model.within.values() for c in vote.classes) == sorted(texts)


def test_page_layout(spark):
    page = """<title>no</title><p>One <b>bold</b><p>Two<ul><li>a<li>b<ol><li>c</ol></ul>
    <div hidden>no</div><script>no</script><table><tr><th>Name<th>N<tr><td>Long name<td>7</table>end<br>x"""
    assert render(page) == "One bold\n\nTwo\n\n- a\n- b\n\n  1. c\n\nName       N\nLong name  7\n\nend\nx"
    assert render(None) == render("") == ""
    assert render("<div>" * 5000 + "deep") == "deep"
    hidden = "<script>no</script><p hidden>no<b>no</b></p><style>no</style>"
    assert render("<div>" * 300 + f"{hidden}<p>a</p>b<table><tr><td>c<td>d <i>e</i>") == "a\nb\nc\nd e"
    assert render("<div hidden>" + "<div>" * 300 + "</div>" * 300 + "no</div>yes") == "yes"
    rows = spark.createDataFrame([(1, page), (1, page), (None, None)], "page_id bigint, html string")
    assert visible_text(rows).count() == 3


def test_cells_line_up():
    assert render("<table><td>a<td>b<tr><td>long<td>c</table>") == "a     b\nlong  c"
    spans = """<table><tr><th rowspan=2>Year<th colspan=2>Sold<th>All<tr><th>East<th>West<th>
    <tr><td>2001<td>1<td>2<td>3<tbody><tr><td rowspan=0>2002<td>4<td><td>4<tr><td>5</table>"""
    assert render(spans) == "Year  Sold        All\n      East  West\n2001  1     2     3\n2002  4           4\n      5"
    assert render(f"<table><tr><td>{'x' * 90}<td>b<td>c<tr><td>a<td>b<td>c</table>").split("\n") == [
        "x" * 90 + "  b  c", "a" + " " * 81 + "b  c",
    ]
    assert render("<table><tr><td colspan=99999999999999>a<td rowspan=x>b</table>") == "a  b"
    assert render("<table>" + "<td rowspan=9 colspan=900>a" * 900 + "<tr><td>b</table>").endswith("b")
    assert render("x<table></table>y") == "x\n\ny"


def test_numbered_items_and_choices():
    assert render("<ol start=3><li>a<li value=7>b<li>c</ol>") == "3. a\n7. b\n8. c"
    assert render("<select><option>a<option>b</select>") == "a\nb"


def test_page_without_head_end_or_body():
    assert render("<head><title>no</title>\n<meta name=x>a <a href=x>b</a><br>c") == "a b\nc"
    assert render("<head><style>no</style><a href=x>b</a> c") == "b c"
    assert render("<head><noscript><p>no</p></noscript><title>no</title></head>a") == "a"
    assert render('a <svg viewBox="0 0 1 1"/>b<svg><path d="M0"/>no</svg> c') == "a b c"
