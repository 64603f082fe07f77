"""Rotated dialogues against a plain rendering; main text of made-up pages."""

from __future__ import annotations

import random
import time

import pytest

from leadlake.llm.chat import rotate_perspectives
from leadlake.llm.html_text import Page, host_wrappers, main_text, with_main_text


def test_dialogues(spark):
    # Made-up chat turns with missing values, ties and repeated rows.
    rnd = random.Random(8)
    rows = [(c, t, rnd.choice(["ann", "bob", "cy", "system", None]), rnd.choice(["hi", "é 🙂\nx", "", None, "bye"]))
            for c in range(12) for t in range(rnd.randrange(1, 14))]
    rows += [(1, 0, "ann", "tie"), (1, 0, "ann", "tie"), (2, None, "bob", "early"), (None, 1, "ann", "lost"), (99, 1, "system", "alone"), (50, 300, "ann", "late")]
    table = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, id string")
    got = {(r.conv_id, r.part, r.participant): r for r in rotate_perspectives(table.repartition(3), part_turns=5).collect()}
    want = {}
    for c in {r[0] for r in rows} - {None}:
        said = {(t, s or "unknown", x or "") for cc, t, s, x in rows if cc == c}
        ruled = min(((m[0] or 0) for m in said if m[1] == "system"), default=None)
        for who in {r[2] for r in rows if r[0] == c} - {None, "system"}:
            for part in {(t or 0) // 5 for t, _, _ in said}:
                text, spans = "", []
                if ruled is not None and part > ruled // 5:
                    text = "".join(f"<|system|>\n{x}\n" for t, s, x in sorted(
                        (m for m in said if m[1] == "system" and (m[0] or 0) == ruled), key=lambda m: (-1 if m[0] is None else m[0], *m[1:])))
                for t, s, x in sorted((m for m in said if (m[0] or 0) // 5 == part), key=lambda m: (-1 if m[0] is None else m[0], *m[1:])):
                    text += "<|assistant|>\n" if s == who else "<|system|>\n" if s == "system" else f"<|user|> {s}\n"
                    if s == who:
                        spans.append((len(text), len(text) + len(x) + 1))
                    text += x + "\n"
                want[c, part, who] = text, spans
    assert {k: (r.dialogue, [tuple(s) for s in r.spans]) for k, r in got.items()} == want
    assert rotate_perspectives(table.limit(0)).count() == 0
    plan = rotate_perspectives(table)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def page(k, rnd):
    """A made-up page, and its main text."""
    blocks = [f"Title {k} & more"] + [f"Text  {rnd.random()} \n <b>bold</b> x<br>y" for _ in range(rnd.randrange(1, 5))]
    body = "".join(f"<p class=x>{b}" + ("</p>" if rnd.random() < 0.7 else "") for b in blocks[1:])
    items = ["one", "two"] if rnd.random() < 0.5 else []
    if items:
        body += "<ul><li>one<li>two</ul>"
    notice = "<div class='cookie-notice'><p>We use cookies</p></div>" if rnd.random() < 0.5 else ""
    text = (f"<!doctype html><html><head><title>t</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home {k}</a></ul></nav>{notice}"
            f"<article><h1>Title {k} &amp; more</h1>{body}<p>Always the same line</p><form>Name <input></form><script>var t='</p>'</script>"
            f"<section id=comments><p>first! {k}</p></section></article><aside>Side {k}</aside><footer>&copy; {k}</footer></body>")
    lines = [" ".join(b.replace("<b>", "").replace("</b>", "").replace("<br>", " ").split()) for b in blocks]
    return text, "\n\n".join(lines + items)


def test_main_text(spark):
    rnd = random.Random(3)
    made = [page(k, rnd) for k in range(40)]
    rows = [(k, f"http://Host.example.com/{k}", h) for k, (h, _) in enumerate(made)]
    rows += [(100, None, None), (101, "http://b.example.com", ""), (102, "http://c.example.com/x", "no &lt;tags&gt; \n at <all"),
             (103, "http://d.example.com/x", "<div>a<div>b</div>c</div><p>d<!-- x"), (None, "http://d.example.com/x", "<div>a</div>")]
    table = spark.createDataFrame([(*r, "h", "s") for r in rows], "page_id long, url string, html string, host string, slots string")
    got = {r.page_id: r.text for r in with_main_text(table.repartition(4)).collect()}
    for k, (_, want) in enumerate(made):
        assert got[k] == f"{want}\n\nAlways the same line"
    assert (got[100], got[101], got[102], got[103], got[None]) == ("", "", "no <tags> at <all", "a\n\nb\n\nc\n\nd", "a")
    assert with_main_text(table.limit(0)).count() == 0


def test_alignment_gives_optional_and_repeated_elements(spark):
    pages = ["<body><h1>a</h1><p>x</p></body>", "<body><p>x</p><p>y</p><table><tr><td>1</table></body>", "<body><h1>a</h1><p>x</p></body>"]
    found = host_wrappers(spark.createDataFrame([("a.example.com", p) for p in pages], "host string, html string").repartition(3)).collect()
    kinds = {r.place: r.kind for r in found}
    rows = {r.kind: (kinds[r.parent], r.pages < r.host_pages, r.repeated, r.texts, r.text is None) for r in found if r.place}
    assert rows == {"body": ("", False, False, 0, True), "h1": ("body", True, False, 2, False), "p": ("body", False, True, 3, True),
                    "table": ("body", True, False, 0, True), "tr": ("table", True, False, 0, True), "td": ("tr", True, False, 1, False)}


def main_texts(spark, pages):
    """The main text of each of these made-up pages of one host."""
    table = spark.createDataFrame([(k, f"http://a.example.com/{k}", h) for k, h in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in sorted(with_main_text(table.repartition(4)).collect(), key=lambda r: r.page_id)]


@pytest.mark.parametrize("count", [1, 19, 20, 200])
def test_articles_stay_whole_on_hosts_of_any_size(spark, count):
    pages = [f"<body><div>Around</div><article><h3>Summary</h3><p>Text {k}</p><blockquote>Always said</blockquote></article></body>" for k in range(count)]
    assert main_texts(spark, pages) == [f"Summary\n\nText {k}\n\nAlways said" for k in range(count)]


@pytest.mark.parametrize("count", [2, 40])
def test_only_text_of_nearly_all_pages_is_template(spark, count):
    pages = [f"<body><h1>All news</h1><p>Text {k}</p></body>" for k in range(count - 1)]
    pages.append("<body><h1>All news</h1><p>Last text</p><blockquote>Said once</blockquote></body>")
    assert main_texts(spark, pages) == [*(f"Text {k}" for k in range(count - 1)), "Last text\n\nSaid once"]
    # A host whose pages are all equal has no template to tell.
    assert main_texts(spark, ["<body><h1>All news</h1><p>Same</p></body>"] * count) == ["All news\n\nSame"] * count


def test_pages_without_article_keep_their_text(spark):
    pages = [f"<body><div>Around {k}</div><article><p>Text {k}</p></article></body>" if k % 2 else f"<body><div>Plain {k}</div></body>" for k in range(30)]
    assert main_texts(spark, pages) == [f"Text {k}" if k % 2 else f"Plain {k}" for k in range(30)]


def test_names_that_only_mention_a_sidebar_drop_nothing():
    def kinds(page):
        found = Page(page)
        return [found.kind[node] for node, _ in found.blocks]
    assert kinds("<body class=has-sidebar><div class='content-with-sidebar'><p>x") == ["p"]
    assert main_text("<body class=has-sidebar><div class='content-with-sidebar'><h2 class=share-price>x", set()) == "x"
    assert main_text("<body><div class='widget area'><article class='post comments-closed'><p>x</article>y", set()) == "x"
    assert kinds("<div class='wide sidebar-left'>x</div><div id=ad_1>y</div><div role=navigation>z") == ["div.sidebar", "div.ad", "div.navigation"]
    assert main_text("<article>x<div id=comments><article>y", set()) == "x"
    assert main_text("<form id=page><main>x<form>y</form></main></form>", set()) == "x"


def test_adverts_within_a_line_go():
    assert main_text("<p>One <a class='ad advert'>Buy <a>this</a> now</a> two <span class=advertisement>Buy</span>three", set()) == "One two three"
    assert main_text("<p>One <a class=ad>Buy</p><p>two</p>", set()) == "One\n\ntwo"
    assert main_text("<p>One <a class=ad>Buy<p>two", set()) == "One\n\ntwo"


def test_broken_markup():
    """Made-up pages that no browser would like either."""
    assert main_text("<p title=don't>Hello world</p><p>it's me</p>", set()) == "Hello world\n\nit's me"
    assert main_text("<p title = 'a > b' data-x=\">\">x</p>", set()) == "x"
    assert main_text("a <svg>b <p>c</svg>e", set()) == "a e"
    assert main_text("a <svg>b <p>c", set()) == "a b\n\nc"
    n = 1 << 18
    begin = time.monotonic()
    for page in ["<a " * n, "<a x=\">\" " * n, "<p x='" * n, "<svg>" * n, "</x>" * n, "<div>a" * 10_000, "<li><b></li>" * n, "<!" * n,
                 "<body>" + "<i1>x</i1><i2>y</i2>" * 50_000, "<x>" * 10_000 + "</y><li></li>" * 50_000, "=" * n + "<b =" * n]:
        main_text(page, set())
    assert time.monotonic() - begin < 60
    assert main_text("<div>" * 10_000 + "deep", set()) == "deep"
