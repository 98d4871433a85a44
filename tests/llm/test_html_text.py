"""Page extraction on small pages made up for the tests, and line alignment against a plain table."""

from __future__ import annotations

import random

from tidemark.llm import html_text


def text_of(html: str) -> str:
    lines, main = html_text.read_lines(html)
    return html_text.main_text(html_text.Page(1, None, "", "", lines, main), [])


def test_only_the_article_stays():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head>
    <body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no</p> -->
    <div class="cookie-notice">We use cookies</div><div class="ad">Buy</div><div id="wrap" class="no-sidebar"><article>
    <h1>A &amp; B</h1><p><b>First
      line</b>d<br>second &copy; &#x41;<p>third <a href="x>y">link</a>
    <form><input name=q>Search</form><aside>See also</aside><script>x("<p>")</script><p>last &am</p>
    <section id="comments"><article><p>Nice post</p></article></section></article></div>
    <section class="comments"><p>Me too</p></section><footer>&copy; site</footer></body></html>"""
    assert text_of(page) == "A & B First lined second © A third link last &am"


def test_odd_markup():
    assert text_of("") == ""
    assert text_of("plain < text & more") == "plain < text & more"
    assert text_of("<p>one<p>two</article><b>bold") == "one two bold"
    assert text_of("<article><p>cut off <a href='") == "cut off"
    assert text_of("<p>" * 3000 + "deep") == "deep"


def test_shared_lines_go_between_neighbours(spark):
    def page(k, extra):
        return f"<div>Example Site</div><div>Top stories</div><div>Story {k} begins.</div><div>{extra}</div><div>All rights</div><div>It ends {k}.</div><div>Really {k}</div>"

    rows = [(k, f"http://a.example/news/{k}", page(k, f"Middle {k}")) for k in range(4)]
    rows += [(10, None, None), (10, "no url", "<p>x"), (11, "http://b.example/", page(9, "alone"))]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, host int")
    found = sorted((r.page_id, r.text, r.n_chars) for r in html_text.extract_text(frame.coalesce(1)).collect())
    assert [x[1] for x in found[:4]] == [f"Story {k} begins. Middle {k} It ends {k}. Really {k}" for k in range(4)]
    assert [x[1] for x in found[4:6]] == ["", "x"]
    assert found[6][1].startswith("Example Site Top stories Story 9")
    assert all(n == len(text) for _, text, n in found)
    assert html_text.extract_text(frame.limit(0)).count() == 0


def test_long_menus_go_and_copied_articles_stay(spark):
    menu = [f"<div>Section {k} of the site</div>" for k in range(12)]
    own = {k: [f"Report {k} opens.", f"It goes on with {k}.", f"So ends {k}."] for k in range(8)}
    own[5] = [*own[4][:2], "Printed."]
    rows = [(k, f"http://a.example/{k}", "".join([*menu[:6], *(f"<div>{x}</div>" for x in lines), *menu[6:]])) for k, lines in own.items()]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    assert {r.page_id: r.text for r in html_text.extract_text(frame).collect()} == {k: " ".join(x) for k, x in own.items()}


def test_copies_alone_on_their_host_stay():
    lines = [f"Line {k} of a long report." for k in range(20)]
    pages = [html_text.Page(k, None, "a.example", f"/{k}", [*lines, f"Copy {k}"], [False] * 21) for k in range(4)]
    assert html_text.main_text(pages[0], pages[1:]) == " ".join(pages[0].lines)


def test_wrappers_named_after_their_layout_stay():
    for name in ("no-sidebar", "with-sidebar", "has_sidebar"):
        assert text_of(f'<div class="{name}"><p>Text</p><div class="left-sidebar">Links</div></div>') == "Text"


def test_alignment_is_longest():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found = sorted(html_text.shared_lines(a, b))
        assert len(found) == table[-1][-1]
        rest = iter(b)
        assert all(a[k] in rest for k in found)
