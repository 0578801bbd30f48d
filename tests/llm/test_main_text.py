"""Main text of invented pages."""

import html
import random

from seatwise.llm.main_text import Page, extract_main_text

SCHEMA = "page_id long, url string, html string, host string, text string"
AROUND = """<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div id="cookie-notice">We use cookies on this site.</div><div class="ad">Buy a ticket now!</div>"""
BELOW = """<section id="comments"><article class="comment"><p>A reader writes a very long comment here, much longer
than the article itself, and goes on and on about buses and seats.</p></article></section>
<aside>Read more</aside><form>Search <input></form><noscript>Enable scripts</noscript><footer>&copy; Site</footer>"""


def text_of(body: str) -> str:
    return Page(f"<!DOCTYPE html><html><head><title>T</title><script>var a='<p>';</script></head><body class='has-sidebar'>"
                f"{AROUND}{body}{BELOW}</body></html>").text([])


def test_only_the_article_is_left():
    assert text_of("<div class='post'><h1>Night  buses</h1><p>One <b>two</b>three<br>four &amp; &lt;five&gt;.</p></div>"
                   ) == "Night buses One twothree four & <five>."


def test_open_tags_lists_tables_and_sections():
    assert text_of("<article><p>First<p><b>second <i>part</b><ul><li>x<li>y<ul><li>z</ul></ul><table><tr><td>a<td>b"
                   "<tr><td>c</table><section><p>Third.</section><div class='share-box'>Share</div></article>"
                   ) == "First second part x y z a b c Third."


def test_pages_that_end_early_or_have_no_tags():
    assert Page("<article><p>A long line of text that is cut off here</p><p cla").text([]) == (
        "A long line of text that is cut off here")
    assert Page("no tags & 1 < 2").text([]) == "no tags & 1 < 2"
    assert Page("").text([]) == Page("<p></p><br>").text([]) == ""
    deep = Page("<div>" * 3000 + "deep" + "<b>x" * 3000)
    assert deep.text([]) == "deep" + "x" * 3000


def test_pages_of_a_host_decide_together(spark):
    """The last page's longest container is a list of teasers; its host knows better."""
    r = random.Random(3)
    line = lambda n: " ".join(r.choice(["Bus", "fare", "döor", "R&D"]) for _ in range(n)) + "."
    rows, want = [], {}
    for i in range(12):
        article, list_size = [line(30), line(8)], 20
        if i == 11:
            article, list_size = [line(12), line(12)], 40
        want[i] = " ".join(article)
        page = (f"<body><div class='story-{i}'>" + "".join(f"<p>{html.escape(p)}</p>" for p in article) + "</div>"
                f"<div class='more'><p>{html.escape(line(list_size))}</p></div></body>")
        rows.append((i, f"HTTPS://user@Example.org:80/{i}", page, "clash", "clash"))
    assert Page(rows[-1][2]).text([]) != want[11]
    rows += [(12, None, "<p>no host</p>", None, None), (13, "not a url", None, None, None), (12, None, "<p>no host</p>", None, None)]
    got = extract_main_text(spark.createDataFrame(rows, SCHEMA)).select("page.page_id", "text").collect()
    assert sorted(got) == sorted([*want.items(), (12, "no host"), (12, "no host"), (13, "")])


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
