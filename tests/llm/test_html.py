"""Main text of hand-made pages and of the test pages, whose articles are known."""

from __future__ import annotations

import html as escapes
import os
import re

from adlens.llm.html import extract, main_text, merge, parse, wrapper_of
from adlens.llm.queries import page_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header>Site name</header><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use cookies</div>
{article}<aside>Most read</aside><div id=comments><p>First!</p></div><footer>&copy; 2024</footer>"""


def texts(spark, rows) -> dict:
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string, host string"), ["page_id", "host"])
    assert found.columns == ["page_id", "host", "text", "n_chars"]
    return {r.page_id: r.text for r in found.collect()}


def test_articles(spark):
    # Made up for this test.
    article = ("<article><header><h1>A &amp; B</h1></header><p>One <b>bold</b>\n word<br>more<p>Two &eacute; &lt;3"
               "<script>if (a</b) x('</p>')</script><form>Sign up</form><ul><li>x<li>y</ul></article>")
    rows = [(1, "http://a.org/1", PAGE.replace("{article}", article), "h")]
    assert texts(spark, rows) == {1: "A & B\n\nOne bold word more\n\nTwo é <3\n\nx\n\ny"}


def test_names_that_only_contain_a_boilerplate_word(spark):
    page = ('<body class="single-post has-sidebar"><div class="site-footer">Imprint</div><article class="comment">'
            '<h2 id="related-work">Related work</h2><p id="search-algorithms">Trees</p><h3 id="search">Search</h3>'
            '<figure><img src="a.png"><figcaption>A tree</figcaption></figure><div class="x share">Share</div></article>')
    plain = '<body class="single-post has-sidebar"><p>Text</p><div data-id="ad">More</div>'
    assert texts(spark, [(1, "http://a.org/1", page, "h"), (2, "http://b.org/1", plain, "h")]) == {
        1: "Related work\n\nTrees\n\nSearch\n\nA tree", 2: "Text\n\nMore"}


def test_parts_of_a_page_by_their_names():
    # Made up for this test.
    parts = ["comment-body", "user-comments", "comments-list", "sponsored-post", "advert-box", "ad_slot_3", "x site-footer"]
    inside = "".join(f'<div class="{name}">Other</div><section id="{name}"><p>Other</p></section>' for name in parts)
    text = ('<div class="header"><p>Title</p></div><div class="commentary">One</div><div class="share-prices">Two</div>'
            '<noscript>Three</noscript>')
    assert main_text(f"<article>{text}{inside}</article>", None) == "Title\n\nOne\n\nTwo\n\nThree"
    assert main_text(f'<div class="header">Site</div><div class="entry-header">Title</div>{inside}<p>Text', None) == "Title\n\nText"


def test_text_after_deep_markup():
    for depth in (10, 56, 60, 300):
        nest = "<div>" * depth + "deep" + "</div>" * depth
        thread = "<div>" * depth + '<div class="comments"><div><p>First!</div><div>Second!</div></div>' + "</div>" * depth
        page = f"<html><body><div><article><p>One</p>{nest}<p>Two</p>{thread}Three</article></div><p>Outside</p>"
        assert main_text(page, None) == "One\n\ndeep\n\nTwo\n\nThree"
        assert main_text("<div>" * depth + "<article>In</article>Out", None) == "In"


def test_all_articles_of_a_page(spark):
    usual = "<body><article>Story {}</article>"
    rows = [(i, f"http://a.org/{i}", usual.format(i), "h") for i in range(4)]
    rows.append((9, "http://a.org/9", "<body><article>Start</article><p>Between</p><section><article>Rest"
                 "<article>Inner</article></article></section><aside><article>Teaser</article></aside>", "h"))
    assert texts(spark, rows)[9] == "Start\n\nRest\n\nInner"


def test_template_lines_without_an_article_element(spark):
    rows = [(i, f"http://b.org/{i}", f"<div><div>Call us today</div><div><p>Story {i}</p><p>End {i}</p></div></div>", "h")
            for i in range(5)]
    assert texts(spark, rows)[3] == "Story 3\n\nEnd 3"


def test_template_lines_side_by_side(spark):
    rows = [(i, f"http://b.org/{i}", "<body><div>Call us</div><div>Open 9 to 5</div>"
             + "".join(f"<div>Story {i}.{k}</div>" for k in range(1 + i % 3)) + "<div>Write <b>to</b> us</div>", "h")
            for i in range(12)]
    assert texts(spark, rows) == {i: "\n\n".join(f"Story {i}.{k}" for k in range(1 + i % 3)) for i in range(12)}


def test_alignment_keeps_order_and_folds_repetitions():
    def wrapper(*lines: str) -> list:
        return wrapper_of(parse("".join(f"<p>{line}</p>" for line in lines)))

    both = merge(wrapper("Top", "a", "b", "c", "End"), wrapper("Top", "d", "End"))
    both = merge(both, wrapper("Top", "e", "f", "g", "h", "End"))
    assert [slot.line is None for slot in both] == [False, True, False]
    assert [len(slot.seen) for slot in both] == [3, 0, 3]


def test_copies_are_no_template(spark):
    page = "<body><h1>Title</h1><div><p>Only paragraph</p></div><div class='ad'>{}</div>"
    rows = [(i, f"http://a.org/{i}", page.format(i), "h") for i in range(5)]
    # A large host where only the copies have text at some place.
    rows += [(10 + i, f"http://b.org/{i}", f"<body><p>Story {i}</p>", "h") for i in range(9)]
    rows += [(20 + i, f"http://b.org/copy{i}", "<body><p>Story</p><table><tr><td>Cell</table>", "h") for i in range(4)]
    found = texts(spark, rows)
    assert {found[i] for i in range(5)} == {"Title\n\nOnly paragraph"}
    assert {found[20 + i] for i in range(4)} == {"Story\n\nCell"}


def test_odd_pages(spark):
    rows = [(1, None, None, None), (2, "", "", ""), (3, "x", "plain", "h"), (3, "x", "plain", "h"),
            (4, "http://c.org", "<div>" * 5000 + "deep" + "</div>" * 5000, "h"), (5, "http://c.org", "<article><p>cut &am", "h"),
            (6, "http://c.org", "<!-- open", "h"), (7, "http://c.org", "a < b <1> c" + "<a b='" * 50_000, "h")]
    found = texts(spark, rows)
    assert (found[1], found[2], found[3], found[4], found[5], found[6]) == ("", "", "plain", "deep", "cut &am", "")
    assert extract(spark.createDataFrame([], "page_id long, url string, html string"), ["page_id"]).count() == 0


def test_pages_table(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet")).select("page_id", "html")
    for row in page_text(spark, sf001).join(pages, "page_id").collect():
        article = re.search(r"<article>(.*?)</article>", row.html, re.S)[1]
        blocks = re.split(r"</?(?:p|h1|ul|li)>", article)
        lines = [" ".join(escapes.unescape(re.sub("<[a-z/]+>", " ", b)).split()) for b in blocks]
        assert row.text == "\n\n".join(filter(None, lines))
        assert row.n_chars == len(row.text)
