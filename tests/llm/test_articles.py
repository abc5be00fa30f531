"""Article extraction from made-up sites."""

from __future__ import annotations

import pytest

from quarry.llm import articles

PAGES = "page_id bigint, url string, html string, text string, site string"  # two columns clash with names used inside


def extract(spark, pages):
    rows = [(i, url, html, "x", "y") for i, (url, html) in enumerate(pages)]
    found = articles.extract_articles(spark.createDataFrame(rows, PAGES)).collect()
    assert sorted(r.page_id for r in found) == list(range(len(pages)))
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def story(i):
    return [f"Story {i}", *(f"Paragraph {i}-{k} tells what happened on day {i * k}." for k in range(1, 3 + i % 3))]


def test_sites_without_telling_names(spark):
    """The template alone tells which element holds the articles and which texts are the site's own."""
    def page(i):
        title, *rest = story(i)
        return (f"<div class=q{i}><div><a href=/>Start</a><a href=/{i}>Next {i}</a></div><div><h1>{title}</h1><p>Follow us!</p>"
                + "".join(f"<p>{p}</p>" for p in rest) + "</div><div>All rights reserved</div></div>")

    found = extract(spark, [("http://plain.example.org/" + str(i), page(i)) for i in range(12)])
    assert found == ["\n".join(story(i)) for i in range(12)]


def test_marked_furniture_is_left_out(spark):
    """Named menus, notices, adverts, forms and comments go, also inside the article and on hosts with one page."""
    html = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a = "</p><article>no";</script></head>
    <body class="has-sidebar"><header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></ul></nav>
    <div id="cookie-notice">We use cookies</div><main><article class="post"><header><h1>Fish &amp; chips &#8211; a
    <i>short</i>  story</h1></header><!-- <p>no</p> --><p>One<br>two<p>Three &lt;3 <a href='x>y'>a > b</a>
    <div class="ad">Buy</div><ul><li>four<li>five</ul><form><p>Name</p></form><footer>Tags</footer>
    <section class="comments"><article class="comment">Great!</article></section></article></main>
    <aside>More</aside><footer>&copy;</footer>"""
    want = "Fish & chips – a short story\nOne two\nThree <3 a > b\nfour\nfive"
    assert extract(spark, [("https://user@one.example.org:80/a?b#c", html), (None, html), ("no address", html)]) == [want] * 3


def test_sites_of_copies_keep_their_articles(spark):
    page = "<html><body><article><h1>Same</h1><p>All pages say this.</p><p>And this.</p></article></body></html>"
    assert extract(spark, [("http://copy.example.org/" + str(i), page) for i in range(9)]) == ["Same\nAll pages say this.\nAnd this."] * 9


def test_odd_pages(spark):
    broken = ["", None, "<", "<p", "<!-- open", "<script>never closed", "a < b &", "</div></p>only text", "&#" + "9" * 5000 + ";"]
    assert extract(spark, [("http://odd.example.org/", html) for html in broken]) == [
        "", "", "<", "", "", "", "a < b &", "only text", "�"]
    assert extract(spark, []) == []


@pytest.mark.parametrize("part", ["<div>", "</p>", "<b>", "<a ", "<!--", "&", "<p>x", "<i a='", "<script>", "</section><div>"])
def test_long_pages_take_linear_time(part):
    articles.read_page(part * 100_000)
