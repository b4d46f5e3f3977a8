"""Articles cut out of web pages. All pages are made up for the test."""

import random

from streetlens.llm import webpages

SCHEMA = "page_id long, url string, html string, host string, text string, slots int"


def _extract(spark, pages):
    rows = spark.createDataFrame([(i, url, html, "h", "t", 1) for i, (url, html) in enumerate(pages)], SCHEMA)
    found = webpages.extract_articles(rows)
    assert found.columns == ["page_id", "url", "text"]
    return [r.text for r in found.orderBy("page_id").collect()]


MARKED = """<!DOCTYPE html><HTML><head><title>A <b></title><script>var t="</article><p>no</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no</p> -->
<form id="page"><main><div class="cookie-notice">We use cookies</div>
<article class="post"><header><h1>Title &amp; more</h1></header><p>One  <b>two</b><br>three&nbsp;&lt;p&gt; a&#769;
<p title="a > b">Four<span class="ad-label">Advert</span><ul><li>five<li>six</ul>
<aside>Beside</aside><div class="share">Share</div><table><tr><td>7<td>8</table>last
<section id="comments"><article class="comment"><p>First!</p></article></section></article>
<div class="related"><p>See also</p></div></main></form><footer>&copy; Site</footer>"""


def test_parts_beside_a_marked_article_go(spark):
    expected = "Title & more\nOne two three <p> á\nFour\nfive\nsix\n7\n8\nlast"
    assert _extract(spark, [("http://a.b/1", MARKED)]) == [expected]


def _plain_page(rng, i):
    """Nothing in this page's names tells its parts apart."""
    words = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    body = [words(rng.randrange(1, 60)) for _ in range(rng.randrange(1, 5))]
    return "\n".join([f"Heading {i}", *body]), (
        "<html><body><div id=x1><div>Start</div><div>News from all over the world, every day and every night of the year</div></div>"
        f"<div id=x2><h2>Heading {i}</h2><div id=x4>Read this aloud</div>{''.join(f'<p>{b}</p>' for b in body)}</div>"
        "<div id=x3><div>Imprint and terms of use of this site, in force since the first of May</div></div></body></html>"
    )


def test_the_template_of_a_host_tells_its_articles_apart(spark):
    rng = random.Random(8)
    texts, pages = zip(*[_plain_page(rng, i) for i in range(60)])
    assert _extract(spark, [("http://a.b/", p) for p in pages]) == list(texts)
    # Alone, a page cannot tell fixed wording from its own.
    alone = _extract(spark, [(f"http://{i}.b/", p) for i, p in enumerate(pages)])
    assert all("Read this aloud" in t or t != text for t, text in zip(alone, texts))


def test_copies_on_a_host_keep_their_text(spark):
    same = "<html><body><article><h1>Same</h1><p>Every word of it.</p></article></body></html>"
    near = [same.replace("Same", f"Same {i}") for i in range(20)]
    assert _extract(spark, [("http://a.b/", same)] * 30) == ["Same\nEvery word of it."] * 30
    assert _extract(spark, [("http://a.b/", p) for p in near]) == [f"Same {i}\nEvery word of it." for i in range(20)]


def test_odd_pages(spark):
    pages = [
        (None, None), (None, ""), ("http://a.b/", "no markup"), ("x", "<"), ("x", "<p"), ("x", "<div><div></div>"), ("x", "<article></article><p>out</p>"),
        ("x", "<!-- never closed <p>x</p>"), ("x", "<script>never closed"), ("x", "<p>a</div></b>b</p></p>c"), ("x", "<article><p>\x00é🙂 &bogus; &#0;</article>"),
        ("x", "<article>" + "<div>" * 20_000 + "deep"), ("x", "<article>" + "<p>word " * 200_000),
    ]
    found = _extract(spark, pages)
    assert found[:11] == ["", "", "no markup", "<", "<p", "", "", "", "", "a\nb\nc", "\x00é🙂 &bogus; �"]
    assert found[11] == "deep" and found[12].count("\n") == 199_999
    assert _extract(spark, pages[:1] * 3) == [""] * 3
    assert webpages.extract_articles(spark.createDataFrame([], SCHEMA)).count() == 0
