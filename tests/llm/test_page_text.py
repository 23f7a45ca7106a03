import itertools
import random

from pyspark.sql import functions as F

from riskspark.llm.page_text import extract_text, main_text, minimum_cut

# Made-up pages for the tests.
BLOG = """<!doctype html><html><head><title>Site &ndash; Rain</title><style>p{}</style></head><body class="has-sidebar">
<div id="header"><a href="/">Home</a> <a href="/a">About us</a></div>
<div class="cookie-notice"><p>We use cookies to make this site better. Please accept them all.</p></div>
<div class="content with-ads"><div class="entry-header"><h1>Rain &amp; snow</h1></div>
<p>It rained   for a long <b>time</b>,\n and then it snowed.<p>Then it stopped.
<div class="ad-slot"><p>Buy the best umbrellas in town today, they never break and cost little!</p></div>
<ul><li>One drop<li>Two drops</ul>
<table><tr><td>Depth<td>4&nbsp;cm</table>
<form><label>Your mail</label><button>Send</button></form>
<div id="comments"><h2>Comments</h2><p>What a lovely article this is, thank you so much for it!</p></div></div>
<div class="sideBar"><p>Other people read this text about the weather as well, day after day.</p></div>
<div class="footer">&copy; Somebody. All rights reserved.</div></body></html>"""


def test_only_the_article_stays():
    assert main_text(BLOG).split("\n") == ["Rain & snow", "It rained for a long time, and then it snowed.", "Then it stopped.",
                                           "One drop", "Two drops", "Depth", "4 cm"]


def test_header_of_an_article_stays():
    page = "<header><p>The daily page</p></header><article><header><h1>Title</h1></header><p>Text.</p><footer>Tags</footer></article>"
    assert main_text(page) == "Title\nText."


def test_pages_without_named_elements():
    links = "".join(f"<div><a href='/{i}'>Topic number {i}</a></div>" for i in range(8))
    story = "".join(f"<div>Sentence {i} of the story, which is long enough to be one that people read.</div><div>Right.</div>" for i in range(4))
    found = main_text(f"<body>{links}{story}{links}</body>").split("\n")
    assert len(found) == 8 and not any("Topic" in line for line in found)


def test_broken_markup():
    assert main_text('<article><p><b>One.<br><p>Two &lt;p&gt; <i>and</i> a&#769; <script>var t="</p>";</script>half</article') .startswith("One.\nTwo <p> and á half")
    assert main_text("</div></p>just text. <!-- no end") == "just text."
    assert main_text(None) == main_text("") == main_text("<p> \n </p>") == ""
    assert len(main_text("<article>" + "<p>word.</p><span class=x>" * 20000).split("\n")) == 20000


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(150):
        n = rng.randrange(1, 8)
        worths = [rng.choice([0, rng.uniform(-3, 3)]) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(kept):
            return (sum(w for w, k in zip(worths, kept) if w > 0 and not k) - sum(w for w, k in zip(worths, kept) if w < 0 and k)
                    + sum(price for a, b, price in edges if kept[a] != kept[b]))
        assert abs(cost(minimum_cut(worths, edges)) - min(map(cost, itertools.product([False, True], repeat=n)))) < 1e-6


def test_table_of_pages(spark):
    rows = [(1, "u", BLOG), (1, "u", BLOG), (2, None, None), (None, "v", "<p>A sentence without an id.</p>")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("a clashing name")))
    rows = {(r["page_id"], r["n_chars"]) for r in found.collect()}
    assert found.count() == 4 and rows == {(1, len(main_text(BLOG))), (2, 0), (None, 25)}
