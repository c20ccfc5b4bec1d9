"""Web pages, URLs and embeddings, on rows made up for the tests."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpath.llm import html, topk, urls, vectors

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href=/>Home</a><li><a href=/x>More</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div id=content><article><h1>Head &amp; line</h1><p>First   <b>bo</b>ld text, long enough to matter.<p>Second&nbsp;one<br>here
<!-- no --></p><form>Search <input></form></article><div class='comments'>Nice post!</div></div>
<aside>Side</aside><footer>&copy; us</footer></body>"""


def test_main_text_leaves_out_the_rest_of_the_page(spark):
    assert html.main_text(PAGE) == "Head & line First bold text, long enough to matter. Second one here"
    odd = [None, "", "<", "plain text", "<div><p>a<div>b</p></div>", "<body></body>", "<script>x", "<p>open <b>" * 3000]
    pages = spark.createDataFrame(list(enumerate([PAGE, *odd])), "page_id int, html string")
    found = [r["main_text"] for r in html.extract_main_text(pages).orderBy("page_id").collect()]
    assert found[:9] == [html.main_text(PAGE), "", "", "<", "plain text", "a b", "", "", " ".join(["open"] * 3000)]


TEXT = """<h1>Bridges</h1><p>The old bridge was closed in spring, as two of its pillars had moved.</p>
<p>Work on the new one begins <a href=/y>next year</a> and takes about ten months.</p>"""
AROUND = """<div class="main-nav"><a href=/>Home</a> <a href=/n>News</a> <a href=/c>Contact</a></div>
<div class="left-sidebar"><p>Our paper has been printed in this town for more than ninety years.</p></div>%s
<div><a href=/1>Ten towns to see</a><a href=/2>What to eat in June</a></div><div class="below">Printed by us.</div>
<div class="post-comments"><p>I crossed that bridge every day when I was a child.</p></div>
<div class="site-footer">All rights reserved.</div>"""


@pytest.mark.parametrize("around", ["<body>%s</body>", "<body><div id=page><div>%s</div></div></body>"])
@pytest.mark.parametrize("text", ["%s", "<div>%s</div>", "<article>%s</article>", "<div><section>%s</section></div>"])
def test_density_tells_the_main_text_from_what_surrounds_it(around, text):
    expected = ("Bridges The old bridge was closed in spring, as two of its pillars had moved. "
                "Work on the new one begins next year and takes about ten months.")
    assert html.main_text(around % (AROUND % (text % TEXT))) == expected
    twice = f"<section>{TEXT}</section><section>{TEXT}</section>"
    assert html.main_text(around % (AROUND % (text % twice))) == f"{expected} {expected}"


ARTICLES = {
    '<p>Words</p>': "Words",
    "<h2>Related work</h2><div class='related-work'><p>Others measured it before.</p></div>": "Related work Others measured it before.",
    "<p class=notice-period>The notice period is a month.</p><p id=share-price>Shares fell.</p>": "The notice period is a month. Shares fell.",
    "<p title=it's>Hello</p><p title='a > b' class = x data-q=\">\">you</p>": "Hello you",
    "One <b>two</i> three</b><br>four &lt;p&gt; &eacute;&#8211;": "One two three four <p> é–",
    "<ul><li>a<li>b <table><tr><td>c<td>d</table></ul>": "a b c d",
}
LEFT_OUT = ["<div class=ad>Buy</div>", "<div id='comments-section-2'>Nice post!</div>", "<div class=ad-slot-3>Buy more</div>",
            "<div class='x related-posts'><a href=/>Next</a></div>", "<div class='share-it-now'><a href=/>Tell</a> <a href=/>all</a></div>",
            "<ul class=social-links><li>Us</ul>", "<div class=comments-of-readers><p>First!</p></div>"]


def test_article_is_cut_out_whole():
    """Every part of the article is found, whatever stands between the parts, and nothing else is."""
    rng = np.random.default_rng(9)
    for _ in range(200):
        parts = rng.choice(list(ARTICLES), rng.integers(2, 9))
        page = "".join(f"<div>{part}</div>{rng.choice(LEFT_OUT)}" for part in parts)
        page = f"<body><nav><a href=/>Home</a></nav><article>{page}</article><footer>Us</footer></body>"
        assert html.main_text(page) == " ".join(ARTICLES[part] for part in parts), page


@pytest.mark.parametrize("part", ["a <b c ", "a <b c=\" ", "</p>x", "<div>x</p>", "<b>x</i>", "<span>x<p>y</p>", "<a b='c\"", "<", "<!-", "=\"'", "<i =",
                                  "<li>x</b>", "<p><td>x", "<script"])
def test_bad_pages_take_linear_time(part):
    start = time.process_time()
    html.main_text("<article><p>x \" ' " + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20  # a few seconds at most; quadratic time would be hours


def test_a_form_around_the_page_keeps_its_text():
    search = "<form><label>Search for</label> <input> in all years</form>"
    text = html.main_text(f"<body><div>{TEXT}</div></body>")
    assert html.main_text(f"<body>{search}<div>{TEXT}</div></body>") == text != ""
    controls = "<label>Your name</label><input><button>Send</button>"
    assert html.main_text(f"<body><form action=/>{controls}<div>{TEXT}</div></form></body>") == text
    assert html.main_text(f"<body><form><article>{TEXT}</article>{controls}</form></body>") == text


def plain_verdict(host, path, rules):
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:] if fits else (None, "allow")


def test_url_rules_equal_a_check_of_every_rule(spark, monkeypatch):
    monkeypatch.setattr(urls, "RANGE_ROWS", 50)
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("example.com", "/en/a", "allow"), ("ample.com", "", "block"), ("org", "", "block")]
    hosts = ["com", "example.com", "WWW.Example.com", "a.www.example.com", "xexample.com", "b.net", "x.org", "other", "", "1.2"]
    paths = ["", "/", "/en/", "/en/abc?q=/es/", "/es/x#top", "/en", "?a=://b"]
    rows = [f"http://{h}{p}" for h in hosts for p in paths] + ["http://example.com/en/1"] * 400 + [None, "", "no-scheme/en/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(rows)], "page_id long, url string, rule string")
    found = urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert sorted(r["page_id"] for r in found) == list(range(len(rows)))
    for r in found:
        rest = (rows[r["page_id"]] or "").partition("://")[2]
        host = rest.split("/")[0].split("?")[0].split("#")[0]
        path = rest[len(host):].split("?")[0].split("#")[0]
        assert (r["host"], r["path"]) == (host.lower(), path)
        assert (r["rule"], r["verdict"]) == plain_verdict(host.lower(), path, rules), r


@pytest.mark.parametrize("width", [3, 64])
def test_top_k_equals_a_full_scan(spark, width):
    rng = np.random.default_rng(width)
    x = rng.integers(-200, 200, (900, width))
    x[100:130] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5, x[5].tolist()), (2000, None), (None, x[0].tolist())]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    assert got == {q: sorted(((int(x[i] @ x[q]), i) for i in range(900) if i != q), key=lambda s: (-s[0], s[1]))[:5]
                   for q in range(0, 900, 50)}


def test_top_k_of_few_rows(spark):
    rows = [(0, [1, 2]), (1, [3]), (2, [])]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 3), (0, 2, 2, 0)]
    assert topk.top_k(found.select("vec_id", F.array("score").alias("vector")).limit(0), F.lit(True)).count() == 0


def test_vector_links_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VALUES", 3200)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(300, 32))
    x = np.repeat(centres, 4, axis=0) + rng.normal(size=(1200, 32)) * 0.15
    x[:150] = x[0] + rng.normal(size=(150, 32)) * 0.02
    x[150:170] = x[150]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000 + i, v) for i, v in enumerate(odd)] + [(None, x[0].tolist())]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows)
    got = {r["vec_id"]: r for r in found}
    assert all(got[5000 + i]["n_links"] == 0 and got[5000 + i]["kept"] for i in range(len(odd)))
    true = near.sum(axis=1) - 1
    links = np.array([got[i]["n_links"] for i in range(1200)])
    assert (links <= true).all() and links.sum() >= 0.97 * true.sum()
    assert got[10]["component_id"] == 0 and got[160]["component_id"] == 150 and got[160]["kept"] is False


@pytest.mark.parametrize("directions, rows", [(2, 1500), (3, 3000), (8, 4000)])
def test_no_link_is_lost_along_few_directions(spark, monkeypatch, directions, rows):
    monkeypatch.setattr(vectors, "BLOCK_VALUES", 30_000)
    rng = np.random.default_rng(directions)
    x = rng.normal(size=(rows, directions)) @ rng.normal(size=(directions, 64))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vectors.near_duplicate_vectors(frame).collect()
    assert {r["vec_id"]: r["n_links"] for r in found} == dict(enumerate(true.tolist()))


def test_vectors_of_all_lengths_link(spark):
    rng = np.random.default_rng(1)
    pairs = [(n, rng.normal(size=n)) for n in [8] * 40 + [3, 5, 12, 20]]
    rows = [(2 * i + k, (v * (1 + k)).tolist()) for i, (_, v) in enumerate(pairs) for k in (0, 1)] + [(900, [*pairs[0][1].tolist(), 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(frame, min_cosine=0.999).collect()}
    assert all(found[i]["component_id"] == i - i % 2 and found[i]["n_links"] == 1 for i in range(88)) and found[900]["n_links"] == 0
    assert vectors.near_duplicate_vectors(frame.limit(0)).count() == 0
