"""Vector search and page extraction against brute force, with odd rows.

All vectors and pages here are made up for the tests.
"""

import time

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from procura.llm import covertree, topk, webtext
from procura.llm.grouping import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int, block string"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(4)
    base = draw.normal(size=(40, 8))
    near = base[draw.integers(0, 40, 160)] + draw.normal(scale=0.12, size=(160, 8))
    vectors = np.concatenate((base, near, np.tile(base[:1], (60, 1)))).astype(np.float32)
    made = [(i, v.tolist(), i % 2, "clash") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8]
    return made + [(900 + i, v, 0, None) for i, v in enumerate(odd)] + [(950, vectors[0].tolist(), None, None)]


def test_near_duplicate_vectors_match_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(covertree, "BLOCK_ROWS", 40)
    found = {r.vec_id: r for r in covertree.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    valid = [r for r in rows if r[0] < 900]
    units = np.array([r[1] for r in valid])
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([r[2] for r in valid])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    first = smallest_reachable(len(valid), *np.nonzero(near))
    assert [found[r[0]].n_links for r in valid] == near.sum(axis=1).tolist()
    assert [found[r[0]].component_id for r in valid] == first.tolist()
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in rows if r[0] >= 900)


def test_distant_blocks_never_meet(spark, monkeypatch):
    monkeypatch.setattr(covertree, "BLOCK_ROWS", 50)
    draw = np.random.default_rng(8)
    corners = np.eye(8)[draw.integers(0, 4, 1000)]
    units = corners + draw.normal(scale=0.02, size=(1000, 8))
    units /= np.linalg.norm(units, axis=1)[:, None]
    rows = [(i, "one", v.tolist()) for i, v in enumerate(units)]
    placed = covertree.gather(spark.createDataFrame(rows, "vec_id long, part string, unit array<double>")).persist()
    near = {r.block: set(np.argmax(r.units, axis=1)) for r in placed.groupBy("block").agg(F.collect_list("unit").alias("units")).collect()}
    pairs = covertree.meeting_blocks(placed, 0.93).collect()
    assert max(r["count"] for r in placed.groupBy("block").count().collect()) < 120 and len(near) >= 20
    assert len(pairs) < len(near) * (len(near) + 1) / 4
    narrow = [p for p in pairs if len(near[p.low]) == len(near[p.high]) == 1]
    assert narrow and all(near[p.low] == near[p.high] for p in narrow)
    linked = {(i, j) for i, j in zip(*np.nonzero(units @ units.T >= 0.93))}
    block = {r.vec_id: r.block for r in placed.select("vec_id", "block").collect()}
    met = {(p.low, p.high) for p in pairs}
    assert all((min(block[i], block[j]), max(block[i], block[j])) in met for i, j in linked)


@pytest.mark.parametrize("spread", [0.05, 0.5, 5.0])
def test_trees_find_all_links_in_clustered_and_scattered_points(spread):
    draw = np.random.default_rng(9)
    points = draw.normal(size=(12, 16))[draw.integers(0, 12, 700)] + draw.normal(scale=spread, size=(700, 16))
    points[600:] = points[5]
    points /= np.linalg.norm(points, axis=1)[:, None]
    near = points @ points.T >= 0.93
    np.fill_diagonal(near, False)
    for sides in ([np.arange(700)], [np.arange(300), np.arange(300, 700)]):
        counts, trees = np.zeros(700, int), [covertree.Node(points, side) for side in sides]
        covertree.linked_pairs(trees[0], trees[-1], 0.93, (counts, counts), [])
        expected = near.copy()
        if len(sides) == 2:
            expected[:300, :300] = expected[300:, 300:] = False
        assert counts.tolist() == expected.sum(axis=1).tolist()


def test_top_k_matches_a_full_sort(spark, rows, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 50)
    vectors = topk.whole_weights(spark.createDataFrame(rows, SCHEMA))
    valid = [r for r in rows if r[0] < 900 or r[0] == 950]
    weights = {r[0]: np.floor(256 * np.array(r[1])).astype(int) for r in valid}
    expected = []
    for query in (i for i in weights if i % 50 == 0):
        best = sorted((-int(weights[query] @ w), i) for i, w in weights.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, topk.top_k(vectors.filter("vec_id % 50 = 0"), vectors).collect())) == sorted(expected)


def test_every_pair_of_blocks_is_a_task_of_its_own(spark, rows, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 50)
    monkeypatch.setattr(topk, "_best_in_block", lambda k: count_pairs)

    def count_pairs(batches):
        pairs = sum(len(batch) for batch in batches)
        yield pd.DataFrame({"query_id": [TaskContext.get().partitionId()], "vec_id": [0], "score": [pairs]})

    vectors = topk.whole_weights(spark.createDataFrame(rows, SCHEMA))
    tasks = topk.top_k(vectors, vectors).collect()
    blocks = -(-vectors.count() // 50)
    assert len(tasks) == blocks**2 and all(t.score == 1 for t in tasks)


def test_empty_vector_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert covertree.near_duplicate_vectors(nothing).count() == 0
    assert topk.top_k(*[topk.whole_weights(nothing)] * 2).count() == 0


def page(number: int, region: str) -> str:
    return (
        f"<html><head><title>T{number}</title><script>var a='</p>{number}';</script></head><body><div class='top-nav'>Menu {number}</div>"
        f"<div class=ad>Buy {number}</div>{region}<div id='comments'><p>Nice {number}</p></div><footer>&copy; {number}</footer>"
    )


def test_main_text_of_pages_with_and_without_an_article_element(spark):
    words = lambda n: " ".join(f"story{n}x{k}" for k in range(30))
    rows, expected = [], {}
    for n in range(12):
        inner = f"<h1>Title  {n} &amp; more</h1><p><b>{words(n)}<br><p>Second\n part<i>s</i> {n}</p><aside>Also {n}</aside>"
        region = f"<article>{inner}</article>" if n % 2 else f"<div class='story'>{inner}</div>"
        rows.append((n, f"http://{'ab'[n % 2]}.example.com/{n}", page(n, region), "clash"))
        expected[n] = f"Title {n} & more {words(n)} Second parts {n}"
    rows += [(20, None, None, None), (21, "no address", "", None), (22, "http://a.example.com/x", "<article>alone", None)]
    expected |= {20: "", 21: "", 22: "alone"}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, wrapper string")
    found = {r.page_id: r for r in webtext.main_text(pages).collect()}
    assert {i: r.text for i, r in found.items()} == expected
    assert all(r.n_chars == len(r.text) for r in found.values())
    assert webtext.main_text(pages.limit(0)).count() == 0


def texts_of(spark, bodies: list[str]) -> list[str]:
    """Main text of pages of one host, in order."""
    rows = [(n, f"http://one.example.com/{n}", html) for n, html in enumerate(bodies)]
    found = webtext.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_text_beside_the_largest_container_stays(spark):
    long = lambda n: " ".join(f"part{n}x{k}" for k in range(60))
    post = "<body><div class=post><h1>Title {0}</h1><p>Intro {0}</p><div class=section><table><tr><td>{1}</table></div></div>"
    assert texts_of(spark, [post.format(n, long(n)) for n in range(8)]) == [f"Title {n} Intro {n} {long(n)}" for n in range(8)]


@pytest.mark.parametrize(
    "body",
    [
        "<body class='has-sidebar'><h1>Title {0}</h1><p>{1}</p><div class=sidebar>Other {0}</div>",
        "<body><h1>Title {0}</h1><div class='content no-comments'><p>{1}</p><div class=ad>Buy {0}</div></div>",
        "<body><form id=page><h1>Title {0}</h1><div>{1}</div><select><option>{0}</select></form><footer>{0}</footer>",
        "<body><article class='post no-sidebar'><h1>Title {0}</h1>{1}</article><div class=comments>Nice {0}</div>",
    ],
)
def test_content_stays_whatever_its_classes_say(spark, body):
    words = lambda n: " ".join(f"story{n}x{k}" for k in range(30))
    for pages in (1, 8):
        assert texts_of(spark, [body.format(n, words(n)) for n in range(pages)]) == [f"Title {n} {words(n)}" for n in range(pages)]


def test_text_that_all_pages_share_is_template(spark):
    words = lambda n: " ".join(f"story{n}x{k}" for k in range(30))
    bodies = [f"<body><article class='post n{n}'><p>{words(n)}</p><p>Read <b>more</b> at our shop.</p></article>" for n in range(20)]
    bodies[3] = "<body><article><p>Without the line</p></article>"
    expected = [words(n) for n in range(20)]
    expected[3] = "Without the line"
    assert texts_of(spark, bodies) == expected
    assert texts_of(spark, bodies[:1] * 9) == [f"{words(0)} Read more at our shop."] * 9


def test_adverts_longer_than_a_short_article_are_left_out():
    assert webtext.extract(f"<body><div class=ad>{'Buy ' * 50}</div><article>Short</article>", None) == "Short"
    assert webtext.extract(f"<body><div class=ad>{'Buy ' * 50}</div><article></article>", None) == ""


def test_alignment_counts_matching_nodes_in_order():
    a, b = (webtext.parse(h) for h in ("<ul><li>a<li>b</ul><p>x", "<ul><li>c</ul><div>y</div><p>z"))
    assert webtext.align(a, b)[0] == 4


def test_deep_pages_and_long_lists_are_aligned_quickly():
    deep = lambda n: "<div>" * 3000 + f"<p>Story {n}" + "</div>" * 3000
    assert webtext.align(webtext.parse(deep(1)), webtext.parse(deep(2)))[0] == 3002
    items = lambda n: "<ul>" + "".join(f"<li>{'<b>x</b>' if k % n == 0 else k}</li>" for k in range(2000)) + "</ul>"
    begun = time.monotonic()
    assert webtext.align(webtext.parse(items(7)), webtext.parse(items(9)))[0] > 4000 - 300 - 2000
    assert time.monotonic() - begun < 10
    wrapper = webtext.induce([deep(1), deep(2)])
    assert webtext.extract(deep(3), wrapper) == "Story 3"


def test_class_names_that_only_resemble_boilerplate_stay(spark):
    words = lambda n: " ".join(f"story{n}x{k}" for k in range(40))
    body = "<article><h1>Title {0}</h1><section class=related-work><p>{1}</p></section><div class=share-price>Up {0}</div><div class=related-posts>More {0}</div></article>"
    assert texts_of(spark, [body.format(n, words(n)) for n in range(8)]) == [f"Title {n} {words(n)} Up {n}" for n in range(8)]


def test_unnamed_lists_of_other_stories_are_left_out(spark):
    words = lambda n: " ".join(f"story{n}x{k}" for k in range(40))
    links = "".join(f"<li><a href=/{k}>Other story {{0}} number {k}</a></li>" for k in range(9))
    for body in (
        f"<body><div><h1>Title {{0}}</h1><p>{{1}}</p></div><div><p>More stories</p><ul>{links}</ul></div>",
        f"<body><article><h1>Title {{0}}</h1><p>{{1}}</p></article><div><p>Teaser {{0}} of another story</p><ul>{links}</ul></div>",
    ):
        assert texts_of(spark, [body.format(n, words(n)) for n in range(8)]) == [f"Title {n} {words(n)}" for n in range(8)]


def test_extracted_words_are_those_of_made_up_articles(spark):
    """Hosts with different templates: nearly all words of the articles, and nearly no others."""
    draw = np.random.default_rng(10)
    prose = lambda kind, n: " ".join(f"{kind}{k}" for k in draw.integers(0, 5000, n))
    templates = [
        "<body><div id=top-nav><a>{nav}</a><a>{nav}</a></div><article>{text}</article><section class=comments><p>{comment}</p></section><footer>{nav}</footer>",
        "<body><header>{nav}</header><div class=wrap><div class=post>{text}</div><div class='widget ads'>{nav}</div></div><div class=comment-list>{comment}</div>",
        "<body><form><table><tr><td>{text}<td><ul><li><a>{nav}</a><li><a>{nav}</a></ul></table><input value=x></form><div role=navigation>{nav}</div>",
    ]
    rows, articles = [], []
    for n in range(60):
        parts = [f"<p>{prose('word', int(draw.integers(5, 60)))}</p>" for _ in range(draw.integers(1, 9))]
        html = templates[n % 3].format(text=f"<h1>{prose('word', 5)}</h1>" + "".join(parts), nav=prose("nav", 4), comment=prose("comment", 12))
        rows.append((n, f"http://host{n % 3}.example.com/{n}", html))
        articles.append(html.count("word"))
    found = webtext.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    right = sum(r.text.count("word") for r in found)
    assert right >= 0.99 * sum(articles) and sum(len(r.text.split()) for r in found) <= 1.01 * right
