"""Page texts, URL verdicts and vector search on small made-up pages and vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import neighbours, pages, urls


def page(article: str, advert: str = "Buy now") -> str:
    return (
        '<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page">'
        '<header><h2>Site</h2></header><nav><a href="/a">Menu</a></nav><script>var x="<p>no</p>";</script>'
        f'<div class="teaser">{advert}</div><div class="post-12 content">{article}'
        '<div class="comments"><p>First!</p></div><form><p>Your mail</p></form></div>'
        "<aside><p>Side</p></aside><footer>&copy; me</footer></body></html>"
    )


def texts_of(session, rows) -> dict:
    table = session.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in pages.extract(table).collect()}


def test_text_without_what_surrounds_it(corpus_session):
    article = "<h1>A &amp; B</h1><p>One<br>two\n  three <b>bold</p><p>a < b &#8364;<ul><li>x<li>y</ul>"
    found = texts_of(corpus_session, [(1, "http://a.example/1", page(article))])
    assert found[1] == "A & B\n\nOne two three bold\n\na < b €\n\nx\n\ny"


def test_pages_of_a_host_agree(corpus_session):
    # The last page has a long advertisement and a short article.
    rows = [(i, f"http://a.example/{i}", page(f"<p>{'word ' * 50}</p><p>{i}</p>")) for i in range(5)]
    rows.append((9, "http://a.example/9", page("<p>Short.</p>", advert="<p>" + "buy " * 80 + "</p>")))
    assert texts_of(corpus_session, rows)[9] == "Short."


@pytest.mark.parametrize("tag", ["article", "main", 'div class="post"'])
def test_articles_in_parts_stay_whole(corpus_session, tag):
    long, short = "long " * 200, "A short part."
    parts = f'<section class="a"><p>{long}</p></section><section class="b"><p>{short}</p></section><ul><li>x</ul>'
    article = f"<{tag}><h1>Title</h1><p>Introduction.</p>{parts}</{tag.split()[0]}>"
    whole = f'<body><div id="page"><div class="teaser">Buy now</div>{article}</div></body>'
    found = texts_of(corpus_session, [(i, f"http://a.example/{i}", whole) for i in range(3)])
    assert set(found.values()) == {f"Title\n\nIntroduction.\n\n{long.strip()}\n\n{short}\n\nx"}


WRAPPERS = ["elementor-widget-container", "content has-sidebar", "no-header", "post no-comments"]


@pytest.mark.parametrize("name", WRAPPERS)
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_names_do_not_hide_the_article(name, tag):
    beside = '<div class="sidebar"><p>Side</p></div><div class="comments"><article><p>First!</p></article></div>'
    article = f"<{tag}><h1>Title</h1><p>{'word ' * 50}</p></{tag}>"
    whole = f'<body><div class="{name}">{article}{beside}</div></body>'
    assert pages.main_text(whole, None) == "Title\n\n" + ("word " * 50).strip()


def test_an_article_in_many_named_elements():
    part = '<div class="element-{0}"><div class="elementor-widget-container"><p>Part {0} of it.</p></div></div>'
    share = '<div class="elementor-widget-share"><p>Tell others</p></div>'
    whole = f"<body><div id='page'>{''.join(map(part.format, 'abcd'))}{share}</div></body>"
    assert pages.main_text(whole, None) == "\n\n".join(f"Part {i} of it." for i in "abcd")


def test_long_comments_and_sidebars_stay_out():
    long = f"<p>{'talk ' * 60}</p>"
    for tag in ("article", "div"):
        post = f"<{tag}><p>{'word ' * 30}</p></{tag}>"
        whole = f'<body><main>{post}<div id="comments">{long}</div></main><div class="sidebar">{long}</div></body>'
        assert pages.main_text(whole, None) == ("word " * 30).strip()


def test_a_host_keeps_named_elements_around_its_articles(corpus_session):
    wrapped = '<body><div class="content has-sidebar"><p>{}</p></div><div class="teaser"><p>{}</p></div></body>'
    rows = [(i, f"http://a.example/{i}", wrapped.format("word " * 50, "Buy now")) for i in range(5)]
    rows.append((9, "http://a.example/9", wrapped.format("Short.", "buy " * 80)))
    assert texts_of(corpus_session, rows)[9] == "Short."


def test_odd_pages(corpus_session):
    rows = [
        (1, None, None),
        (2, "http://a.example", ""),
        (3, "no url", "plain text"),
        (4, "http://a.example", "<p>unclosed <a href='x>y"),
        (5, "http://b.example", "<!-- open comment <p>x</p>"),
        (6, None, "<p>" + "long " * 100_000 + "</p>"),
        (6, None, "<p>repeated id</p>"),
        (7, "http://b.example", "<div>" * 2000 + "deep"),
    ]
    table = corpus_session.createDataFrame(rows, "page_id long, url string, html string")
    found = pages.extract(table.withColumn("host", F.lit("own"))).collect()
    assert {r.host for r in found} == {"own"}
    texts = {r.page_id: r.text for r in found if r.page_id != 6}
    assert (texts[1], texts[2], texts[3], texts[5], texts[7]) == ("", "", "plain text", "", "deep")
    assert texts[4].startswith("unclosed")
    assert pages.extract(table.limit(0)).count() == 0


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


def verdicts(session, rows, links=()) -> dict:
    table = session.createDataFrame(rows, "page_id long, url string")
    rules = session.createDataFrame(RULES, "host string, path string, verdict string")
    linked = session.createDataFrame(list(links), "source string, target string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(table, rules, linked).collect()}


def test_longest_rule_decides(corpus_session):
    rows = [
        (1, "HTTP://M.Example.com/en/x?q=/es/#f"),
        (2, "http://www.example.com/en/"),
        (3, "http://notexample.com/en/"),
        (4, "https://a.net/es"),
        (5, "https://a.net/es/1"),
        (6, None),
        (7, "no scheme.com/"),
        (8, "http://example.com"),
    ]
    assert verdicts(corpus_session, rows) == {
        1: ("m.example.com", "/en/x", "example.com/en/", "block"),
        2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("notexample.com", "/en/", "com/", "allow"),
        4: ("a.net", "/es", None, "allow"),
        5: ("a.net", "/es/1", "net/es/", "block"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("example.com", "", None, "allow"),
    }


def test_aliases_share_decisions(corpus_session):
    chain = [f"http://x{i}.org/" for i in range(6)]
    links = [*zip(chain, chain[1:]), (chain[5] + "#part", "http://a.net/es/1")]
    links += [("http://y.org/", "http://a.net/es/2"), ("http://y.org/", "http://b.com/"), (None, chain[0])]
    rows = [*enumerate(chain), (10, "http://y.org/"), (11, "http://b.com/"), (12, "http://a.net/es/2"), (13, "http://z.org/")]
    found = {i: v[3] for i, v in verdicts(corpus_session, rows, links).items()}
    assert found == {**{i: "block" for i in range(6)}, 10: "allow", 11: "allow", 12: "block", 13: "allow"}


def test_links_from_html(corpus_session):
    rows = [
        ("http://a.org/x", '<link href="/y?a=1&amp;b=2" rel="canonical">'),
        ("https://a.org/x", "<LINK rel=canonical href=//b.org/z>"),
        ("http://c.org/", '<meta http-equiv="refresh" content="0; url=http://d.org/">'),
        ("http://e.org/", '<link rel="stylesheet" href="/s.css">'),
        (None, '<link rel="canonical" href="http://f.org/">'),
        ("http://g.org/", None),
    ]
    table = corpus_session.createDataFrame(rows, "url string, html string")
    assert {(r.source, r.target) for r in urls.page_links(table).collect()} == {
        ("http://a.org/x", "http://a.org/y?a=1&b=2"),
        ("https://a.org/x", "https://b.org/z"),
        ("http://c.org/", "http://d.org/"),
    }


def test_relative_links_and_capitals_in_hosts(corpus_session):
    targets = {
        "next.html": "http://a.org/x/next.html",
        "./next.html?u=http://b.org/": "http://a.org/x/next.html?u=http://b.org/",
        "../up/": "http://a.org/up/",
        "../../..": "http://a.org/",
        "/y/../z": "http://a.org/z",
        "?page=2": "http://a.org/x/page?page=2",
        "mailto:b": None,
    }
    rows = [("http://a.org/x/page?q=/1", f'<link rel="canonical" href="{target}">') for target in targets]
    rows.append(("http://c.org", '<link rel="canonical" href="d">'))
    table = corpus_session.createDataFrame(rows, "url string, html string")
    found = sorted(r.target for r in urls.page_links(table).collect())
    assert found == sorted([*filter(None, targets.values()), "http://c.org/d"])

    links = [("HTTP://w.org/", "http://A.net/es/1")]
    rows = [(1, "http://W.org/#top"), (2, "http://w.org/P"), (3, "http://w.org/")]
    found = {i: v[3] for i, v in verdicts(corpus_session, rows, links).items()}
    assert found == {1: "block", 2: "allow", 3: "block"}


def exact(vectors: dict, query: int, count: int) -> list:
    own = np.array(vectors[query], np.float32).astype(float)
    scored = [(-float(np.array(v, np.float32).astype(float) @ own), i) for i, v in vectors.items() if i != query]
    return [i for _, i in sorted(scored)][:count]


@pytest.mark.parametrize("scale", [0.0, 1.0])
def test_recall_against_brute_force(corpus_session, monkeypatch, scale):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 700)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 16)) * np.exp(scale * rng.normal(size=(2000, 1)))
    vectors = {i: p.tolist() for i, p in enumerate(points)}
    table = corpus_session.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, 10).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = [len(set(exact(vectors, q, 10)) & set(found[q])) / 10 for q in range(0, 2000, 20)]
    assert np.mean(hits) >= 0.9


def test_equal_and_odd_vectors(corpus_session):
    same = {i: [1.0, 0.0] for i in range(1, 60)}
    odd = [(100, None), (101, []), (102, [0.0, 0.0]), (103, [1.0, None]), (104, [float("nan"), 1.0]), (None, [1.0, 1.0])]
    odd += [(105, [float("inf"), 1.0]), (5, [1.0, 0.0])]
    table = corpus_session.createDataFrame([*same.items(), (70, [0.0, 1.0]), *odd], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id").isin(3, 70, 100), 5).collect()
    by = {q: [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (3, 70, 100)}
    assert by[3] == [(i, 1.0) for i in (1, 2, 4, 5, 6)]
    assert by[70] == [(i, 0.0) for i in (1, 2, 3, 4, 5)]
    assert by[100] == []
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_articles_in_page_forms_and_sections_with_telling_names_stay():
    text = "A sentence of the article that goes on for a while. " * 4
    page = f"""<body><form id="aspnet"><div class="menu"><a href="/">Home</a></div><article><h1>Title</h1><p>{text}</p>
    <section class="related-work"><p>Others have tried this.</p></section>
    <div class="code-toolbar"><pre>print(1)</pre></div><div class="related-posts"><p>Read this too</p></div>
    </article></form></body>"""
    found = [b.text for b in pages.blocks(page)]
    assert found == ["Title", text.strip(), "Others have tried this.", "print(1)"]
