"""Main text of pages, and verdicts on urls with aliases."""

import time

from txnflow.llm.html_text import extract_text, main_text
from txnflow.llm.url_filter import RULES, alias_links, judge_urls

LONG = "A sentence with a few words, and some more. Then another one follows it, as in any article."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
    <header><a href="/">Home</a></header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>Head &amp; line</h1><p>{LONG}<script>var a = "<p>";</script> <b>bold</b><br>
    next&nbsp;line<p>Short.<ul><li>one<li>two</ul><form>Name <input></form><!-- gone --></article>
    <section id="comments"><p>{LONG} {LONG}</p></section><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == f"Head & line\n{LONG} bold next line\nShort.\none\ntwo"


def test_paths_decide_where_nothing_is_declared():
    page = f"<body><div><a href=/a>One</a> <a href=/b>Two</a></div><div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p></div><table><tr><td>Imprint</table></body>"
    assert main_text(page) == f"Title\n{LONG}\n{LONG}"


def test_text_beside_an_article_card():
    card = "<article class=card><h3>Also new</h3><p>A short teaser.</p></article>"
    text = f"<div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div>"
    expected = f"Title\n{LONG}\n{LONG}\n{LONG}"
    assert main_text(f"<body>{text}{card}</body>") == expected
    assert main_text(f"<body>{card}{text}</body>") == expected


def test_scores_decide_within_main():
    page = f"<main><h1>Title</h1><div><p>{LONG}</p><p>{LONG}</p></div><div><div><span>Get our letters</span></div></div></main>"
    assert main_text(page) == f"Title\n{LONG}\n{LONG}"


def test_layout_names_around_the_text():
    side = f"<div class=sidebar><div>About us, in short.</div></div><div id=comments><p>{LONG}</p></div>"
    text = f"<h1>Title</h1><p>{LONG}</p><p>{LONG} <span class=share>Share</span></p><div class=ad>Buy, now.</div><p>{LONG}</p>"
    expected = f"Title\n{LONG}\n{LONG}\n{LONG}"
    assert main_text(f"<body><div class='layout has-sidebar'><article>{text}</article>{side}</div></body>") == expected
    assert main_text(f"<body><div class='elementor-widget-text-editor'>{text}</div>{side}<div>Imprint</div></body>") == expected
    assert main_text("<body><div class='has-sidebar'><article><p>Short.</p></article></div></body>") == "Short."
    assert main_text("<body><div class='cookie-notice'>We use cookies.</div></body>") == ""


def test_long_comments_do_not_outweigh_the_text():
    comments = "<div id=comments>" + f"<article class=comment-body><p>{LONG} {LONG}</p></article>" * 60 + "</div>"
    text = f"<p>{LONG}</p>" * 8
    for page in (f"<main><article>{text}</article>{comments}</main>", f"<div class=has-sidebar><div>{text}</div>{comments}</div>"):
        assert main_text(page) == "\n".join([LONG] * 8)


def test_tables_and_nested_lists_within_the_text():
    table = "<div><table><tr><th>Year<th>Sum<tr><td>1999<td>12</table></div>"
    nested = "<ul><li>one<ul><li>inner<ul><li>deep</ul></ul><li>two</ul>"
    page = f"<body><div><a href=/>Home</a></div><div class=post><p>{LONG}</p>{table}<p>{LONG}</p>{nested}<p>{LONG}</p>{table}</div><div>Imprint</div></body>"
    cells = "Year\nSum\n1999\n12"
    assert main_text(page) == f"{LONG}\n{cells}\n{LONG}\none\ninner\ndeep\ntwo\n{LONG}\n{cells}"


def test_names_and_links_inside_an_article():
    # Made-up page: ids repeat the words of headings, and sources are links.
    text = "A sentence with some words, and more of them. " * 5
    page = f"""<body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{text}</p>
        <h2 id="related-work" class="related">Related work</h2><p>{text}</p><h2 id="comments-on-method">Comments</h2><p>{text}</p>
        <section id="search"><h2>Search</h2><p>{text}</p></section>
        <h2>Sources</h2><ul><li><a href=a>First source</a></li><li><a href=b>Second source</a></li></ul>
        <div class="comments"><p>Nice text!</p></div></article></body>"""
    found = main_text(page).split("\n")
    assert [x for x in found if len(x) < 50] == ["Title", "Related work", "Comments", "Search", "Sources", "First source", "Second source"]
    assert found.count(text.strip()) == 4


def test_badly_nested_pages_take_seconds():
    begun = time.monotonic()
    assert main_text("<article>" + "<div>some text, " * 50_000).count("\n") == 49_999
    assert "end" in main_text("<p><a <b " * 50_000 + "end")
    assert time.monotonic() - begun < 60


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, None, 1), (2, "u", "", 1), (3, "u", "<p", 1), (4, "u", "plain text", 1), (4, "u", "<p>" * 3000 + "deep", 1)], "page_id long, url string, html string, text int")
    rows = sorted((r["page_id"], r["text"], r["n_chars"]) for r in extract_text(pages).collect())
    assert [r[:2] for r in rows if r[0] != 3] == [(1, ""), (2, ""), (4, "deep"), (4, "plain text")]
    assert all(n == len(t) for _, t, n in rows)


def test_relative_link_targets(spark):
    base = "http://a.net/x/y/page?q=1#f"
    expected = {
        "index2.html": "http://a.net/x/y/index2.html",
        "../de/x": "http://a.net/x/de/x",
        "../../../z/.": "http://a.net/z/",
        "?id=3&amp;n=4": "http://a.net/x/y/page?id=3&n=4",
        "/r?a=1&amp;b=../c": "http://a.net/r?a=1&b=../c",
        "https://b.net/w": "https://b.net/w",
        "//c.net/w": "http://c.net/w",
        "#top": "http://a.net/x/y/page?q=1#top",
    }
    pages = spark.createDataFrame([(base, f'<link rel="canonical" href="{t}">') for t in expected] + [("http://d.net", "<link rel=canonical href=e>")], "url string, html string")
    assert sorted(r["target"] for r in alias_links(pages).collect()) == sorted([*expected.values(), "http://d.net/e"])


def test_blocks_spread_over_aliases(spark):
    rows = [
        (1, "http://a.net/x", '<link rel="canonical" href="http://b.example.org/es/1">', None, "block"),
        (2, "http://c.net/y#f", '<meta http-equiv="refresh" content="0; url=http://a.net/x">', None, "block"),
        (3, "https://q.org/z", "<link href=http://a.net/x rel=canonical>", "org/", "allow"),
        (4, None, None, None, "allow"),
        (5, "no host", "", None, "allow"),
        (6, "HTTP://WWW.Example.ORG/en/12?x", "", "example.org/en/1", "block"),
        (7, "http://alone.net", '<link rel="canonical" href="/home">', None, "allow"),
        (8, "http://notexample.org/es/", "", "org/", "allow"),
        (8, "http://notexample.org/es/", "", "org/", "allow"),
    ]
    pages = spark.createDataFrame([(*r[:3], "z") for r in rows], "page_id long, url string, html string, component string")
    found = judge_urls(pages, alias_links(pages), RULES).orderBy("page_id").collect()
    assert [(r["page_id"], r["rule"], r["verdict"]) for r in found] == [(r[0], r[3], r[4]) for r in rows]
    assert (found[5]["host"], found[5]["path"], found[3]["host"], found[3]["path"]) == ("www.example.org", "/en/12", "", "")
