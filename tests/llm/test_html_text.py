"""Main text of invented pages, made up for these tests."""

from __future__ import annotations

from newswire.llm.html_text import extract_main_text, main_text

PARAGRAPH = "A sentence, with commas, that is long enough to count, goes on for a while here."


def test_surroundings_go_and_the_article_stays():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
      <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- note --><div class="ad">Buy, buy, buy.</div>
      <div class="cookie-notice">We use cookies.</div><article><header><h1>Head &amp; line</h1></header><p><b>{PARAGRAPH}<br><p>Two\n  spaces&nbsp;&eacute; &lt;b&gt;</p>
      <ul><li>one<li>two</ul><p></p><form><input><button>Send</button></form></article>
      <section id="comments"><p>{PARAGRAPH * 9}</p></section><aside><p>{PARAGRAPH}</p></aside><footer>&copy; us</footer></body></html>"""
    assert main_text(page).split("\n\n") == ["Head & line", PARAGRAPH, "Two spaces é <b>", "one", "two"]


def test_scores_find_the_container_without_an_article_element():
    links = "".join(f'<li><a href="/{i}">A link, with, commas, {i}</a></li>' for i in range(30))
    page = f"<body><div><ul>{links}</ul></div><div><div><h2>Title</h2>{f'<p>{PARAGRAPH}</p>' * 5}<p>End.</p></div></div><div>Small print</div>"
    assert main_text(page) == "\n\n".join(["Title", *[PARAGRAPH] * 5, "End."])


def test_wrappers_of_the_whole_page_stay_whatever_their_names():
    side = '<div class="sidebar"><p>Read this, too.</p></div>'
    article = f"<h1>Title</h1>{f'<p>{PARAGRAPH}</p>' * 3}"
    want = "\n\n".join(["Title", *[PARAGRAPH] * 3])
    assert main_text(f'<body><div class="content-sidebar-wrap"><main>{article}</main>{side}</div></body>') == want
    assert main_text(f'<body><div id="page" class="site has-sidebar"><div>{article}</div>{side}</div></body>') == want
    assert main_text(f'<body><form><select><option>A</select><div>{article}</div><button>Go</button></form>{side}</body>') == want
    assert main_text(f'<body><article><div class="social share">{article}</div></article><div class="related"><article><p>Other.</p></article></div>') == want


def test_odd_pages(spark):
    pages = [None, "", "plain text", "<p>cut off <b>he", "<div>" * 3000 + "deep" + "</div>" * 3000, "<script>x", "&#0;&bogus; <p", "<p>" + "long, " * 50_000]
    table = spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages)], "page_id int, html string, text string")
    got = [r.text for r in extract_main_text(table).orderBy("page_id").collect()]
    assert got[:6] == ["", "", "plain text", "cut off he", "deep", ""] and len(got[7]) == 299_999
    assert extract_main_text(table.limit(0)).count() == 0
