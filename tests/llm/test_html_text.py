import pytest

from regnet.llm import html_text, queries

PROSE = "The river runs past the old mill, under the bridge, and on to the sea where the boats wait for the tide."


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("   ", ""), ("<html><body></body></html>", ""), ("plain &amp; simple", "plain & simple"),
    (page(f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{PROSE}</p></article><footer>x</footer>"),
     f"Title {PROSE}"),
    # Unclosed paragraphs and bold text, a page that breaks off, a tag inside a script.
    (f"<body><script>var t='</p>';</script><article><p><b>Start<br><p>{PROSE}<p>{PROSE[:60]}",
     f"Start {PROSE} {PROSE[:60]}"),
    (page(f"<article><p>a<b>b</b>c &lt;d&gt;&nbsp;e\n\t f</p><div class='comments'><p>{PROSE}</p></div><p>{PROSE}</p>"
          "<aside><p>More, more, more</p></aside><form><p>Your name</p></form></article>"), f"abc <d> e f {PROSE}"),
    # No article element: the container with the paragraphs wins over the list of links.
    (page(f"<div id=links>{'<p><a href=/>Some link, and more, of this</a></p>' * 9}</div><div><h2>Head</h2><p>{PROSE}</p>"
          f"<p>{PROSE}</p><div class='cookie-notice'><p>{PROSE}</p></div></div><div class='sidebar'><p>{PROSE}</p></div>"),
     f"Head {PROSE} {PROSE}"),
    (page(f"<article><ul><li>one<li>two</ul><table><tr><td>x<td>y</table><p>{PROSE}</p></article>"),
     f"one two x y {PROSE}"),
    # Layout names on the element around the article, with and without an article element.
    *[(page(f"<div class='{name}'><{tag}><p>{PROSE}</p></{tag}><div class=sidebar><p>Other, news</p></div></div>"), PROSE)
      for name in ("layout has-sidebar", "content no-sidebar", "header-fixed", "comments-open") for tag in ("article", "div")],
    # A discussion longer than the article.
    (page(f"<div class=comments-open><div><p>{PROSE}</p></div><div id=comments>{f'<p>{PROSE}</p>' * 5}</div></div>"), PROSE),
    # Parts beside the article whose end tags are left out.
    (page(f"<article><ul><li class=share>Share<li>one</ul><p class=promo>Buy<p>{PROSE}</p>"
          f"<table><tr><td class=ads>Ad<td>x</table><div><aside>More</div><p>{PROSE}</p></article>"),
     f"one {PROSE} x {PROSE}"),
    # No article element: short last sections, and closing text in a part of its own.
    (page(f"<ul><li><a href=/>Home</a><li><a href=/>News</a></ul><div><section><h2>One</h2><p>{PROSE}</p><p>{PROSE}</p></section>"
          "<section><h2>Two</h2><p>Short end.</p></section></div><div><p>Thanks to all.</p></div>"),
     f"One {PROSE} {PROSE} Two Short end. Thanks to all."),
    # Sections of an article with names that other pages give to parts beside it.
    (page(f"<article><p>{PROSE}</p><section class='related-work'><h2>Others</h2><p>{PROSE}</p></section><div class=social><p>{PROSE}"
          f"</p></div><div class=related><a href=/>{PROSE}</a></div><div class='share-buttons'>Share this</div></article>"),
     f"{PROSE} Others {PROSE} {PROSE}"),
    ("<div>" * 5000 + PROSE + "</div>" * 5000, PROSE),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_pages_table(spark, sf001):
    rows = queries.page_main_text(spark, sf001).collect()
    pages = {r.page_id: r.html for r in queries.table(spark, sf001, "pages").collect()}
    assert len(rows) == len(pages)
    for row in rows:
        html = pages[row.page_id] or ""
        assert row.n_chars == len(row.text)
        heading = html.split("<h1>")[-1].split("</h1>")[0]
        assert row.text.startswith(html_text.main_text(heading)) and "©" not in row.text


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "u", "<p>" + "word " * 100_000)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text")
    assert sorted(r.n_chars for r in html_text.extract_main_text(table).collect()) == [0, 0, 499_999]
    assert html_text.extract_main_text(table.limit(0)).count() == 0
