"""Article extraction on small pages made up for the tests."""

import pytest

from ledgerlens.llm.article_text import article_text, extract_articles

LONG = "A paragraph of the article, with several words in it. " * 6
PARAGRAPH = LONG.strip()


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("  \n ", ""),
        ("<nav>Menu</nav><script>track('</p>')</script>", ""),
        ("Only text &amp; no tags", "Only text & no tags"),
        ("<article><p>A &amp;lt; B,&nbsp;caf&eacute;\n\n x<br>y</p></article>", "A &lt; B, café x y"),
        ("<p>one <b>two<p>three<td>four", "one two\nthree\nfour"),
        ("<article><p>a &lt; b and c < d</p><!-- <p>no</p> --><p>e</p>", "a < b and c < d\ne"),
        ("<article><p title='a > b'>x</p><img alt=\"c > d\"><p>y</p></article>", "x\ny"),
    ],
)
def test_text_of_a_page(page, text):
    assert article_text(page) == text


def test_surroundings_are_left_out():
    page = f"""<html><head><title>Title</title><style>p {{}}</style></head><body class="has-sidebar no-comments">
      <header><a href="/">Site</a></header><nav><ul><li><a>News</a><li><a>Sport</a></ul></nav>
      <div class="cookie-notice">We use cookies, as everybody does. <button>Fine</button></div>
      <div class="ad">Buy this, and that. Now.</div>
      <article><header><h1>A headline</h1></header><p>{LONG}</p>
        <ul><li>first<li>second</ul><div class="AdSlot">Buy more.</div><form><label>Mail</label><input></form>
        <h2>Short</h2><p>End.</p></article>
      <aside>{LONG}</aside>
      <section id="comments"><h3>Comments</h3><article class="comment"><p>{LONG * 3}</p></article></section>
      <footer>&copy; Site. All rights reserved.</footer></body></html>"""
    assert article_text(page) == f"A headline\n{PARAGRAPH}\nfirst\nsecond\nShort\nEnd."


def test_an_unmarked_article_is_found_by_its_tag_paths():
    page = f"""<body><div><a href=1>Home</a> <a href=2>News</a></div><div><span>12 March</span></div>
      <div><div><h1>A headline</h1><p>{LONG}</p><ul><li>a point</ul><p>{LONG}</p></div></div>
      <div>Imprint</div><div><a href=3>Contact</a></div></body>"""
    assert article_text(page) == f"A headline\n{PARAGRAPH}\na point\n{PARAGRAPH}"


def test_a_page_inside_a_form_keeps_its_article():
    assert article_text(f"<form id='page'><h1>T</h1><div>{LONG}</div></form>") == f"T\n{PARAGRAPH}"
    assert article_text(f"<form><nav>Menu</nav><h2>T</h2><div>{LONG}</div><form>Search</form></form>").startswith(f"T\n{PARAGRAPH}")
    assert article_text("<nav>Menu</nav><form><label>Name</label></form>") == ""


def test_an_article_without_headline_is_found():
    page = f"<body><div><span>Some words, by the way.</span></div><article><p>{LONG}</p><p>End.</p></article><div>Some words, as before.</div>"
    assert article_text(page) == f"{PARAGRAPH}\nEnd."


def test_names_about_the_page_are_no_asides():
    assert article_text(f"<article class='post tag-cookies comments-open'><h2>T</h2><p>{LONG}</p></article>") == f"T\n{PARAGRAPH}"


def test_broken_markup_takes_linear_time():
    for part in ("<b>", "<a x", "<!--", '<a ="', "<div>x", "<i><div></i>"):
        article_text(part * 100_000 + "<div></div>" * 50_000)


def test_pages_keep_their_rows_and_other_columns(spark):
    pages = spark.createDataFrame(
        [(1, "<article>x</article>", "old", "a"), (1, "<article>x</article>", "old", "a"), (2, None, None, None), (3, f"<p>{LONG * 9000}</p>", "", "b")],
        "page_id long, html string, text string, `a.b` string",
    )
    got = extract_articles(pages)
    assert got.columns == ["page_id", "a.b", "text"]
    assert sorted((r[0], r[1], len(r[2])) for r in got.collect()) == [
        (1, "a", 1), (1, "a", 1), (2, None, 0), (3, "b", len((LONG * 9000).strip())),
    ]
    assert extract_articles(pages.limit(0)).count() == 0
