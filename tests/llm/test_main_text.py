"""The pages here are made up for the tests."""

import re
from html import unescape

from hoverline.llm.main_text import extract_main_text, page_texts
from tests.llm.rows import prose


def page(body, head="<title>T</title><script>var t='</p>';</script>"):
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


ARTICLE = ("<h1>Title &amp; more</h1><p>First  <b>bold</b>\nline<br>goes&nbsp;on.<p>Second &#233;.</p>"
           "<div class='ad'>Buy now</div><ul><li>One<li>Two</ul>")
TEXT = "Title & more\nFirst bold line goes on.\nSecond é.\nOne\nTwo"
AROUND = ("<header><a href='/'>Home</a></header><nav><ul><li><a href='/a'>A</a></li></ul></nav>"
          "<div class='cookie-notice'>We use cookies</div>{}<aside>More</aside>"
          "<form><p>Search</p></form><footer>&copy; us</footer>")


def texts_of(spark, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")
    return {r.page_id: r.text for r in extract_main_text(pages).collect()}


def test_article_without_furniture(spark):
    rows = [(1, "http://a.example/1", page(AROUND.format(f"<article>{ARTICLE}</article>")), 0),
            (2, "http://b.example/1", page(AROUND.format(
                f"<div class='post-17'>{ARTICLE}<div class='comments'><p>{prose(1, 300)}</p></div></div>")), 0)]
    assert texts_of(spark, rows) == {1: TEXT, 2: TEXT}


def test_host_votes_on_the_path(spark):
    rest = "<div class='teasers'><p>{}</p></div>"
    rows = [(i, f"http://h.example/{i}", page(
        f"<div class='post-{i}'><p>{prose(i, 90)}</p></div>" + rest.format("Short.")), 0) for i in range(5)]
    rows.append((9, "http://h.example/9", page(
        "<div class='post-9'><p>Brief news.</p></div>" + rest.format(prose(77, 200))), 0))
    assert texts_of(spark, rows)[9] == "Brief news."


def test_parts_beside_the_longest_container(spark):
    long = prose(3, 200)
    body, more = f"<div class='body'><p>{long}</p></div>", "<div class='more'><p>Other news.</p></div>"
    top = "<h1>Title</h1><p>Lead</p>"
    bodies = [
        f"<article>{top}{body}</article>{more}", f"<main><section><p>Title</p><p>Lead</p></section>{body}</main>",
        f"<article><table><tr><td>Title<td>Lead</table>{body}</article>", f"{top}{body}",
        f"<div class='page'><div class='left'>{top}<div>{body}</div></div>{more}</div>",
        f"<div class='page'><div class='post-5'><div class='top'>{top}</div>{body}</div>{more}</div>"]
    rows = [(i, f"http://{i}.example/", page(body), 0) for i, body in enumerate(bodies)]
    assert texts_of(spark, rows) == dict.fromkeys(range(len(bodies)), f"Title\nLead\n{long}")


def test_title_on_few_pages_of_a_host(spark):
    for around in ("article", "div"):
        rows = [(i, f"http://h.example/{i}", page(
            f"<{around}>{'<h1>Title</h1>' * (i == 0)}<div class='body'><p>{prose(i, 90)}</p></div></{around}>"), 0)
            for i in range(4)]
        assert texts_of(spark, rows) == {i: "Title\n" * (i == 0) + prose(i, 90) for i in range(4)}


def test_furniture_names_around_an_article(spark):
    thread = "<div class='comments'>" + "".join(
        f"<article class='{name}'><p>{prose(i, 150)}</p></article>" for i, name in enumerate(["comment", "reply"])) + "</div>"
    side = "<div class='sidebar'><article><p>Teaser.</p></article></div>"
    text = f"<h1>Title</h1><p>{prose(9, 60)}</p>"
    bodies = [
        f"<div class='page no-sidebar'><article>{text}</article>{side}</div>",
        f"<div class='content-sidebar-wrap'><main><article>{text}</article></main>{side}</div>",
        f"<form id='aspnetForm'><label>Find</label><select><option>All</select><div class='text'>{text}</div></form>",
        f"<div class='has-comments'><article>{text}</article></div>",
        f"<main><article>{text}</article>{thread}</main>",
        f"<div class='post'>{text}</div>{side}<form><p>Search</p></form>",
        f"<div class='share-layout'><div class='text'>{text}</div></div><div class='share'>Send</div>"]
    rows = [(i, f"http://{i}.example/", page(body), 0) for i, body in enumerate(bodies)]
    assert texts_of(spark, rows) == dict.fromkeys(range(len(bodies)), f"Title\n{prose(9, 60)}")


def test_ids_made_from_headings(spark):
    body = ("<article><h2 id='related-work'>Related work</h2><p>Some <b id='notice'>notice</b>.</p>"
            "<div id='related'>More</div></article>")
    assert texts_of(spark, [(1, "http://a.example", page(body), 0)]) == {1: "Related work\nSome notice."}


def test_odd_pages(spark):
    rows = [(1, None, None, 0), (2, "", "", 0), (None, "no url", "plain text only", 0),
            (4, "http://x.example", page("<nav>Menu</nav>"), 0),
            (5, "http://x.example/5", "<article><p>Cut off in the mid", 0),
            (5, "http://x.example/5", "<article><p>Cut off in the mid", 0)]
    assert texts_of(spark, rows) == {1: "", 2: "", None: "plain text only", 4: "", 5: "Cut off in the mid"}
    assert texts_of(spark, []) == {}


def test_left_out_end_tags(spark):
    bodies = [
        "<head><title>T</title><body><article><p>No head end.</article>",
        "<article><ul><li class='ad'>Buy<li>One<ul><li class='promo'>Get</ul><li>Two</ul></article>",
        "<article><table><tr><td class='ad'>Buy<td>Cell<tr><td>Next</table></article>",
        "<article><p class='ad'>Buy<p>Text</article>",
        "<article><p>In <script>f('</p>')</script>one <span class='ad'>Buy</span>block.</article>"]
    rows = [(i, f"http://{i}.example/", body, 0) for i, body in enumerate(bodies)]
    assert texts_of(spark, rows) == {
        0: "No head end.", 1: "One\nTwo", 2: "Cell\nNext", 3: "Text", 4: "In one block."}


def test_stored_pages(spark, sf_medium):
    html = {r.page_id: r.html for r in spark.read.parquet(f"{sf_medium}/pages.parquet").collect()}
    rows = page_texts(spark, sf_medium).collect()
    assert len(rows) == len(html)
    for row in rows:
        article = re.search(r"<article>(.*)</article>", html[row.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:h1|p)>", article)]
        assert row.text == "\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)
