"""Extract the main text of web pages, agreeing per host on where it stands.

A page is read into blocks of text, each with the path of containers around it.
Every page names the container that holds its prose; a host's pages vote on the
generalised path (tags and classes without numbers), and the winning path is then
used on all of them. One odd page so follows its host's layout. From there a page
is read outwards to the container of its whole article, with title and lead.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.llm.text import map_texts
from hoverline.session import materialize
from hoverline.sources.tables import load

CONTAINERS = frozenset("article body div main section table tbody td tr".split())
#: Start a new block of text.
BLOCKS = CONTAINERS | frozenset(
    "aside blockquote caption dd dialog dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li nav ol "
    "p pre th ul".split())
#: HTML lets authors leave out some end tags: the open elements that each start tag
#: ends, within the list or table it stands in. Every block also ends a paragraph.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
        "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "tbody"}}
LISTS = frozenset("dl ol table ul".split())
#: Never part of the text.
DROPPED = frozenset("aside button dialog footer head iframe label legend nav noscript object script select "
                    "style svg template textarea title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class or id that name furniture, adverts or reader comments.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|"
    r"modal|nav\w*|newsletter|notice|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe|widget)"
    r"(?:$|[\s_-])", re.I)
#: Readers may write more than the article has, so these hold an article only with nearly all of the page.
COMMENTS = re.compile(r"comment|disqus", re.I)
NEARLY_ALL = 0.9
#: An article or main element with less of the page's prose than this is a teaser.
TEASER = 0.25
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: The deepest container with this share of a page's prose is where its text stands.
HELD = 0.7
#: The innermost of these elements around the prose is the whole article.
ARTICLE = re.compile(r".*/(?:article|main)(?![^./])[^/]*")
#: Words in the class of a container that holds an article and all its parts.
NAMED_ARTICLE = re.compile(r"/(?!body)[^/]*[._-](?:article|entry|post|story)(?![^._-])[^/]*$", re.I)


class PageBlocks(HTMLParser):
    """``blocks``: (path, text, characters in links) of each block outside furniture.

    Class names such as ``no-sidebar`` also stand on wrappers of the whole page, and a
    form may enclose it. So an element counts as furniture only once the page is read:
    when it holds neither the article nor most of the prose.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.read: list[tuple[str, str, int, tuple[int, ...]]] = []  # as in blocks, with the elements around
        self.around: list[tuple[str, tuple[int, ...]]] = []  # kind and outer elements of suspects and articles
        self.stack: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]  # tag, path, dropped, around
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()
        kept = self.holding_article()
        self.blocks = [block[:3] for block in self.read
                       if all(i in kept or self.around[i][0] in ("article", "main") for i in block[3])]

    def holding_article(self) -> set[int]:
        """The suspects that hold the article or most of the page's prose."""
        held, total = [0] * len(self.around), 0
        for _, text, linked, around in self.read:
            prose = max(0, len(text) - 2 * linked)
            for i in around:
                held[i] += prose
            total += prose
        comments = {i for i, (kind, _) in enumerate(self.around) if kind == "comments"}
        outside = total - sum(held[i] for i in comments if not comments.intersection(self.around[i][1]))
        kept = {i for i, (kind, _) in enumerate(self.around) if kind == "furniture" and 2 * held[i] > total}
        for tag in ("article", "main"):
            best = max((i for i, (kind, _) in enumerate(self.around) if kind == tag), key=held.__getitem__, default=None)
            if best is not None and held[best] >= TEASER * outside:
                kept.update(self.around[best][1])
        return {i for i in kept if i not in comments or held[i] >= NEARLY_ALL * total}

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.read.append((self.stack[-1][1], text, self.linked, self.stack[-1][3]))
        self.parts, self.linked = [], 0

    def end_implied(self, tag: str) -> None:
        """Close the open elements whose end tag may be missing before ``tag``."""
        if self.stack[-1][0] == "head":
            self.stack.pop()
        ended, outside = ENDS.get(tag, set()) | {"p"}, LISTS if tag in ENDS else BLOCKS
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] in ended:
                del self.stack[i:]
            elif self.stack[i][0] in outside:
                break

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self.end_block()
            self.end_implied(tag)
        _, path, dropped, around = self.stack[-1]
        if tag in VOID or not (tag in BLOCKS or tag in DROPPED or tag == "a" or attrs):
            return
        # The id of a heading or of inline text is made from its words.
        naming = ("class", "id", "role") if tag in BLOCKS and tag not in HEADINGS else ("class", "role")
        named = " ".join(v for k, v in attrs if k in naming and v)
        page_header = tag == "header" and not re.search("article|main", path)
        suspect = tag not in ("html", "body", "article", "main") and FURNITURE.search(named)
        gone = dropped or tag in DROPPED or page_header or bool(suspect and tag not in BLOCKS)
        kind = "comments" if suspect and COMMENTS.search(suspect[1]) else "furniture" if suspect or tag == "form" else tag
        if not gone and (kind != tag or tag in ("article", "main") and not FURNITURE.search(named)):
            self.around.append((kind, around))
            around += (len(self.around) - 1,)
        if tag in CONTAINERS:
            kind = next((v for k, v in attrs if k == "class" and v), "")
            path += "/" + ".".join([tag, *sorted(re.sub(r"\d+", "#", kind).split())])
        self.stack.append((tag, path, gone, around))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.stack[-1][2]:
            self.parts.append(data)
            if any(tag == "a" for tag, *_ in self.stack[-3:]):
                self.linked += len(data)


def best_path(blocks: list[tuple[str, str, int]]) -> tuple[str, int]:
    """The container path that holds a page's prose, and how much it holds.

    Prose inside an article or main element stands for that whole element.
    """
    held: dict[str, int] = {}
    for path, text, linked in blocks:
        prose = max(0, len(text) - 2 * linked)
        while path:
            held[path] = held.get(path, 0) + prose
            path = path.rpartition("/")[0]
    enough = HELD * max(held.values(), default=0)
    deepest = max((p for p, n in held.items() if n >= enough),
                  key=lambda p: (p.count("/"), held[p], p), default="")
    article = ARTICLE.match(deepest)
    path = article[0] if article else deepest
    return path, held.get(path, 0)


def whole_article(blocks: list[tuple[str, str, int]], path: str) -> str:
    """The container around ``path`` that also holds the article's title, lead and other parts.

    Without an article or main element, a container belongs to the article when text
    stands in it directly or its class says so. One that only adds other containers
    is the page around the article.
    """
    if ARTICLE.match(path):
        return path
    prose = [at for at, text, linked in blocks if len(text) > 2 * linked]
    whole = path
    while path and not re.search(r"/body[^/]*$", path):
        path = path.rpartition("/")[0]
        if path in prose or NAMED_ARTICLE.search(path):
            whole = path
        elif any(f"{at}/".startswith(f"{path}/") and not f"{at}/".startswith(f"{whole}/") for at in prose):
            break
    return whole


def text_under(blocks: list[tuple[str, str, int]], path: str) -> str:
    """Text of the article at ``path``, empty when the page has none there."""
    if not any(f"{at}/".startswith(f"{path}/") for at, _, _ in blocks):
        return ""
    path = whole_article(blocks, path)
    return "\n".join(text for at, text, _ in blocks if f"{at}/".startswith(f"{path}/"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    A null or empty page, or one of furniture only, has an empty text. Pages without
    a host vote together. A page that lacks its host's path uses its own best one.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), "html")

    def vote(pages: list) -> dict[str, list]:
        best = [best_path(PageBlocks(html or "").blocks) for html in pages]
        return {"path": [p for p, _ in best], "held": [n for _, n in best]}

    votes = map_texts(pages.select("host", "html"), vote, "path string, held bigint", text="html")
    won = votes.where("held > 0").groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("held").alias("held")) \
        .groupBy("host").agg(F.max_by("path", F.struct("n", "held", "path")).alias("path"))
    # Stored first: its true size then tells Spark whether the pages must be shuffled to meet it.
    agreed = pages.join(materialize(won, "host-paths"), "host", "left")
    both = agreed.select("page_id", "url", F.struct("html", "path").alias("page"))

    def read(pages: list) -> dict[str, list]:
        texts = []
        for page in pages:
            blocks = PageBlocks(page["html"] or "").blocks
            texts.append((page["path"] is not None and text_under(blocks, page["path"]))
                         or text_under(blocks, best_path(blocks)[0]))
        return {"text": texts}

    return map_texts(both, read, "text string", text="page")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page with its length in characters."""
    return extract_main_text(load(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
