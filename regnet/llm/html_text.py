"""The main text of web pages, found by scoring their element tree.

Paragraphs give points for their length and commas to the elements around them; an element
full of links loses them again. The element with most points is in the article. Where pages don't
mark the article, it reaches as far up as there are more paragraphs with points, so that all its
sections belong to it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold an article's own text.
DROPPED = frozenset("head script style noscript template nav header footer aside form button select "
                    "textarea iframe object svg canvas audio video dialog menu".split())
# Elements that run on within a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
CLOSES_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure "
                             "footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section "
                             "table ul".split())
# An open element of the first kind ends where one of the second kind starts.
SAME_LEVEL = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
              "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Words in class, id or role that name parts beside the article.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|"
    r"masthead|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|"
    r"respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# Such words also name parts of articles ("related-work", "social history"). Under these names only
# links and short notes are beside the article.
OPEN_NAMES = re.compile(
    r"(?:^|[\s_-])(?:related|share|sharing|social)(?:$|[\s_-])", re.I)
NOTE_CHARS = 80
# Names of the readers' part, which can be longer than the article itself.
DISCUSSION = re.compile(r"(?:^|\s)(?:comments?|disqus|replies|respond)(?:$|\s)", re.I)
PARAGRAPHS = frozenset("p pre td li blockquote dd".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Element:
    __slots__ = ("tag", "parent", "names", "children", "points", "text_chars", "link_chars", "commas",
                 "prose", "linked", "left_out")

    def __init__(self, tag: str, parent: Element | None, names: str = ""):
        self.tag, self.parent, self.names = tag, parent, names
        self.children: list[Element | str] = []
        self.points = 0.0
        self.text_chars = self.link_chars = self.commas = self.prose = self.linked = 0
        self.left_out = False

    def link_density(self) -> float:
        return self.link_chars / max(self.text_chars, 1)

    def score(self) -> float:
        return self.points * (1 - self.link_density())


class TreeBuilder(HTMLParser):
    """Builds the tree without the dropped parts; closes elements that pages leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)
        self.elements = [self.root]
        self.dropped: list[str] = []    # open elements below a dropped one, itself first

    def handle_starttag(self, tag, attrs):
        if self.dropped:
            if tag == "body" and self.dropped[0] == "head":
                self.dropped = []
            elif tag not in VOID:
                self.dropped.append(tag)
            return
        if tag in ("html", "body"):
            return
        if tag in CLOSES_PARAGRAPH:
            self._close({"p"})
        self._close(SAME_LEVEL.get(tag, ()), until={"ul", "ol", "dl", "table", "select"})
        if tag in VOID:
            if tag not in INLINE:
                self.open.children.append(Element(tag, self.open))
            return
        names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        if tag in DROPPED:
            self.dropped.append(tag)
            return
        self.open = Element(tag, self.open, names)
        self.open.parent.children.append(self.open)
        self.elements.append(self.open)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)    # the slash has no meaning in HTML

    def handle_endtag(self, tag):
        if tag in self.dropped:
            while self.dropped.pop() != tag:
                pass
        elif tag not in ("html", "body") and self._close({tag}):
            self.dropped = []       # a dropped element ends with the one around it

    def handle_data(self, data):
        if not self.dropped:
            self.open.children.append(data)

    def _close(self, tags, until=frozenset()) -> bool:
        """Close the innermost open element of ``tags`` and all within it, if there is one."""
        element = self.open
        while element.parent is not None and element.tag not in until:
            if element.tag in tags:
                self.open = element.parent
                return True
            element = element.parent
        return False


def _without_parts_beside(elements: list[Element]) -> list[Element]:
    """Takes the parts whose names put them beside the article out of the tree.

    Layout elements around the article have such words in their names too ("has-sidebar",
    "comments-open"). So an element stays when the page's longest main or article element is
    in it, or most of the page's text outside links and discussions. So do parts of prose whose
    only such words are ``OPEN_NAMES``.
    """
    beside = {element for element in elements if element.names and BESIDE.search(element.names)}
    articles = [element for element in elements if element.tag in ("main", "article") and element not in beside]
    for element in reversed(elements):      # children come after their parents
        element.prose += sum(len(child.strip()) for child in element.children if isinstance(child, str))
        if element.tag == "a":
            element.linked, element.prose = element.prose, 0
        if element.parent is not None and not DISCUSSION.search(element.names):
            element.parent.prose += element.prose
            element.parent.linked += element.linked
    beside -= {element for element in beside if element.prose >= max(NOTE_CHARS, 3 * element.linked)
               and not BESIDE.search(OPEN_NAMES.sub(" ", element.names))}
    around = max(articles, key=lambda element: element.prose, default=None)
    while around is not None:
        beside.discard(around)
        around = around.parent
    page = elements[0].prose
    for element in elements[1:]:
        element.left_out = element.parent.left_out or (element in beside and element.tag != "article" and (
            2 * element.prose <= page or DISCUSSION.search(element.names) is not None))
    kept = [element for element in elements if not element.left_out]
    for element in kept:
        element.children = [child for child in element.children if isinstance(child, str) or not child.left_out]
    return kept


def _measure(elements: list[Element]) -> None:
    """Text, link text and commas of each element, then the points from its paragraphs."""
    for element in reversed(elements):      # children come after their parents
        own = [child for child in element.children if isinstance(child, str)]
        element.text_chars += sum(len(text.strip()) for text in own)
        element.commas += sum(text.count(",") for text in own)
        if element.tag == "a":
            element.link_chars = element.text_chars
        if element.parent is not None:
            element.parent.text_chars += element.text_chars
            element.parent.link_chars += element.link_chars
            element.parent.commas += element.commas
    for element in elements:
        if element.tag in PARAGRAPHS and element.text_chars:
            given = (1 + element.commas + element.text_chars / 100) * (1 - element.link_density())
            above, share = element.parent, 1.0
            while above is not None and share > 0.2:
                above.points += given * share
                above, share = above.parent, share / 2


def _article(elements: list[Element]) -> list[Element | str]:
    """The parts of the page that make up the article.

    That is the article element around the best container, with the siblings that belong to it.
    Without one it is the smallest element that holds the best container and every other
    paragraph with points, less its lists of links.
    """
    best = max(elements, key=Element.score)
    if best.score() <= 0:
        return [elements[0]]        # no paragraphs: all that is not beside an article
    above = best
    while above is not None and above.tag != "article":
        above = above.parent
    if above is None:
        scoring = {element for element in elements if element.tag in PARAGRAPHS and element.text_chars
                   and element.link_density() < 0.5}
        return [child for child in _around(elements, scoring).children if isinstance(child, str)
                or child.tag in INLINE or child.tag in HEADINGS or child.link_density() < 0.5]
    if above.parent is None:
        return [above]
    fair = above.score() * 0.2
    return [child for child in above.parent.children if isinstance(child, Element) and (
        child is above or child.score() >= fair or (child.text_chars and child.link_density() < 0.25 and (
            child.tag in PARAGRAPHS or child.tag in HEADINGS)))]


def _around(elements: list[Element], wanted: set[Element]) -> Element:
    """The smallest element with all of ``wanted`` below it."""
    held = dict.fromkeys(elements, 0)
    for element in reversed(elements):      # children come after their parents
        if held[element] == len(wanted):
            return element
        if element.parent is not None:
            held[element.parent] += held[element] + (element in wanted)
    return elements[0]


def main_text(html: str | None) -> str:
    """Text of the article: blocks in page order, one space between words and blocks."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    elements = _without_parts_beside(builder.elements)
    _measure(elements)
    parts: list[str] = []
    stack: list[Element | str] = list(reversed(_article(elements)))
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node.tag in INLINE:
            stack.extend(reversed(node.children))
        else:
            parts.append(" ")
            stack.append(" ")
            stack.extend(reversed(node.children))
    return " ".join("".join(parts).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    Null and empty pages, and pages without text, give an empty text. Pages that break off
    are read as far as they go. Repeated rows are extracted each; other columns are ignored.
    """
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.select("page_id", "url", extract("html").alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))
