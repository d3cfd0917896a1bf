"""Main text of web pages by two-pass block rules.

A page is cut into blocks of text.  The first pass decides blocks by what they
show: parts of the page that are never its article, many links, or enough text
with enough stop words.  The second pass gives each ambiguous block, which is
mostly a short one, the label of the nearest block whose own text decided it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from operator import or_

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.workspace import read_source

LONG_BLOCK = 70        # characters from which a block's words can decide it
STOP_WORD_SHARE = 0.2  # of the words of running text, at least
LINK_SHARE = 0.5       # of the characters of a list of links, at least

# frequent function words of English, German, French and Spanish
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it of on or that the this to was were what with
aber als am auch auf aus bei das dem den der des die ein eine einen er es für im in ist mit nicht sich sie sind und von war wie zu
au aux avec ce dans de des du elle en est et il la le les mais ne ou par pas pour que qui sur un une
al como con de del el en es esta la las lo los no para pero por que se su un una y
""".split())

# elements that end the block before them and begin another
BLOCK_TAGS = frozenset("""
address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul
""".split())
# elements that can stand in a head; any other ends it
HEAD_TAGS = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE_TAGS = frozenset(("article", "main"))
HIDDEN_TAGS = frozenset("head iframe noscript object script style svg template title".split())
SIDE_TAGS = frozenset("aside button dialog footer form menu nav option select textarea".split())

# words in a class, id or role that mark a part beside the article
SIDE_WORDS = frozenset("""
ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion related reply replies
respond share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets
""".split())
STATE_WORDS = frozenset("has no open with without".split())  # as in has-sidebar, which names what a part contains
TOPIC_NAMES = ("category-", "tag-", "topic-")  # as in category-social, which names what a part is about
_name_parts = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall

ARTICLE, SIDE = True, False


def names_side(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role says that an element stands beside the article."""
    names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).split()
    parts = ({part.lower() for part in _name_parts(name)} for name in names if not name.lower().startswith(TOPIC_NAMES))
    return any(not found.isdisjoint(SIDE_WORDS) and found.isdisjoint(STATE_WORDS) for found in parts)


class Block:
    """A run of text between block elements."""

    def __init__(self, side: bool, in_article: bool) -> None:
        self.side, self.in_article = side, in_article
        self.parts: list[str] = []
        self.linked = 0

    def close(self) -> Block:
        self.text = " ".join("".join(self.parts).split())
        self.is_link = self.linked > LINK_SHARE * len(self.text)
        return self


class PageParser(HTMLParser):
    """Cuts a page into blocks and notes what part of the page each stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]  # tag, hidden, side, in article
        self.links = 0
        self.blocks = [Block(False, False)]

    def new_block(self, side: bool = False) -> None:
        _, _, in_side, in_article = self.open[-1]
        self.blocks.append(Block(side or in_side, in_article))

    def end_head(self) -> None:
        """Ends an open head, whose end tag may be left out."""
        if self.open[-1][0] == "head":
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self.end_head()
        if tag == "br":
            self.handle_data(" ")
        if tag == "a":
            self.links += 1
        if tag in BLOCK_TAGS or tag in HIDDEN_TAGS:
            _, hidden, side, in_article = self.open[-1]
            # an article within another one may be a reader's comment, but the page's own article isn't, whatever its names
            whole = tag in ("html", "body", "main") or tag == "article" and not in_article
            side = side or tag in SIDE_TAGS or tag == "header" and not in_article or not whole and names_side(attrs)
            if tag not in VOID_TAGS and tag != "p":
                self.open.append((tag, hidden or tag in HIDDEN_TAGS, side, in_article or tag in ARTICLE_TAGS))
            self.new_block(side and tag not in VOID_TAGS)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCK_TAGS or tag in HIDDEN_TAGS:
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), None)
            if at:
                del self.open[at:]
            self.new_block()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.open[-1][1]:
            self.blocks[-1].parts.append(data)
            if self.links:
                self.blocks[-1].linked += len(data.strip())


def decide(block: Block, in_list: bool) -> bool | None:
    """First pass: whether a block is article text, or None if its text doesn't tell.

    ``in_list`` says that the article's block before or after it is a link as well.  In
    an article a link that stands alone is a headline or a paragraph.
    """
    if block.side or block.is_link and (in_list or not block.in_article):
        return SIDE
    words = re.findall(r"\w+", block.text.lower())
    if len(block.text) >= LONG_BLOCK and sum(w in STOP_WORDS for w in words) >= STOP_WORD_SHARE * len(words):
        return ARTICLE
    return None


def nearest_labels(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Second pass: undecided blocks take the label of the nearest block that its own text decided, counted in blocks.

    What stands in a menu or footer says nothing about the blocks around it.
    An article's own element is stronger evidence than a neighbour outside of
    it, so that its blocks only look at decided blocks within such elements.
    Where no block is decided as article text, as on pages of short paragraphs
    or in a language without stop words here, undecided blocks count as text.
    Of two equally near blocks, one of article text decides.
    """
    result = list(labels)
    for within in (True, False):
        voters = [i for i, label in enumerate(labels) if label is not None and not blocks[i].side
                  and (not within or blocks[i].in_article)]
        if not any(labels[i] for i in voters):
            voters = []
        after = 0
        for i, block in enumerate(blocks):
            while after < len(voters) and voters[after] < i:
                after += 1
            if labels[i] is None and block.in_article == within:
                near = voters[max(0, after - 1):after + 1]
                result[i] = labels[min(near, key=lambda v: (abs(v - i), not labels[v]))] if near else ARTICLE
    return result


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one to a line; empty for NULL or a page without text."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    blocks = [block for block in map(Block.close, parser.blocks) if block.text]
    links = [False, *(block.is_link and block.in_article and not block.side for block in blocks), False]
    labels = nearest_labels(blocks, list(map(decide, blocks, map(or_, links, links[2:]))))
    return "\n".join(block.text for block, label in zip(blocks, labels) if label)


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the columns text and n_chars in place of the markup; columns of these names are replaced."""
    def extract(some: pd.Series) -> pd.Series:
        return some.map(main_text)

    return (pages.withColumn("text", F.pandas_udf(extract, "string")(html)).drop(html)
            .withColumn("n_chars", F.length("text").cast("long")))


def extract_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    return extract_pages(read_source(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
