"""The main text of web pages: the article without menus, notices, adverts and comments.

A page is cut into blocks where its elements start and end.  A first pass
judges each block by itself: mostly links, it is a menu; long enough to tell,
it is text if it holds enough of the words that every sentence needs.  Short
blocks can't be told so and take the label of the nearest decided block, which
keeps headings with their text.  Markup settles what it names: navigation,
forms and adverts are never text, and where a page marks its article, only
that is judged, and prose in it needs no common words.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.texts import read_table, text_column

SHORT = 70  # characters below which a block is too short to judge
LINKED = 0.5  # share of linked characters above which a block is a menu
COMMON = 0.25  # share of common words from which a block is prose

COMMON_WORDS = frozenset(
    # English
    "a about all also an and are as at be been but by can for from had has have he her his if in is it its more not of on "
    "one or she that the their there they this to was we were which who will with would you "
    # German
    "aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist mit nach nicht noch "
    "oder sich sie sind so um und von vor war wie wir wird zu zum zur über "
    # French
    "au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous ont ou par pas plus pour que "
    "qui sa se ses son sont sur un une vous à été "
    # Spanish
    "al como con del el ella era esta este fue ha han las lo los más muy no nos para pero por se ser si sin sobre su sus "
    "también una y ya".split()
)

_BREAKING = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed frame hr img input link meta param source track wbr".split())
_SELF_ENDING = frozenset("dd dt li option p td th tr".split())  # one ends where the next one starts
_RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())  # hold no elements, only characters
_NO_TEXT = frozenset(
    "aside audio button canvas datalist dialog footer menu nav noscript object search select svg template video".split()
)
_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog navigation search toolbar".split())
# Words that open or close the class names and ids of boilerplate, such as "ad-box" or "site-footer".
_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "promoted related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
_ABSENT = frozenset(("has", "no", "with", "without"))  # "with-sidebar" names the text beside it

_TAG = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]*+=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))*+[^=>]*+)>"""
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""")
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in _RAW}

IN_PAGE, IN_MAIN, IN_ARTICLE = range(3)
KEPT, IN_FORM, DROPPED = range(3)  # a form around an article doesn't make that one a form


@dataclass
class Block:
    """A piece of text between element boundaries, its white space made single spaces."""

    text: str
    linked: int = 0  # characters inside links
    place: int = IN_PAGE


def _is_boilerplate(name: str, attributes: str, place: int) -> bool:
    """Whether an element's name, role, class or id says that it holds no main text."""
    if name in _NO_TEXT or name == "header" and place == IN_PAGE:
        return True
    if "=" not in attributes or name in ("html", "body", "main"):
        return False
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values).lower()
        if key == "role" and value in _ROLES:
            return True
        if key in ("class", "id"):
            for label in value.split():
                words = re.findall("[a-z]+", label)
                named = {words[0], words[-1]} & _NAMES if words and words[0] not in _ABSENT else ()
                # Articles are often tagged with what they allow or are about; only comments are articles themselves.
                if named and (name != "article" or words[0] == "comment"):
                    return True
    return False


def split_blocks(html: str) -> list[Block]:
    """The blocks of a page that its markup does not rule out, in page order.

    Reads markup as browsers do where it is faulty: a comment, script or tag
    that never ends takes the rest of the page with it, unknown end tags are
    ignored, and an element also ends with the one around it.
    """
    blocks: list[Block] = []
    parts: list[str] = []
    linked = 0
    in_link = False
    state, place = KEPT, IN_PAGE
    opened: list[tuple[str, int, int]] = []  # elements around this place, with the state and place before them
    n_opened: Counter[str] = Counter()

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, linked, place))
        parts.clear()
        linked = 0

    def leave() -> None:
        nonlocal state, place
        name, state, place = opened.pop()
        n_opened[name] -= 1

    def read(text: str) -> None:
        nonlocal linked
        if text and state == KEPT:
            text = unescape(text)
            parts.append(text)
            linked += in_link and len(text)

    at = 0
    while (start := html.find("<", at)) >= 0:
        read(html[at:start])
        tag = _TAG.match(html, start)
        if not tag:
            follows = html[start + 1:start + 3]
            if html.startswith("<!--", start):
                end = html.find("-->", start + 2)
                at = end + 3 if end >= 0 else len(html)
            elif re.match("[a-zA-Z!?]|/.", follows, re.DOTALL):  # a remark, or a tag with a quote that never ends
                end = html.find(">", start)
                at = end + 1 if end >= 0 else len(html)
            else:
                read("<")
                at = start + 1
            continue
        at = tag.end()
        ends, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name in _BREAKING:
            finish()
        elif name == "br":
            parts.append(" ")
        if name == "a":
            in_link = not ends and "href" in attributes.lower()
        if ends:
            if n_opened[name]:
                while opened[-1][0] != name:
                    leave()
                leave()
        elif name in _RAW:
            end = _RAW_END[name].search(html, at)
            at = end.start() if end else len(html)
        elif name not in _VOID and not (name == "svg" and attributes.endswith("/")):
            if opened and opened[-1][0] in _SELF_ENDING and (opened[-1][0] == name or opened[-1][0] == "p" and name in _BREAKING):
                leave()
            boilerplate = state != DROPPED and _is_boilerplate(name, attributes, place)
            if boilerplate or name in _BREAKING:
                opened.append((name, state, place))
                n_opened[name] += 1
            if boilerplate:
                state = DROPPED
            elif name == "form":
                state = max(state, IN_FORM)
            elif name in ("article", "main"):
                state = KEPT if state == IN_FORM else state
                place = max(place, IN_ARTICLE if name == "article" else IN_MAIN)
    read(html[at:])
    finish()
    return blocks


def _nearest(labels: list[bool | None], edge: bool) -> list[bool]:
    """The labels, with undecided ones taken from the nearest decided block; ``edge`` lies before the first and after the last.

    Between two equally near blocks the later one decides, as headings belong
    to what follows, but nothing is dropped where the edges are text.
    """
    later: list[tuple[int, bool]] = []
    distance, label = 0, edge
    for own in reversed(labels):
        distance, label = (distance + 1, label) if own is None else (0, own)
        later.append((distance, label))
    out = []
    distance, label = 0, edge
    for own, (to_later, after) in zip(labels, reversed(later)):
        distance, label = (distance + 1, label) if own is None else (0, own)
        out.append(after if to_later < distance else label if distance < to_later else after or edge and label)
    return out


def main_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks that are main text."""
    place = max((block.place for block in blocks), default=IN_PAGE)
    blocks = [block for block in blocks if block.place == place]
    shares = []
    for block in blocks:
        words = block.text.lower().split()
        shares.append(sum(word.strip(".,;:!?\"'()") in COMMON_WORDS for word in words) / len(words))
    # A page without any prose by this measure is in a language whose common words aren't listed.
    known = any(share >= COMMON and len(block.text) >= SHORT for block, share in zip(blocks, shares))
    labels: list[bool | None] = []
    for block, share in zip(blocks, shares):
        if block.linked > LINKED * len(block.text):
            labels.append(False)
        elif len(block.text) < SHORT:
            labels.append(None)
        elif share >= COMMON or not known:
            labels.append(True)
        else:
            labels.append(None if place else False)
    return [block for block, label in zip(blocks, _nearest(labels, edge=place > IN_PAGE)) if label]


def main_text(html: str) -> str:
    """The main text of a page, one line for each block."""
    return "\n".join(block.text for block in main_blocks(split_blocks(html)))


def main_text_column(html: str | Column) -> Column:
    """The main text of a column of pages; empty where a page is NULL or has none."""
    return text_column(lambda: lambda page: (main_text(page),), "text string")(html)["text"]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Each page's ``page_id``, ``url``, main ``text`` and its length ``n_chars``.

    Every row gives one row, repeated ones too.  NULL and empty pages, and
    pages without main text, have an empty text.  Time grows with the length
    of a page, whatever its markup; further columns are ignored.
    """
    return pages.select("page_id", "url", main_text_column("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of the folder's pages."""
    return extract_main_text(read_table(spark, folder, "pages"))
