"""Main text of web pages by block rules in two passes.

A page is cut into blocks of text.  The first pass decides blocks by where they
stand (article, menu, advert, form, comments and the like), by link density,
length and density of stop words.  Short blocks that stay undecided take, in the
second pass, the label of their nearest decided neighbours.

A class or id alone is a weak sign: it may name what an element contains.  So an
article within such an element is the page's main text if there is no other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
the of and to in is was for that it with as on be at by this from or an are not have he she they you we his her which
der die das und ist von zu den mit sich des auf für nicht ein eine als auch es an dem im er sie wir ihr wird sind aus
le la les de des et est un une du en que qui dans pour pas sur au par avec ce il elle nous vous ne se plus son sont
el los las y en un una por con para es su al lo como más pero sus se no del fue ha este esta son
il di che è per non una sono della gli con più anche da o os as um uma não com mais dos ao het een van en dat niet zijn
""".split())

_UNSEEN = frozenset("script style noscript template svg iframe object select textarea button title canvas audio video math".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                    "sub sup time tt u var wbr".split())
_ASIDE = frozenset("nav aside dialog menu fieldset".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary dialog alertdialog search menu form".split())
_ASIDE_NAMES = frozenset("""
ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices popup
modal overlay newsletter subscribe subscription signup sidebar menu nav navigation navbar breadcrumb breadcrumbs pagination pager share
sharing social related recommended comment comments disqus replies reply respond login search widget
""".split())
#: Words that say nothing about what an element holds.
_PLAIN_NAMES = frozenset("area block box bottom container content form group inner item items left links list post posts right row section slot "
                         "text title top unit wrap wrapper".split())
_PAGE_NAMES = frozenset("header footer masthead topbar".split())
_CLOSED_BY_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
                   "tr": {"tr", "td", "th"}, "option": {"option"}}
_SCOPES = frozenset("html body div section article main table ul ol dl nav aside form header footer blockquote td th li".split())
_NAME_PARTS = re.compile(r"[a-z]+")

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose id is an anchor in the text.
_ANCHORED = frozenset("h1 h2 h3 h4 h5 h6 p section li dt dd blockquote figure table pre".split())

#: Share of a block's characters in links above which it belongs to a list of links.
LINK_DENSITY = 0.5
#: Characters below which a block is too short to judge by itself, and the share of stop words of running text.
SHORT, STOP_DENSITY = 70, 0.1
#: Share of stop words on a whole page below which its language is taken to be an unknown one.
KNOWN_DENSITY = 0.02


@dataclass
class Block:
    text: str
    linked: int
    place: str  # "article", "aside", "named" (aside by name alone), "nested" (an article in there) or "" for none of them
    listed: bool = False


def _names(tag: str, values: dict[str, str], inside: bool) -> set[str]:
    """Words of an element's class and id that may tell what it holds.

    Inside an article only whole names count that are made of such words alone:
    ``related-posts`` does, ``search-and-rescue`` does not, and no heading is
    judged by its name.
    """
    classes, own_id = values.get("class", "").lower(), values.get("id", "").lower()
    if not inside:
        return set(_NAME_PARTS.findall(f"{classes} {own_id}"))
    if tag in _HEADINGS:
        return set()
    names = [set(_NAME_PARTS.findall(x)) for x in [*classes.split(), *([] if tag in _ANCHORED else [own_id])]]
    return set().union(*(x for x in names if x <= _ASIDE_NAMES | _PLAIN_NAMES))


class _Blocks(HTMLParser):
    """Collects the text blocks of one page with where they stand."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []
        self.place, self.links, self.parts, self.linked = "", 0, [], 0

    def finish(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.place, any(tag == "li" for tag, _ in self.open)))
        self.parts, self.linked = [], 0

    def _pop(self, at: int) -> None:
        self.links -= sum(tag == "a" for tag, _ in self.open[at:])
        del self.open[at:]
        self.place = self.open[-1][1] if self.open else ""

    def _close_implied(self, tag: str) -> None:
        ends = _CLOSED_BY_SAME.get(tag, set()) | {"p"}
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in ends:
                self._pop(at)
                return
            if self.open[at][0] in _SCOPES:
                return

    def _place_of(self, tag: str, attributes: list) -> str:
        if self.place in ("aside", "unseen") or tag in ("html", "body"):
            return self.place
        if tag in _UNSEEN:
            return "unseen"
        values = {k: v or "" for k, v in attributes if k in ("class", "id", "role", "hidden", "aria-hidden")}
        inside, article = self.place in ("article", "nested"), tag in ("article", "main")
        names = _names(tag, values, inside)
        if (tag in _ASIDE or tag == "footer" or tag == "header" and not inside
                or values.get("role", "").lower() in _ASIDE_ROLES or "hidden" in values):
            return "aside"
        if tag == "form" or names & _ASIDE_NAMES or names & _PAGE_NAMES and not inside:
            if inside or article and self.place == "named":
                return "aside"
            return "nested" if article else "named"
        if article:
            return "nested" if self.place in ("named", "nested") else "article"
        return self.place

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag not in _INLINE:
            self.finish()
            self._close_implied(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag not in _VOID:
            self.open.append((tag, self._place_of(tag, attributes)))
            if self.open[-1][1] != self.place:
                self.finish()
                self.place = self.open[-1][1]
            self.links += tag == "a"

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.finish()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if at and self.open[at - 1][1] != self.place:
                    self.finish()
                self._pop(at)
                return

    def handle_data(self, data: str) -> None:
        if self.place != "unseen":
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def text_blocks(html: str) -> list[Block]:
    """The page's blocks of visible text in order, with character references decoded."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.finish()
    return [b for b in parser.blocks if b.place != "unseen"]


def _stop_words(text: str) -> tuple[int, int]:
    """How many of a text's words are stop words, and how many words it has."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'") in STOP_WORDS for w in words), len(words)


def _is_running_text(text: str, known_language: bool) -> bool:
    found, words = _stop_words(text)
    return not known_language or found >= STOP_DENSITY * words


def _decided(block: Block, has_article: bool, known_language: bool) -> bool | None:
    """Whether a block belongs to the main text; None if it is too short to tell."""
    if block.place == "aside":
        return False
    if block.linked > LINK_DENSITY * len(block.text):
        return has_article and not block.listed
    if has_article:
        return True
    return _is_running_text(block.text, known_language) if len(block.text) >= SHORT else None


def _settle_places(blocks: list[Block]) -> None:
    """Leave only "article", "aside" and "": nested articles count if no other text is the page's main one."""
    sizes = {place: sum(len(b.text) - b.linked for b in blocks if b.place == place) for place in ("nested", "")}
    nested = "aside" if any(b.place == "article" for b in blocks) or sizes["nested"] < sizes[""] else "article"
    for block in blocks:
        block.place = {"nested": nested, "named": "aside"}.get(block.place, block.place)


def _join_short(blocks: list[Block], labels: list[bool | None], known_language: bool) -> list[bool | None]:
    """Labels of a page without any long block of main text: short blocks in a row are judged as one."""
    out = []
    for short, run in groupby(zip(blocks, labels), lambda x: x[1] is None):
        run = list(run)
        text = " ".join(b.text for b, _ in run)
        out += [len(text) >= SHORT and _is_running_text(text, known_language)] * len(run) if short else [x for _, x in run]
    return out


def main_text(html: str) -> str:
    """The page's article, one line for each block."""
    blocks = text_blocks(html)
    _settle_places(blocks)
    has_article = any(b.place == "article" for b in blocks)
    blocks = [b for b in blocks if b.place == "article" or not has_article]
    known_language = True
    if not has_article:
        found, words = _stop_words(" ".join(b.text for b in blocks if b.place != "aside"))
        known_language = found >= KNOWN_DENSITY * words
    labels = [_decided(b, has_article, known_language) for b in blocks]
    if not has_article and True not in labels:
        labels = _join_short(blocks, labels, known_language)
    before, last = [], None
    for label in labels:
        last = label if label is not None else last
        before.append(last)
    after, last = [], None
    for label in reversed(labels):
        last = label if label is not None else last
        after.append(last)
    after.reverse()
    kept = []
    for block, label, left, right in zip(blocks, labels, before, after):
        if label is None:
            near = {left, right} - {None}
            label = True in near if near else has_article
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``id_column``, ``url_column``, ``text`` (empty if there is none) and ``n_chars`` of every page.

    Null html counts as empty.  Every row gives one row, also with a null id or
    url and when rows repeat; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], ["id", "url", "text", "n_chars"])

    found = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"),
                         F.coalesce(F.col(html_column), F.lit("")).alias("html"))
    return (found.mapInArrow(run, "id long, url string, text string, n_chars long")
            .withColumnsRenamed({"id": id_column, "url": url_column}))
