"""HTML text extraction: the main article text of a page.

Scripts, styles and comments are removed from the whole page first (so a
``</p>`` or ``<article>`` inside a script means nothing), then the first
``<article>`` element is taken, every remaining tag becomes one space,
entities are decoded and white space is collapsed.  Most of this is built-in
expressions; decoding the full HTML5 entity set, numeric references included,
and finding the end of an article that holds others are Python functions.  They
get a hundred texts at a time: an Arrow batch holds thousands of whole documents.
"""

from __future__ import annotations

import html as _html
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotemart.functions.text import col_of

SCRIPT_STYLE_COMMENT = r"(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|<!--.*?-->"
# A quoted attribute may hold ">"; a tag with an unclosed quote ends at its first ">".
_REST_OF_TAG = r"""(?:(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*>)"""
TAG = r"</?[A-Za-z!]" + _REST_OF_TAG
ARTICLE_START = r"(?is)<article(?![-\w])" + _REST_OF_TAG
FIRST_ARTICLE = ARTICLE_START + r"(.*?)(?:</article\s*>|$)"
WHITE_SPACE = r"(?U)[\s\u00A0]+"


@F.udf(T.StringType(), useArrow=False)
def decode_entities(text: str | None) -> str | None:
    """Decode HTML character references, named and numeric."""
    return _html.unescape(text) if text else text


_ARTICLE_EDGE = re.compile(r"<(/?)article(?![-\w])" + _REST_OF_TAG, re.I | re.S)


@F.udf(T.StringType(), useArrow=False)
def outer_article(html: str | None) -> str | None:
    """What the first ``<article>`` of a page holds, articles within it included."""
    if html is None:
        return None
    begin, depth = None, 0
    for edge in _ARTICLE_EDGE.finditer(html):
        if not edge[1]:
            begin = edge.end() if begin is None else begin
            depth += 1
        elif begin is not None:
            depth -= 1
            if depth == 0:
                return html[begin:edge.start()]
    return "" if begin is None else html[begin:]


_XML_NAMES = {"amp;", "lt;", "gt;", "quot;", "apos;"}
_REFERENCE = re.compile(r"(<!\[CDATA\[.*?\]\]>)|&(#[0-9]+;|#[xX][0-9A-Fa-f]+;|[A-Za-z][A-Za-z0-9]*;)?", re.S)


def _xml_reference(found: re.Match) -> str:
    cdata, name = found.groups()
    if cdata or name and (name[0] == "#" or name in _XML_NAMES):
        return found[0]
    decoded = _html.unescape(f"&{name}") if name else "&"
    return _html.escape(decoded)


_TITLE = re.compile(r"(<title\b[^>]*>)(.*?)(</title\s*>)", re.S)
_TITLE_MARKUP = re.compile(r"(<!\[CDATA\[.*?\]\]>)|<[^>]*>", re.S)


def _plain_title(found: re.Match) -> str:
    return found[1] + _TITLE_MARKUP.sub(lambda part: part[1] or "", found[2]) + found[3]


@F.udf(T.StringType(), useArrow=False)
def repair_xml(xml: str | None) -> str | None:
    """A document that an XML parser reads, with titles that hold text alone.

    Bare ``&`` and names that only HTML knows (``&nbsp;``) become references, a
    byte order mark and elements inside titles go; CDATA stays as it is.
    """
    if xml is None:
        return None
    text = _TITLE.sub(_plain_title, xml.removeprefix("\ufeff"))
    return _REFERENCE.sub(_xml_reference, text) if "&" in text else text


def article_text(html_col) -> Column:
    """Text of the page's first ``<article>``; NULL without one or when empty."""
    page = F.regexp_replace(col_of(html_col), SCRIPT_STYLE_COMMENT, " ")
    has_several = F.regexp_count(page, F.lit(ARTICLE_START)) > 1
    inner = F.when(has_several, outer_article(F.when(has_several, page))).otherwise(F.regexp_extract(page, FIRST_ARTICLE, 1))
    no_tags = F.regexp_replace(inner, TAG, " ")
    text = F.trim(F.regexp_replace(decode_entities(no_tags), WHITE_SPACE, " "))
    return F.when(page.rlike(ARTICLE_START) & (text != ""), text)
