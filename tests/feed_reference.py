"""Plain-Python versions of the feed and page jobs, used as test oracles.

They use the standard library's XML and HTML parsers instead of Spark
expressions, so they check the jobs through an independent route.
"""

from __future__ import annotations

import datetime as dt
import email.utils
import html
import re
import xml.etree.ElementTree as ET
from html.parser import HTMLParser

BARE_AMP = re.compile(r"&(?!(?:[A-Za-z][A-Za-z0-9]*|#[0-9]+|#[xX][0-9A-Fa-f]+);)")
ROOT = re.compile(r"^\s*(?:<\?xml.*?\?>\s*)?(?:<!--.*?-->\s*)*(?:<!DOCTYPE[^>]*>\s*)?<(rss|feed)\b", re.S)
UTC = dt.timezone.utc


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _child(el, name):
    for c in el:
        if _local(c.tag) == name:
            return c
    return None


def _text(el):
    return None if el is None else (el.text or "")


def parse_date(text):
    """(instant as naive UTC datetime, offset minutes) or (None, None)."""
    if text is None:
        return None, None
    s = text.strip()
    m = re.match(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(Z|[+-]\d{2}:?\d{2})?$", s)
    if m:
        zone = m.group(3) or "Z"
        if zone != "Z" and ":" not in zone:
            zone = zone[:3] + ":" + zone[3:]
        try:
            d = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}{'+00:00' if zone == 'Z' else zone}")
        except ValueError:
            return None, None
        off = int(d.utcoffset().total_seconds() // 60)
        return d.astimezone(UTC).replace(tzinfo=None), off
    if not re.match(r"^(?:[A-Za-z]{3},\s*)?\d{1,2}\s+[A-Za-z]{3}\s+\d{4}\s+\d{1,2}:\d{2}(?::\d{2})?\s+(GMT|UTC|UT|Z|[+-]\d{4})$", s):
        return None, None
    parts = email.utils.parsedate_tz(s)
    if parts is None:
        return None, None
    off_s = parts[9] or 0
    try:
        local = dt.datetime(*parts[:6])
    except ValueError:
        return None, None
    return local - dt.timedelta(seconds=off_s), off_s // 60


def document_entries(body: str):
    """None when unreadable, else [(title, url, date_text)] in document order."""
    m = ROOT.match(body)
    if not m:
        return None
    try:
        root = ET.fromstring(BARE_AMP.sub("&amp;", body))
    except ET.ParseError:
        return None
    out = []
    if m.group(1) == "rss":
        channel = _child(root, "channel")
        if channel is None:
            return None
        items = [c for c in channel if _local(c.tag) == "item"]
        for it in items:
            out.append((_text(_child(it, "title")), _text(_child(it, "link")), _date_text(it)))
    else:
        for it in [c for c in root if _local(c.tag) == "entry"]:
            link = _child(it, "link")
            out.append((_text(_child(it, "title")), None if link is None else link.get("href"),
                        _date_text(it)))
    return out


def _date_text(el):
    for name in ("published", "pubDate", "updated"):
        c = _child(el, name)
        if c is not None:
            return c.text or ""
    return None


def feed_entries(docs, limit=10):
    """Rows of parse_feed_entries for (fetch_id, feed_url, body) tuples."""
    rows = []
    for fetch_id, feed_url, body in docs:
        entries = document_entries(body)
        for pos, (title, url, date_text) in enumerate((entries or [])[:limit], start=1):
            at, off = parse_date(date_text)
            rows.append((fetch_id, pos, feed_url, title, url, at, off))
    return rows


class _ArticleText(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth_skip = 0
        self.in_article = False
        self.done = False
        self.seen = False
        self.parts = []

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.depth_skip += 1
            return
        if tag == "article" and not self.seen and not self.depth_skip:
            self.seen = True
            self.in_article = True
            return
        if self.in_article and not self.done:
            self.parts.append(" ")

    def handle_startendtag(self, tag, attrs):
        if self.in_article and not self.done and tag not in ("script", "style"):
            self.parts.append(" ")

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.depth_skip = max(0, self.depth_skip - 1)
            return
        if tag == "article" and self.in_article and not self.done:
            self.done = True
            return
        if self.in_article and not self.done:
            self.parts.append(" ")

    def handle_data(self, data):
        if self.in_article and not self.done and not self.depth_skip:
            self.parts.append(data)


def article_text(page: str):
    p = _ArticleText()
    p.feed(page)
    p.close()
    if not p.seen:
        return None
    text = re.sub(r"[\s ]+", " ", "".join(p.parts)).strip()
    return text or None


AUTHORITY = re.compile(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)")


def authority(url):
    if url is None:
        return None
    m = AUTHORITY.match(url)
    return m.group(1) if m else ""


def daily_news(docs_with_time, pages: dict):
    """Rows of the daily news job for (fetch_id, feed_url, fetched_at, body) tuples."""
    out = []
    for fetch_id, feed_url, fetched_at, body in docs_with_time:
        fetch_day = fetched_at.astimezone(UTC).date() if fetched_at.tzinfo else fetched_at.date()
        for _, pos, source, title, url, at, off in feed_entries([(fetch_id, feed_url, body)]):
            if at is None:
                continue
            local = at + dt.timedelta(minutes=off)
            if local.date() != fetch_day - dt.timedelta(days=1):
                continue
            sign = "-" if off < 0 else "+"
            published = local.strftime("%Y-%m-%dT%H:%M:%S") + f"{sign}{abs(off) // 60:02d}:{abs(off) % 60:02d}"
            content = article_text(pages[url]) if url in pages else None
            out.append((fetch_id, pos, authority(url), title, url, content, published, source, fetch_day))
    return out


def unescape(s):
    return html.unescape(s)
