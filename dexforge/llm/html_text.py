"""Main text of web pages.

A streaming parser turns the page into lines (one per block element) with their text length, number
of tags and link text. The ratio of text to tags, smoothed with a Gaussian over neighbouring lines
and split into two clusters, marks the lines of dense text. The content region is the element marked
as the article, or else the smallest that holds nearly all dense text. Its lines are the main text, short
ones included, except those inside navigation, notices, adverts, forms or reader comments. Without a
marked article, neighbouring elements with text outside links belong to it as well.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section
    summary table tbody td tfoot th thead tr ul""".split())
# Never text of the page.
HIDDEN = frozenset("script style template noscript iframe object svg canvas head title textarea select button audio video".split())
# Parts around an article.
FURNITURE = frozenset("nav header footer aside form menu dialog".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
# Words of class and id names that mark such parts.
NAMES = re.compile(r"""(?:^|[\s_-])(?:ads?|adverts?|advertisements?|adsense|sponsor(?:ed)?|promo(?:tion)?s?|banner|cookies?|consent
    |notices?|alerts?|gdpr|popup|modal|overlay|sidebar|side-?bar|nav|navbar|navigation|menu|breadcrumbs?|footer|masthead|toolbar
    |comments?|disqus|replies|responses|discussion|share|sharing|social|related|recommended|newsletter|subscribe|subscription
    |signup|login|pagination|pager|widget|skip)(?:$|[\s_-]|\d)""", re.I | re.X)
# Of these words, those that may as well name a section of an article; inside one they need more evidence.
UNSURE = frozenset("""alert alerts banner discussion login menu modal nav navigation notice notices overlay promotion promotions recommended
    related replies responses share sharing signup skip social subscription toolbar""".split())
FIELDS = frozenset("form input textarea select button".split())
# Any other element ends an open head.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# Closed by the next start tag of the same set, up to the given parents.
IMPLIED = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
           "th": ("td", "th"), "option": ("option",)}
CONTENT = frozenset(("article", "main"))
# Elements that can be the content region; a paragraph or heading is only a part of one.
REGIONS = frozenset("article main section div body html td center".split())


class Lines(HTMLParser):
    """Collects (text, tags, link characters, innermost block element, furniture) per line."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, bool, bool]] = []  # tag, element number, hidden, furniture
        self.elements = 0
        self.lines: list[tuple[str, int, int, int, bool]] = []
        self.parents: dict[int, int] = {}
        self.content: dict[int, bool] = {}
        self.holds: dict[int, bool] = {}
        self.unsure: dict[int, bool] = {}  # parts of an article with a doubtful name; whether they have form fields
        self.parts: list[str] = []
        self.tags = self.linked = self.links = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            top = self.stack[-1] if self.stack else ("", 0, False, False)
            self.lines.append((text, self.tags, self.linked, self.block(), top[3]))
        self.parts, self.tags, self.linked = [], 0, 0

    def end_head(self) -> None:
        if self.stack and self.stack[-1][0] == "head":
            self.stack.pop()

    def furnished(self) -> set[int]:
        """The doubtful parts that hold form fields, or of whose text a third or more is links."""
        sizes = {number: [0, 0] for number in self.unsure}
        for text, _, linked, at, _ in self.lines:
            for e in self.around(at):
                if e in sizes:
                    sizes[e][0] += len(text)
                    sizes[e][1] += linked
        return {e for e, (size, linked) in sizes.items() if self.unsure[e] or 3 * linked >= size}

    def block(self) -> int:
        return next((number for tag, number, *_ in reversed(self.stack) if tag in BLOCKS), 0)

    def around(self, at: int) -> Iterator[int]:
        """A block element and those that it is in, innermost first."""
        while at:
            yield at
            at = self.parents[at]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in BLOCKS:
            self.end_line()
            for closes in IMPLIED.get(tag, ("p",) if tag not in ("br",) else ()):
                for depth in range(len(self.stack) - 1, -1, -1):
                    open_tag = self.stack[depth][0]
                    if open_tag == closes:
                        del self.stack[depth:]
                        break
                    if open_tag in BLOCKS:
                        break
        self.tags += 1
        if tag in FIELDS:
            self.unsure |= {number: True for _, number, *_ in self.stack if number in self.unsure}
        if tag in VOID:
            return
        hidden, furniture = (self.stack[-1][2], self.stack[-1][3]) if self.stack else (False, False)
        inside = any(self.content.get(number) for _, number, *_ in self.stack)
        found = dict(attrs)
        names = f"{found.get('class') or ''} {found.get('id') or ''}".lower()
        named = tag not in ("html", "body", "article", "main") and bool(NAMES.search(names))
        unsure = named and inside and tag in BLOCKS and all(m[0].strip(" _-0123456789") in UNSURE for m in NAMES.finditer(names))
        named &= not unsure
        furniture |= tag in FURNITURE and not (tag == "header" and inside) or named or (found.get("role") or "").lower() in ROLES
        hidden |= tag in HIDDEN or "hidden" in found or (found.get("aria-hidden") or "").lower() == "true" or "display:none" in (found.get("style") or "").replace(" ", "").lower()
        self.elements += 1
        if tag in BLOCKS:
            self.parents[self.elements] = self.block()
            self.holds[self.elements] = tag in REGIONS
        if unsure:
            self.unsure[self.elements] = False
        self.content[self.elements] = tag in CONTENT or (found.get("role") or "") in ("main", "article")
        self.stack.append((tag, self.elements, hidden, furniture))
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        for depth in range(len(self.stack) - 1, -1, -1):
            open_tag = self.stack[depth][0]
            if open_tag == tag:
                self.links -= sum(x[0] == "a" for x in self.stack[depth:])
                del self.stack[depth:]
                break
            if tag not in BLOCKS and open_tag in BLOCKS:  # a stray inline end tag
                break

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_head()
        if self.stack and self.stack[-1][2]:
            return
        self.parts.append(data)
        if self.links > 0:
            self.linked += len(data)


def dense(lines: list[tuple], sigma: float = 2.0) -> np.ndarray:
    """Lines whose smoothed text-to-tag ratio lies in the upper of two clusters."""
    ratio = np.array([max(0, len(text) - linked) / (1 + tags) for text, tags, linked, *_ in lines], float)
    reach = math.ceil(2 * sigma)
    kernel = np.exp(-(np.arange(-reach, reach + 1) ** 2) / (2 * sigma**2))
    # Near the ends of the page, only the part of the kernel that lies on lines counts.
    smooth, share = (np.convolve(np.pad(x, reach), kernel, "valid") for x in (ratio, np.ones(len(ratio))))
    smooth /= share
    low, high = smooth.min(), smooth.max()
    for _ in range(20):  # two means on a line
        cut = (low + high) / 2
        upper = smooth >= cut
        if upper.all():
            break
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    return upper


def main_text(html: str | None) -> str:
    """The main text of a page, blocks joined by one space; empty for a page without text."""
    if not html:
        return ""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    away = page.furnished() if page.unsure else set()
    lines = [x for x in page.lines if not x[4] and away.isdisjoint(page.around(x[3]))]
    if not lines:
        return ""
    chosen = [line for line, good in zip(lines, dense(lines), strict=True) if good]
    weight: dict[int, int] = {}
    for text, *_, at, _ in chosen:
        for e in page.around(at):
            weight[e] = weight.get(e, 0) + len(text)
    total = sum(len(line[0]) for line in chosen)
    # An element marked as the article wins if it holds most of the dense text.
    marked = [e for e, w in weight.items() if page.content[e] and w >= 0.5 * total]
    whole = [e for e, w in weight.items() if page.holds[e] and w >= 0.9 * total]
    region = min(marked, default=0) or max(whole, default=0)
    # Elsewhere, text that is not mostly links belongs to it too, with what is in the same element.
    beside = [] if marked else [line for line in lines if len(line[0]) > 2 * line[2]]
    parts = {e for line in beside for e in page.around(line[3])} - set(page.around(region)) | {region}
    kept = set(map(id, beside))
    return " ".join(line[0] for line in lines if not region or id(line) in kept or not parts.isdisjoint(page.around(line[3])))


def extract(html: Column) -> Column:
    """Main text of each page of a column; NULL and empty pages give empty text."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return text(html)
