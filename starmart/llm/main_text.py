"""Main text of web pages by the distribution of text over lines.

Markup is stripped to lines, one for each block of the page.  The lengths of
the text are summed over a sliding window of lines; the article lies between
the points where that sum surges and where it dives to nothing.  Menus,
adverts and other surroundings weigh nothing and leave a gap of empty lines, so
the sum dives there.  They are told by their elements, class names and links;
a class name that would take away nearly all text of a page is not believed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from starmart.llm.groups import map_frames

#: Lines per window, and characters that a window of the article must hold, unless no window does.
WINDOW, SURGE = 3, 80
#: A surrounding is believed to be the article if it holds so many times the text of everything else.
OUTWEIGHS = 10
#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|svg|iframe|object|textarea|select|title"
#: Elements that are not part of an article.
ASIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}
#: Words in an element's class, id or role that say the same.
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar",
               "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "replies", "share",
               "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Those of them that also name parts of a layout, and so may stand at an element that holds the article.
LAYOUT_WORDS = {"banner", "menu", "nav", "navbar", "related", "share", "sidebar", "social", "toolbar", "widget"}
#: Class names that tell what an element has, not what it is.
HAVING = re.compile(r"(?:has|with|without|no)[-_]")
#: Elements that hold an article; a header or a list of links inside them belongs to it, one outside doesn't.
ARTICLE = {"article", "main"}
COMMENT_WORDS = {"comment", "comments", "disqus", "replies"}
#: Elements within a line; every other tag starts a new one.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


def page_lines(html: str) -> tuple[list[str], np.ndarray]:
    """The lines of a page without markup, and the weight of each: its length, or 0 for surroundings of the article."""
    lines, places, linked = [], [], []  # places: number of the surrounding that a line lies in, 0 for none
    parts, links, in_link = [], 0, False
    layout = [False]  # of each surrounding: whether only layout words tell it
    around: list[list] = []  # open surroundings: element, depth, number
    articles, at = 0, 0
    marked = False  # whether an element that holds an article has text

    def close(gap: int = 0) -> None:
        nonlocal links, marked
        if text := " ".join(unescape("".join(parts)).split()):
            marked |= articles > 0 and not around
            lines.append(text)
            places.append(around[-1][2] if around else 0)
            linked.append(not articles and links >= 0.8 * sum(map(len, parts)))
        parts.clear()
        links = 0
        lines.extend([""] * gap)
        places.extend([0] * gap)
        linked.extend([False] * gap)

    for found in MARKUP.finditer(html):
        parts.append(html[at:found.start()])
        links += in_link * len(parts[-1])
        at = found.end()
        ending, name = found[2], (found[3] or "").lower()
        if name == "a":
            in_link = not ending
        if not name or name in INLINE:
            continue
        if around and name == around[-1][0]:
            around[-1][1] += -1 if ending else 1
            if not around[-1][1]:
                close()
                around.pop()
                continue
        if ending:
            close()
            articles = max(0, articles - (name in ARTICLE and not around))
            continue
        words = {x for value in NAMES.findall(found[4]) for token in value.strip("\"'").lower().split() if not HAVING.match(token)
                 for x in re.split(r"[^a-z]+", token)} if "=" in found[4] else set()
        if name in ARTICLE:
            told = words & COMMENT_WORDS
            if not told and around and around[-1][0] not in ARTICLE:
                close()
                around.clear()  # the element was never closed, or it holds the article
        else:
            told = words & ASIDE_WORDS | {name} & ASIDE | ({"header"} if not articles and "header" in words | {name} else set())
        if told and name not in VOID and name not in ("html", "body"):
            close(gap=WINDOW)
            layout.append(name not in ASIDE and told <= LAYOUT_WORDS and all(layout[x[2]] for x in around))
            around.append([name, 1, len(layout) - 1])
        else:
            close()
            articles += name in ARTICLE and not around
    parts.append(html[at:])
    close()

    size, place = np.array([len(x) for x in lines], int), np.array(places, int)
    # A window of nothing but links is a menu.
    full = np.flatnonzero(size)
    menus = np.convolve(np.array(linked, int)[full], np.ones(WINDOW, int), "valid") == WINDOW if len(full) >= WINDOW else np.zeros(0, bool)
    menu = np.zeros(len(size), bool)
    for k in range(WINDOW):
        menu[full[np.flatnonzero(menus) + k]] = True
    held = np.bincount(place, np.where(menu, 0, size), minlength=len(layout))
    likely = np.where(layout, held, 0)
    believed = {0}
    if not marked and likely.max() >= max(SURGE, OUTWEIGHS * held[0]):
        believed.add(int(likely.argmax()))
    return lines, np.where(np.isin(place, list(believed)) & ~menu, size, 0)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, joined by one space; empty if there is none."""
    lines, size = page_lines(html or "")
    if not size.any():
        return ""
    window = np.convolve(size, np.ones(WINDOW, int))  # at k: lines k - WINDOW + 1 to k
    surges = np.flatnonzero((window > 0) & (np.concatenate([[0], window[:-1]]) == 0))
    dives = np.flatnonzero((window > 0) & (np.concatenate([window[1:], [0]]) == 0)) + 1
    most = np.array([window[a:b].max() for a, b in zip(surges, dives)])
    strong = np.flatnonzero(most >= min(SURGE, most.max()))
    # Between the first surge and the last dive all text counts, and so do the short pieces next to them.
    return " ".join(lines[k] for k in range(surges[max(0, strong[0] - 1)], min(dives[min(len(dives) - 1, strong[-1] + 1)], len(size)))
                    if size[k])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of `pages` (page_id, url, html): (page_id, url, text) for each page.

    Character references are decoded and white space within a block becomes
    one space.  Null and empty pages and pages without an article have an
    empty text.  Repeated rows are repeated; other columns are ignored.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": [main_text(x) for x in batch.html]})

    return map_frames(pages.select("page_id", "url", "html"), extract, "page_id long, url string, text string")
