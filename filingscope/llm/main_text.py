"""Main text of web pages as the best-scoring stretch of words and tags.

Words score by the elements around them and tags by their name, with weights
learned from labelled pages.  One scan finds the contiguous stretch of greatest
total score.  Words in it that score below zero, as in a form within an
article, are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingscope.llm.bytetext import map_slices
from filingscope.llm.page_examples import labelled_pages

#: A quote holds an attribute's value only right behind the equals sign; elsewhere it is a character like others.
_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^<>])*+)>|<[!?][^>]*>""", re.DOTALL)
_VALUES = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""")
_NOT_SHOWN = re.compile(r"""\bstyle\s*=\s*(?:"[^"]*|'[^']*|\S*)\b(?:display\s*:\s*none|visibility\s*:\s*hidden)""", re.IGNORECASE)
#: Mark of elements that a browser does not show.  No class word can be equal to it.
_HIDDEN = "[hidden]"
_ARTICLE = {"article", "main"}
#: Score of a word that is left out but doesn't part the text around it.
_PASSED_OVER = -0.01
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Class words such as has-sidebar, which tell what else the page has.
_ELSEWHERE = re.compile(r"\b(?:has|with|without|no)[-_][\w-]+")
#: Elements whose content is not text of the page.
_SILENT = {"script", "style", "noscript", "template", "textarea", "select", "svg", "iframe", "title", "button"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that do not part words.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements whose class, id and role tell of the page rather than of the text in them.
_WHOLE = {"html", "body", "main", "article"}
_PARAGRAPH_ENDS = {"p", "div", "ul", "ol", "li", "table", "section", "article", "aside", "header", "footer", "nav", "form", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "main", "hr", "figure"}


def _is_hidden(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden`` or a style that hides it."""
    return "hidden" in _VALUES.sub(" ", attributes).lower().split() or bool(_NOT_SHOWN.search(attributes))


def tokens(page: str) -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """Texts and tags in order: ("text", characters, marks around it) or ("tag", name, marks).

    Marks are the names of the open elements and, but for ``_WHOLE``, the words of their class, id and role.
    """
    open_elements: list[tuple[str, tuple[str, ...]]] = []
    at = 0
    while at <= len(page):
        tag = _TOKEN.search(page, at)
        if text := page[at : tag.start() if tag else len(page)]:
            yield "text", text, open_elements[-1][1] if open_elements else ()
        if not tag:
            return
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if any(e[0] == name for e in open_elements):
                while open_elements.pop()[0] != name:
                    pass
        elif name in _SILENT:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in _EMPTY:
            if name in _PARAGRAPH_ENDS:
                for k in range(len(open_elements) - 1, -1, -1):
                    if open_elements[k][0] == "p":
                        del open_elements[k:]
                    elif open_elements[k][0] not in _INLINE:
                        break
            around = open_elements[-1][1] if open_elements else ()
            if name == "header" and not {"article", "main"}.isdisjoint(around):
                name = "div"  # the heading of an article, not of the site
            own = {name}
            if name not in _WHOLE:
                own.update(w for m in _NAMES.finditer(tag[3]) for w in re.findall(r"[a-z]+", _ELSEWHERE.sub("", (m[1] or m[2] or m[3] or "").lower())))
            if _is_hidden(tag[3].rstrip("/")):
                own.add(_HIDDEN)
            open_elements.append((tag[2].lower(), tuple(sorted({*around, *own}))))
        yield "tag", name, open_elements[-1][1] if open_elements else ()


def _evidence(inside: Counter, outside: Counter) -> dict[str, float]:
    """Weight of each mark in a logistic regression without intercept; both sides count alike."""
    sets = [*{*inside, *outside}]
    marks = {m: k for k, m in enumerate(sorted({m for s in sets for m in s}))}
    present = np.array([[m in s for m in marks] for s in sets], float)
    yes, no = (np.array([c[s] for s in sets]) / max(1, c.total()) * 1000 for c in (inside, outside))
    weights = np.zeros(len(marks))
    for _ in range(25):
        chance = 1 / (1 + np.exp(-present @ weights))
        slope = present.T @ (yes - (yes + no) * chance) - 0.1 * weights
        curve = (present.T * ((yes + no) * chance * (1 - chance))) @ present + 0.1 * np.eye(len(marks))
        weights += np.linalg.solve(curve, slope)
    return dict(zip(marks, weights.tolist()))


class Weights:
    """Scores of marks and tags as evidence of main text against the rest, from labelled pages."""

    def __init__(self, pages: list[tuple[str, set[str]]]):
        inside, outside, tags_in, tags_out = Counter(), Counter(), Counter(), Counter()
        for page, wanted in pages:
            for kind, value, marks in tokens(page):
                is_main = bool(wanted & {*marks}) and "unwanted" not in marks
                if kind == "tag":
                    (tags_in if is_main else tags_out)[value] += 1
                elif value.strip():
                    (inside if is_main else outside)[frozenset(marks) - wanted - {"unwanted", "html", "body"}] += 1
        self.marks = _evidence(inside, outside)
        self.tags = {t: -0.1 + 0.1 * min(0.0, math.log((tags_in[t] + 1) / (tags_out[t] + 1))) for t in {*tags_in, *tags_out}}
        self.known: dict[tuple[str, ...], float] = {}

    def word(self, marks: tuple[str, ...]) -> float:
        """Score of a word: 1, or the sum of the marks around it where that speaks against main text.

        Within an article such words cost little, so that text behind them still belongs to it.
        So do words that a browser does not show, wherever they are.
        """
        if marks not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            total = sum(self.marks.get(m, 0.0) for m in marks)
            inside = not _ARTICLE.isdisjoint(marks)
            self.known[marks] = _PASSED_OVER if _HIDDEN in marks else 1.0 if total > -0.5 else total * (0.01 if inside else 1)
        return self.known[marks]


def _tells_by_articles(found: list[tuple[str, str, tuple[str, ...]]], weights: Weights) -> bool:
    """Whether ``article`` and ``main`` elements hold at least half of the words that could be main text."""
    inside = outside = 0
    for kind, value, marks in found:
        if kind == "text" and weights.word(marks) > 0:
            if _ARTICLE.isdisjoint(marks):
                outside += len(value.split())
            else:
                inside += len(value.split())
    return 0 < inside >= outside


def main_text(page: str, weights: Weights) -> str:
    """Text of the best-scoring stretch: references decoded, blocks joined by one space.

    Where articles hold most of the text, words beside them are left out, whatever the elements around are called.
    """
    found = [*tokens(page)]
    by_articles = _tells_by_articles(found, weights)
    items, total, least, best, start, chosen = [], 0.0, 0.0, 0.0, 0, (0, 0)
    for kind, value, marks in found:
        if kind == "tag":
            score = weights.tags.get(value, -0.1)
            items.append(None if value in _INLINE else " ")
        else:
            each = weights.word(marks)
            if by_articles and each > 0 and _ARTICLE.isdisjoint(marks):
                each = _PASSED_OVER
            score = each * len(value.split())
            items.append(value if each > 0 else " ")
        total += score
        if total - least > best:
            best, chosen = total - least, (start, len(items))
        if total < least:
            least, start = total, len(items)
    return " ".join("".join(html.unescape(x) for x in items[slice(*chosen)] if x).split())


_weights: list[Weights] = []


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of each page.

    Null and empty pages, and pages without main text, give an empty text.
    Unclosed elements end with the page.  Repeated rows each return a row.
    Other columns are ignored.
    """

    def extract(part: pa.RecordBatch) -> pa.RecordBatch:
        if not _weights:
            _weights.append(Weights(labelled_pages()))
        texts = [main_text(page, _weights[0]) if page else "" for page in part.column("html").to_pylist()]
        return pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return map_slices(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"), "html", "page_id long, url string, text string", extract)
