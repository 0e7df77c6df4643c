"""Labelled pages from which the weights for main text extraction are learned.

The pages are invented.  Elements of class ``wanted`` hold the main text.
Within them, elements of class ``unwanted`` hold none.
"""

from __future__ import annotations

_PROSE = "The committee met again in spring and agreed on a longer plan for the old harbour."
#: Markup around main text, and markup inside it.
_ARTICLES = (
    '<div class="wanted"><article>{}</article></div>', '<div class="wanted"><main>{}</main></div>', '<div class="wanted content">{}</div>', '<main><div class="wanted post">{}</div></main>',
    '<div id="page"><div class="wanted entry content">{}</div></div>', '<section class="wanted story body">{}</section>', '<div class="container"><div class="wanted text">{}</div></div>', '<table><tr><td class="wanted">{}</td></tr></table>',
    '<div class="wanted">{}</div>', '<div class="wanted post hentry">{}</div>',
)
#: Headings of main text whose class has a word of page furniture.
_HEADINGS = ("", '<header class="entry-header"><h1>{}</h1></header>', '<div class="post-header"><h1>{}</h1></div>', '<div class="article-header"><p>{}</p></div>')
#: Elements around all of a page whose class tells what else the page has.
_WRAPPERS = ("{}", '<div class="has-sidebar">{}</div>', '<div class="with-sidebar has-comments">{}</div>', '<div class="no-sidebar">{}</div>', '<div class="has-banner with-nav">{}</div>')
_BLOCKS = ("{}", "<div>{}</div>", "<h1>{}</h1>", "<h2>{}</h2>", "<p>{}</p>", "<p><b>{}</b><br>", "<p><a href='/x'>{}</a></p>", "<ul><li>{}</li></ul>", "<ol><li>{}</li></ol>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>", "<p><em>{}</em> <strong>{}</strong></p>", "<table><tr><td>{}</td></tr></table>")
#: Elements and class words of page furniture.
_FURNITURE = ("nav", "footer", "aside", "form")
_CLASSES = (
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "banner", "footer", "sidebar", "widget", "related", "recommended", "ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo",
    "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter", "subscribe", "signup", "login", "share", "social", "comment", "comments", "respond", "reply", "disqus", "search", "copyright", "pagination", "tags", "contentinfo", "complementary",
    "comment-content", "comment-body", "comment-text", "related-posts", "post-navigation", "post-tags", "entry-footer", "footer-content", "sidebar-content", "widget-text", "header-content",
)


def _furniture(mark: str = "") -> list[str]:
    """One element of each kind, with the same blocks as main text; ``mark`` is a further class of it."""
    kinds = [(e, mark) for e in (*_FURNITURE, "header")] + [("div", f"{c} {mark}") for c in _CLASSES]
    found = []
    for k, (element, names) in enumerate(kinds):
        blocks = "".join(_BLOCKS[(k + i) % len(_BLOCKS)] for i in range(0, len(_BLOCKS), 3)).replace("{}", _PROSE)
        found.append(f'<{element} class="{names}">{_PROSE}<h2>{_PROSE}</h2><p>{_PROSE}</p>{blocks}<ul><li><a href="/x">More</a></li></ul></{element}>')
    return found


def labelled_pages() -> list[tuple[str, set[str]]]:
    """Pages with the class names that mark their main text."""
    pages, furniture = [], _furniture()
    for n, article in enumerate(_ARTICLES):
        for k, (extra, inner) in enumerate(zip(furniture, _furniture("unwanted"))):
            body = _HEADINGS[(n + k) % 4].replace("{}", _PROSE) + "".join(block.replace("{}", _PROSE) for block in (*_BLOCKS[k % 3 :: 3], _BLOCKS[2]))
            page = _WRAPPERS[(2 * n + k) % 5].replace("{}", f"{extra}{article.replace('{}', body + inner)}{furniture[k - 1]}")
            pages.append((f"<html><body>{page}</body></html>", {"wanted"}))
    return pages
