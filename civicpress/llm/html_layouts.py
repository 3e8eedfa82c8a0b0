"""Data augmentation for the extractor: render labelled articles in synthetic page layouts.

Pages with semantic markup are the easiest to label. A model trained only on those would overfit to
the tags and fail on pages without them, so each article is also rendered with plain ``div``s and
alongside reader comments, notices and ads.
"""

import html
import random
from collections.abc import Sequence

# Maps each page section to its semantic tag and commonly used class names.
_PARTS = {
    "advert": ("div", ("ad", "advert", "promo", "sponsored")),
    "article": (
        "article",
        ("article-body", "content", "entry", "main", "post", "story"),
    ),
    "comments": ("section", ("comments", "comment-list", "replies")),
    "footer": ("footer", ("footer", "site-footer", "bottom")),
    "form": ("form", ("newsletter", "signup", "search")),
    "header": ("header", ("header", "masthead", "top")),
    "menu": ("nav", ("breadcrumbs", "menu", "navbar", "links")),
    "notice": ("div", ("alert", "consent", "cookie-banner", "notice")),
    "sidebar": ("aside", ("related", "sidebar", "widget", "side")),
}


def render_random_layout(blocks: Sequence[str], seed: str) -> str:
    """Render the given title and paragraphs as the main text of a page with a random layout."""
    return _Layout(blocks, random.Random(seed)).page()


class _Layout:
    def __init__(self, blocks: Sequence[str], chance: random.Random) -> None:
        self._title, *self._paragraphs = map(html.escape, blocks)
        self._words = html.escape(" ".join(blocks)).split()
        self._chance = chance
        self._style = chance.choice(("semantic", "classes", "plain"))

    def page(self) -> str:
        top_sections = self._some(0.6, "notice", "header", "menu", "advert")
        sidebar = self._some(0.4, "sidebar")
        bottom_sections = self._some(0.5, "comments", "sidebar", "form")
        content = sidebar + self._article() + bottom_sections
        if self._chance.random() < 0.5:
            tag = "main" if self._style == "semantic" else "div"
            content = f"<{tag}>{content}</{tag}>"
        return f"<html><body>{top_sections}{content}{self._some(0.7, 'footer', 'notice')}</body></html>"

    def _article(self) -> str:
        rng = self._chance
        has_markers = self._style != "plain"
        heading_tag = rng.choice(("h1", "h1", "h1", "h2"))
        title = f"<{heading_tag}>{self._title}</{heading_tag}>"
        body = "".join(
            self._paragraph(text)
            + self._some(0.06 * has_markers, "advert", "sidebar", "notice")
            for text in self._paragraphs
        )
        if rng.random() < 0.3:
            body = f"<div>{body}</div>"
        body += self._some(0.2 * has_markers, "menu", "footer", "comments", "form")
        if self._style != "semantic" and rng.random() < 0.2:
            return title + self._wrapped("article", body)
        if self._style == "semantic" and rng.random() < 0.3:
            title = f"<header>{title}</header>"
        return self._wrapped("article", title + body)

    def _paragraph(self, text: str) -> str:
        templates = (
            "<blockquote><p>{}</p></blockquote>",
            "<div>{}</div>",
            "<pre>{}</pre>",
            "<table><tr><td>{}</td></tr></table>",
            "<ul><li>{}</li></ul>",
            *(
                ("<h2>{}</h2>", "<h3>{}</h3>", "<p><a>{}</a></p>")
                if len(text) < 100
                else ()
            ),
        )
        template = (
            self._chance.choice(templates)
            if self._chance.random() < 0.3
            else "<p>{}</p>"
        )
        return template.format(text)

    def _some(self, probability: float, *parts: str) -> str:
        selected_parts = (part for part in parts if self._chance.random() < probability)
        return "".join(
            self._wrapped(part, self._filling(part)) for part in selected_parts
        )

    def _filling(self, part: str) -> str:
        phrase = self._phrase
        item_range = range(self._chance.randint(1, 5))
        links = (
            "<ul>"
            + "".join(f"<li><a>{phrase(4)}</a></li>" for _ in item_range)
            + "</ul>"
        )
        match part:
            case "comments":
                posts = (
                    self._post(f"<b>{phrase(2)}</b><p>{phrase(50)}.</p>")
                    for _ in item_range
                )
                return f"<h3>{phrase(2)}</h3>{''.join(posts)}"
            case "footer":
                return self._chance.choice(
                    (f"&copy; {phrase(20)}", f"{links}<p>{phrase(20)}.</p>")
                )
            case "form":
                return f"<p>{phrase(15)}.</p><label>{phrase(2)}</label><input>"
            case "header":
                return self._chance.choice(
                    (f"<h1><a>{phrase(3)}</a></h1>", f"<p>{phrase(8)}</p>")
                )
            case "menu":
                return links
            case "sidebar":
                teaser = self._post(f"<p>{phrase(40)}.</p>")
                return f"<h3>{phrase(3)}</h3>{self._chance.choice((links, teaser))}"
        return self._chance.choice(
            (f"{phrase(30)}.", f"<p>{phrase(30)}. <a>{phrase(3)}</a></p>")
        )

    def _post(self, content: str) -> str:
        """Wrap a comment or teaser, sometimes as its own article, as real sites often do."""
        as_article = self._chance.random() < 0.4
        return (
            self._wrapped("article", content) if as_article else f"<div>{content}</div>"
        )

    def _phrase(self, max_words: int) -> str:
        return " ".join(
            self._chance.choices(self._words, k=self._chance.randint(1, max_words))
        )

    def _wrapped(self, part: str, content: str) -> str:
        tag, class_names = _PARTS[part]
        if self._style == "semantic" and tag not in ("div", "section"):
            return f"<{tag}>{content}</{tag}>"
        class_attribute = (
            ""
            if self._style == "plain"
            else f' class="{self._chance.choice(class_names)}"'
        )
        return f"<div{class_attribute}>{content}</div>"
