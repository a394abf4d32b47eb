"""Synthetic web pages in random layouts, each with its expected article text blocks."""

from __future__ import annotations

import random

from tests.llm.support import generate_text

STYLES = ("semantic", "named", "anonymous")


class RandomPage:
    """A page's ``html`` and expected ``article``. Sections are marked by semantic tags, class names or neither."""

    def __init__(self, seed: int, style: str) -> None:
        self._chance = random.Random(seed)
        self._style = style
        self.article: list[str] = []
        columns = [
            self._part("article", "post", self._story()) + self._maybe(self._comments())
        ]
        columns.insert(self._chance.randrange(2), self._maybe(self._sidebar()))
        cookie_notice = (
            f"<p>We use cookies. {self._text(10, 25)}</p><button>Accept</button>"
        )
        self.html = "".join(
            [
                self._maybe(self._part("dialog", "cookie-notice", cookie_notice)),
                self._part(
                    "header",
                    "masthead",
                    f"<a href=/>{self._label()}</a>{self._links()}",
                ),
                self._part("div", "row", "".join(columns)),
                self._part(
                    "footer",
                    "footer",
                    f"{self._maybe(self._links())}<p>© 2024 {self._text(4, 25)}</p>",
                ),
            ]
        )

    def _story(self) -> str:
        blocks = [
            self._content("h1", self._label()),
            self._content("p", self._text(15, 80)),
        ]
        for _ in range(self._chance.choice([1, 3, 8, 20])):
            block_type = self._chance.choice(
                ["p", "p", "p", "p", "short", "h2", "list", "blockquote", "advert"]
            )
            if block_type == "list":
                blocks.append(
                    "<ul>"
                    + "".join(self._content("li", self._label()) for _ in range(4))
                    + "</ul>"
                )
            elif block_type == "advert":
                blocks.append(
                    self._part(
                        "aside", "advert", f"<a href=/buy>{self._text(5, 15)}</a>"
                    )
                )
            elif block_type == "h2":
                blocks += [
                    self._content("h2", self._label()),
                    self._content("p", self._text(15, 80)),
                ]
            elif block_type == "short":
                blocks.append(self._content("p", self._text(1, 5)))
            else:
                blocks.append(self._content(block_type, self._text(15, 80)))
        return "".join(blocks)

    def _comments(self) -> str:
        comments = (
            self._part(
                "div",
                "comment",
                f"<div><a href=/user>{self._label()}</a></div><p>{self._text(5, 70)}</p>",
            )
            for _ in range(self._chance.choice([1, 3, 12]))
        )
        return self._part(
            "section id=comments",
            "comments",
            f"<h3>{self._label()}</h3>{''.join(comments)}",
        )

    def _sidebar(self) -> str:
        teasers = (
            f"<div><h4><a href=/x>{self._label()}</a></h4><p>{self._text(8, 30)}</p></div>"
            for _ in range(3)
        )
        return self._part(
            "aside",
            "sidebar",
            f"<h3>{self._label()}</h3>{self._links()}{self._maybe(''.join(teasers))}",
        )

    def _part(self, tag: str, class_name: str, inner_html: str) -> str:
        if self._style == "semantic":
            return f"<{tag}>{inner_html}</{tag.split()[0]}>"
        class_name = (
            class_name if self._style == "named" else f"x{self._chance.randrange(999)}"
        )
        return f"<div class={class_name}>{inner_html}</div>"

    def _content(self, tag: str, text: str) -> str:
        self.article.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _links(self) -> str:
        return (
            "<ul>"
            + "".join(f"<li><a href=/x>{self._label()}</a>" for _ in range(5))
            + "</ul>"
        )

    def _text(self, min_words: int, max_words: int) -> str:
        return generate_text(
            self._chance.getrandbits(32), self._chance.randint(min_words, max_words)
        )

    def _label(self) -> str:
        return self._text(1, 5).rstrip(".")

    def _maybe(self, html: str) -> str:
        return html if self._chance.random() < 0.7 else ""
