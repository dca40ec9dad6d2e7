"""A small set of labelled synthetic pages, the default training data for the block classifier."""

import random

from pyspark.sql import DataFrame, SparkSession

from forumscope.llm.examples import literal_table

# Section markup for each style: HTML5 elements, class names, ids on boilerplate only, no hints.
PARTS = ("header", "menu", "notice", "article", "sidebar", "comments", "footer")
STYLES = (
    (
        "header",
        "nav",
        'div id="cookie"',
        "article",
        "aside",
        'section id="comments"',
        "footer",
    ),
    tuple(f'div class="{name}"' for name in PARTS),
    tuple("div" if name == "article" else f'div id="{name}"' for name in PARTS),
    ("div",) * len(PARTS),
)


def default_examples(spark: SparkSession, pages: int = 240, seed: int = 0) -> DataFrame:
    """Generate ``(html, main_text)`` examples in every style, with articles of varying length."""
    rng = random.Random(seed)
    rows = [_PageGenerator(rng, STYLES[i % len(STYLES)]).page() for i in range(pages)]
    return literal_table(spark, rows, "html string, main_text string")


class _PageGenerator:
    def __init__(self, rng: random.Random, style: tuple[str, ...]):
        self._chance = rng
        self._tags = dict(zip(PARTS, style))
        self._marks_article = self._tags["article"] != "div"
        self._marks_margins = self._tags["footer"] != "div"

    def page(self) -> tuple[str, str]:
        # Without markup hints, only length and link density separate boilerplate from the article.
        max_words = 60 if self._marks_margins else 9
        blocks = self._article()
        parts = {
            "header": f"<div>{self._prose(1, 5)}</div>",
            "menu": self._links(1, 2),
            "notice": f"<p>{self._prose(3, max_words)}</p>",
            "article": "".join(html for html, _ in blocks)
            + self._maybe(self._links(1, 6), 0.3),
            "sidebar": f"<h3>{self._prose(1, 3)}</h3>{self._links(2, 9)}",
            "comments": "".join(
                f"<p>{self._prose(2, max_words)}</p>" for _ in range(3)
            ),
            "footer": f"<p>{self._prose(3, max_words)}</p>{self._maybe(self._links(1, 2), 0.5)}",
        }
        html = ""
        for name, content in parts.items():
            tag = self._tags[name]
            element = f"<{tag}>{content}</{tag.split()[0]}>"
            html += self._maybe(element, 1.0 if name == "article" else 0.8)
            if self._marks_article:
                html += self._maybe(f"<div>{self._prose(1, 40)}</div>", 0.15)
        return html, "\n".join(text for _, text in blocks)

    def _article(self) -> list[tuple[str, str]]:
        """Generate an article as one ``(html, text)`` pair per block."""
        min_words = 1 if self._marks_article else 12
        blocks = [self._block("h1", 1, 12), self._block("p", min_words, 70)]
        for _ in range(self._chance.randint(0, 4)):
            blocks.append(
                self._block(self._chance.choice(["h2", "p", "li", "blockquote"]), 1, 14)
            )
            blocks.append(self._block("p", min_words, 70))
        return blocks

    def _block(self, tag: str, min_words: int, max_words: int) -> tuple[str, str]:
        text = self._prose(min_words, max_words)
        words = text.split()
        n_linked = (
            self._chance.randint(0, len(words) * 2 // 3)
            if self._chance.random() < 0.3
            else 0
        )
        link = f'<a href="/">{" ".join(words[:n_linked])}</a>'
        return f"<{tag}>{link} {' '.join(words[n_linked:])}</{tag}>", text

    def _links(self, min_words: int, max_words: int) -> str:
        count = self._chance.randint(2, 6)
        links = [
            f'<a href="/">{self._prose(min_words, max_words)}</a>' for _ in range(count)
        ]
        if self._chance.random() < 0.3:
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _prose(self, min_words: int, max_words: int) -> str:
        count = self._chance.randint(min_words, max_words)
        return " ".join(f"w{self._chance.randrange(10**5)}" for _ in range(count))

    def _maybe(self, html: str, probability: float) -> str:
        return html if self._chance.random() < probability else ""
