"""Generate labelled training pages by rendering input text into random HTML layouts.

Crawls are unlabelled, and a single crawl covers few markup styles. In synthetic pages the article
is known by construction. Boilerplate uses the same kind of text, and tags and class names are
randomly omitted, so a model has to combine markup, structure and context.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from gradewood.llm.html_blocks import CUE_WORDS, Block, extract_text_blocks

# Phrases commonly found in the boilerplate around an article.
BOILERPLATE_PHRASES = (
    "Accept all cookies",
    "Advertisement",
    "All rights reserved.",
    "Leave a reply",
    "Privacy policy and terms of use",
    "Read more",
    "Related articles",
    "Share this article",
    "Sign up for our newsletter",
    "We use cookies to improve your experience on this site.",
)

# The semantic HTML tag for each section type.
_SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}

# Sentinel prepended to every article block during page generation.
_ARTICLE_MARK = "\ue000"


class SyntheticPageGenerator:
    """Generates random HTML pages with text sampled from contiguous spans of the given words."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = [word for word in words if _ARTICLE_MARK not in word] or ["text"]
        self._random = Random(seed)
        self._semantic = self._named = 0.0
        self._plain_tag = "div"

    def labelled_blocks(self) -> tuple[list[Block], list[bool]]:
        """Generate a page and return its blocks, with labels that are true for article content."""
        blocks = extract_text_blocks(self._page())
        labels = [block.text.startswith(_ARTICLE_MARK) for block in blocks]
        for block in blocks:
            block.text = block.text.replace(_ARTICLE_MARK, "")
        return blocks, labels

    def _page(self) -> str:
        styles = [(1, 0), (1, 1), (0, 1), (0.5, 0.8), (0.8, 0.5), (0, 0.5), (0, 0)]
        self._semantic, self._named = self._random.choice(styles)
        self._plain_tag = self._pick(*["div"] * 5, "td")
        header = self._some(
            self._notice, self._header, self._menu, self._menu, self._advert
        )
        main = (
            self._some(self._sidebar, self._advert, self._menu, chance=0.2)
            + self._article()
            + self._some(self._advert, self._comments, self._form, self._sidebar)
        )
        if self._chance(0.4):
            main = self._section("content", main, tag="main")
        page = header + main + self._some(self._sidebar, self._notice, chance=0.2)
        page += self._some(self._footer, chance=0.9)
        return self._pick(
            *["{}"] * 12, *["<div>{}</div>"] * 7, "<form>{}</form>"
        ).format(page)

    def _article(self) -> str:
        title = self._prose(self._pick("h1", "h1", "h1", "h2"), 1, 14)
        if self._chance(0.2):
            title = self._pick(self._section("header", title), f"<div>{title}</div>")
        tag = self._pick("p", "p", "p", "p", "div")
        max_words = self._pick(25, 120, 250)
        parts = [self._prose(tag, 8, max_words)]
        for _ in range(int(self._random.lognormvariate(1.6, 0.8))):
            parts.append(
                self._prose(tag, 1, max_words) if self._chance(0.7) else self._inset()
            )
        self._random.shuffle(parts)
        templates = [
            "<div>{}</div>",
            "<section><div>{}</div></section>",
            "<ul><li>{}</li></ul>",
        ]
        body = "".join(map(self._pick(*["{}"] * 12, *templates).format, parts))
        if self._chance(0.3):
            body = self._section("content", body, tag="section")
        if self._semantic + self._named >= 1:
            body += self._some(self._form, self._footer, self._comments, chance=0.1)
        return self._section("content", title * self._chance(0.9) + body)

    def _inset(self) -> str:
        """Generate a non-paragraph element for the article body."""
        kind = self._random.randrange(9)
        if kind < 2:
            return self._prose(self._pick("h2", "h3"), 1, 10)
        if kind == 2:
            return f"<ul>{self._several(lambda: self._prose('li', 1, 40))}</ul>"
        if kind == 3:
            return f"<table><tr>{self._several(lambda: self._prose('td', 1, 20))}</tr></table>"
        if kind == 4:
            return f"<blockquote>{self._prose(self._pick('p', 'span'), 3, 80)}</blockquote>"
        if kind == 5:
            return f"<figure>{self._prose('figcaption', 2, 20)}</figure>"
        # Embedded boilerplate is identifiable only by markup, so always add a tag or class cue.
        cue = self._pick(
            *[name for name in CUE_WORDS if name not in ("content cue", "header cue")]
        )
        start_tag = self._pick(
            "aside", "nav", "form", *[f'div class="{self._name(cue)}"'] * 6
        )
        return f"<{start_tag}>{self._filler(40)}</{start_tag.split()[0]}>"

    def _prose(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._text(min_words, max_words)
        if self._chance(0.15):
            text += self._several(
                lambda: f" <a>{self._text(1, 6)}</a> {self._text(2, 20)}", 3
            )
        return f"<{tag}>{_ARTICLE_MARK}{text}</{tag}>"

    def _menu(self) -> str:
        return self._section("menu", self._links(3))

    def _header(self) -> str:
        template = self._pick("<h1>{}</h1>", "<div><a>{}</a></div>", "<p>{}</p>")
        site_name = template.format(self._text(1, 5))
        return self._section(
            "header", site_name + self._some(self._menu, lambda: self._filler(15))
        )

    def _footer(self) -> str:
        return self._section(
            "footer", self._some(lambda: self._links(3)) + self._filler(40)
        )

    def _notice(self) -> str:
        button = f"<div><button>{self._text(1, 2)}</button></div>" * self._chance(0.5)
        return self._section("notice", self._filler(50) + button)

    def _advert(self) -> str:
        return self._section("advert", self._filler(30))

    def _form(self) -> str:
        fields = self._several(
            lambda: f"<div><label>{self._text(1, 4)}</label><input></div>", 3
        )
        return self._section("form", self._some(lambda: self._filler(25)) + fields)

    def _sidebar(self) -> str:
        def render_teaser() -> str:
            summary = f"<h3><a>{self._text(2, 10)}</a></h3><p>{self._text(5, 50)}</p>"
            return self._pick("<article>{}</article>", "<div>{}</div>").format(summary)

        heading = f"<h3>{self._text(1, 3)}</h3>" * self._chance(0.6)
        about = self._several(lambda: f"<p>{self._text(5, 90)}</p>", 2)
        body = self._pick(self._links(9), self._several(render_teaser, 3), about)
        return self._section("sidebar", heading + body)

    def _comments(self) -> str:
        tag = self._pick("article", "div", "div", "li")
        class_attr = f' class="{self._name("comment cue")}"' * self._chance(
            self._named * 0.7
        )
        body = self._pick(
            "<p>{}</p>", "<div>{}</div>", '<div class="content"><p>{}</p></div>'
        )
        author = self._pick(
            "<div><a>{}</a></div>", "<p><b>{}</b></p>", "<h4>{}</h4>", ""
        )

        def render_comment() -> str:
            inner_html = author.format(self._text(1, 4)) + body.format(
                self._text(3, 120)
            )
            return f"<{tag}{class_attr}>{inner_html}</{tag}>"

        heading = f"<h3>{self._text(1, 3)}</h3>" * self._chance(0.6)
        return self._section("comment", heading + self._several(render_comment))

    def _links(self, max_words: int) -> str:
        tag, template = self._pick(
            ("ul", "<li><a>{}</a></li>"), ("div", "<a>{}</a> | ")
        )
        items = self._several(lambda: template.format(self._text(1, max_words)), 8)
        return f"<{tag}>{items}</{tag}>"

    def _filler(self, max_words: int) -> str:
        text = (
            self._pick(*BOILERPLATE_PHRASES)
            if self._chance(0.25)
            else self._text(1, max_words)
        )
        text += f" <a>{self._text(1, 3)}</a>" * self._chance(0.2)
        return self._pick(
            "{}", "{}", "<p>{}</p>", "<p>{}</p>", "<p><a>{}</a></p>"
        ).format(text)

    def _section(self, kind: str, inner_html: str, tag: str | None = None) -> str:
        """Wrap a section, adding semantic tags and class names according to the page style."""
        tag = tag or _SEMANTIC_TAGS.get(kind)
        has_class = self._chance(
            self._named if tag else max(self._named, 0.8 * self._semantic)
        )
        tag = tag if tag and self._chance(self._semantic) else self._plain_tag
        class_attr = f' class="{self._name(f"{kind} cue")}"' if has_class else ""
        templates = (
            ["<table>{}</table>"] if tag == "td" else [*["{}"] * 4, "<div>{}</div>"]
        )
        return self._pick(*templates).format(f"<{tag}{class_attr}>{inner_html}</{tag}>")

    def _name(self, cue: str) -> str:
        class_name = self._pick(*CUE_WORDS[cue].split())
        return self._pick(
            *[class_name] * 8, f"post-{class_name}", f"{class_name}-content"
        )

    def _text(self, min_words: int, max_words: int) -> str:
        num_words = round(min_words * (max_words / min_words) ** self._random.random())
        start = self._random.randrange(len(self._words))
        words = (
            self._words[i % len(self._words)] for i in range(start, start + num_words)
        )
        return escape(" ".join(words))

    def _several(self, render, max_count: int = 5) -> str:
        return "".join(render() for _ in range(self._random.randint(1, max_count)))

    def _some(self, *renderers, chance: float = 0.5) -> str:
        return "".join(render() for render in renderers if self._chance(chance))

    def _chance(self, chance: float) -> bool:
        return self._random.random() < chance

    def _pick(self, *options):
        return self._random.choice(options)
