"""Generate labelled synthetic pages from common article layouts.

Crawled pages have no labels. Synthetic pages are labelled by construction: only article words
contain `ARTICLE_MARKER`. Sites vary in whether they use HTML5 landmarks, semantic class names or
neither, and some give the article's wrapper elements misleading names.
"""

from collections.abc import Iterator
from random import Random

from tenderlens.llm.dom import CUE_WORDS

ARTICLE_MARKER = "a"
_BOILERPLATE_MARKER = "o"
_LANDMARKS = {"content": "article", "menu": "nav"}
_LANDMARKS |= {cue: cue for cue in ("header", "aside", "footer", "form")}


def generate_synthetic_pages(count: int, seed: int = 0) -> Iterator[str]:
    """Generate `count` HTML pages. The output is deterministic for a given seed."""
    rng = Random(seed)
    return (_SyntheticSite(rng).page() for _ in range(count))


class _SyntheticSite:
    def __init__(self, rng: Random):
        self.random = rng
        self.pick = rng.choice
        self.between = rng.randint
        self.landmarks, self.names = self.pick([0, 0, 0.7, 1]), self.pick(
            [0, 0.6, 1, 1]
        )
        self.longest = self.pick([6, 25, 60, 150])

    def page(self) -> str:
        top_builders = [self.header, self.menu, self.notice, self.advert, self.form]
        bottom_builders = [self.advert, self.form, self.notice, self.menu]
        main_column = self.some([self.menu, self.advert], 0.15) + self.some(
            [self.article], 0.95
        )
        main_column += self.some([self.comments, self.sidebar, self.extras], 0.3)
        columns = [self.wrapped(main_column), self.some([self.sidebar], 0.5)]
        body = self.wrapped("".join(self.random.sample(columns, 2)))
        if not self.landmarks and self.chance(0.15):
            body = f"<table><tr><td>{self.links()}<td>{main_column}<td>{columns[1]}</table>"
        footer = self.some([self.footer], 0.85)
        return self.wrapped(
            self.some(top_builders, 0.5)
            + body
            + self.some(bottom_builders, 0.15)
            + footer
        )

    def article(self) -> str:
        title = (
            f"<h{self.pick('1112')}>{self.words(1, 12, ARTICLE_MARKER)}</h1></h2>"
            * self.chance(0.85)
        )
        has_cue = self.chance(max(self.landmarks, self.names))
        if has_cue and self.chance(0.25):
            title = self.box("header", title + self.some([self.extras], 0.5), cued=True)
        sections = [self.blocks() for _ in range(self.pick([1, 1, 1, 1, 2, 4]))]
        if len(sections) > 1:
            tag = self.pick(["section", "div"])
            sections = [f"<{tag}>{section}</{tag}>" for section in sections]
        body = "".join(sections) * self.chance(0.97)
        body = self.box("content", body, landmark=False) if self.chance(0.3) else body
        trailing_builders = [
            self.extras,
            lambda: self.footer(cued=True),
            lambda: self.comments(cued=True),
        ]
        article_html = title + body + self.some(trailing_builders, 0.12)
        has_container = has_cue or self.chance(0.7)
        return (
            self.box("content", article_html, cued=has_cue)
            if has_container
            else article_html
        )

    def blocks(self) -> str:
        rare_templates = ["<div>{}</div>", "{}<br><br>", "<div><p>{}</p></div>"]
        template = self.pick(["<p>{}</p>"] * 6 + rare_templates)
        boilerplate_builders = [
            self.advert,
            self.sidebar,
            self.form,
            self.notice,
            self.menu,
        ]
        parts = []
        for _ in range(self.pick([1, 2, 3, 5, 8, 16])):
            parts.append(template.format(self.prose(ARTICLE_MARKER)))
            parts.append(self.inset() if self.chance(0.2) else "")
            parts.append(
                self.pick(boilerplate_builders)(cued=True) if self.chance(0.07) else ""
            )
        return "".join(parts)

    def inset(self) -> str:
        outer, inner = self.pick(
            [
                ("{}", "<h2>{}</h2>"),
                ("{}", "<pre>{}</pre>"),
                ("{}", "<div>{}</div>"),
                ("{}", "<p><a>{}</a></p>"),
                ("<ul>{}</ul>", "<li>{}</li>"),
                ("<blockquote>{}</blockquote>", "<p>{}</p>"),
                ("<figure>{}</figure>", "<figcaption>{}</figcaption>"),
                ("<table>{}</table>", "<tr><td>{0}</td><td>{0}</td></tr>"),
            ]
        )
        n_rows = 1 if outer == "{}" else self.between(1, 4)
        return outer.format(
            "".join(
                inner.format(self.words(1, 14, ARTICLE_MARKER)) for _ in range(n_rows)
            )
        )

    def header(self) -> str:
        template = self.pick(
            ["<h1>{}</h1>", "<h1><a>{}</a></h1>", "<a>{}</a>", "<div>{}</div>", "{}"]
        )
        slogan = f"<p>{self.words(3, 14)}</p>" * self.chance(0.4)
        brand = template.format(self.words(1, 4)) + slogan
        return self.box("header", brand + self.some([self.menu], 0.5))

    def menu(self, cued: bool = False) -> str:
        return self.box("menu", self.links(), cued)

    def notice(self, cued: bool = False) -> str:
        message = self.blurb() + f"<a>{self.words(1, 2)}</a>" * self.chance(0.5)
        return self.box("notice", message, cued)

    def advert(self, cued: bool = False) -> str:
        return self.box(
            "advert", self.pick([self.blurb(), f"<a>{self.words(2, 12)}</a>"]), cued
        )

    def form(self, cued: bool = True) -> str:
        return self.box("form", self.blurb(), cued)

    def extras(self) -> str:
        return self.box(
            "extras", self.pick([self.links(), self.words(2, 8)]), cued=True
        )

    def footer(self, cued: bool = False) -> str:
        return self.box("footer", self.some([self.links], 0.5) + self.blurb(), cued)

    def sidebar(self, cued: bool = False) -> str:
        def build_teaser() -> str:
            return self.box(
                "content", f"<h3><a>{self.words(2, 8)}</a></h3>{self.blurb()}"
            )

        widgets = (
            self.pick([self.links, self.blurb, build_teaser])()
            for _ in range(self.between(1, 3))
        )
        heading = f"<h3>{self.words(1, 3)}</h3>" * self.chance(0.5)
        return self.box("aside", heading + "".join(widgets), cued)

    def comments(self, cued: bool = False) -> str:
        author_template = self.pick(
            ["<div><a>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", ""]
        )
        cue = self.pick(["comments", "comments", "content"])
        posts = range(self.between(1, 6))
        texts = (
            f"<p>{self.prose(_BOILERPLATE_MARKER)}</p>" * self.pick([1, 1, 3])
            for _ in posts
        )
        thread = "".join(
            self.box(cue, author_template.format(self.words(1, 3)) + text)
            for text in texts
        )
        heading = f"<h2>{self.words(1, 2)}</h2>" * self.chance(0.5)
        return self.box(
            "comments", heading + thread, cued or bool(self.landmarks or self.names)
        )

    def links(self) -> str:
        list_layout = ("<ul>{}</ul>", "<li><a>{}</a></li>")
        inline_layout = ("<div>{}</div>", "<a>{}</a> | ")
        outer, inner = self.pick([list_layout, inline_layout])
        max_words = self.pick([1, 2, 8])
        labels = (self.words(1, max_words) for _ in range(self.between(2, 7)))
        return outer.format("".join(map(inner.format, labels)))

    def blurb(self) -> str:
        return self.pick(["{}", "<p>{}</p>"]).format(
            self.words(2, self.pick([12, 25, 50]))
        )

    def prose(self, marker: str) -> str:
        link = f" <a>{self.words(1, 5, marker)}</a> " * self.pick([0, 0, 0, 1, 3])
        inline_ad = f' <span class="ad">{self.words(1, 8)}</span>' * self.chance(0.02)
        return self.words(1, self.longest, marker) + link + inline_ad

    def words(
        self, min_words: int, max_words: int, marker: str = _BOILERPLATE_MARKER
    ) -> str:
        n_words = self.between(min_words, max_words)
        n_periods = self.between(0, 1 + n_words // 5)
        return " ".join([marker * self.between(3, 9)] * n_words) + "." * n_periods

    def box(
        self, cue: str, inner_html: str, cued: bool = False, landmark: bool = True
    ) -> str:
        """Wrap `inner_html` in a container element for the role `cue`.

        A landmark tag or class name identifies the role: always if `cued` is set, and otherwise
        with the site's probabilities.
        """
        has_landmark = landmark and cue in _LANDMARKS and self.chance(self.landmarks)
        tag = _LANDMARKS[cue] if has_landmark else "div"
        class_name = ""
        if self.chance(self.names) or cued and not has_landmark:
            class_name = self.pick(["", "", "", "main-", "post-"]) + self.pick(
                CUE_WORDS[cue].split()
            )
            tag = (
                "p"
                if not has_landmark and "<" not in inner_html and self.chance(0.2)
                else tag
            )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def wrapped(self, inner_html: str) -> str:
        plain_wrappers = [("div", "")] * 4 + [("main", "")] * 2 * bool(self.landmarks)
        named_wrappers = [("div", "content")] * 3 + [
            ("div", "has-sidebar"),
            ("form", ""),
        ]
        tag, class_name = self.pick(plain_wrappers + named_wrappers * bool(self.names))
        return (
            f'<{tag} class="{class_name}">{inner_html}</{tag}>'
            if self.chance(0.35)
            else inner_html
        )

    def some(self, builders: list, probability: float) -> str:
        shuffled = self.random.sample(builders, len(builders))
        return "".join(build() for build in shuffled if self.chance(probability))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
