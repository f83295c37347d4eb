"""Generate synthetic training pages for the extractor: filler text in random layouts, with known main text.

Crawled pages are unlabelled, and only the easy ones can be labelled from their markup. Synthetic pages cover the
harder cases: table or plain ``div`` layouts, meaningless class names, and boilerplate inside the article.
"""

from __future__ import annotations

import random
import string

from tallystar.llm.pages.dom import HINTS

# Candidate tags for each role on pages that use semantic markup.
_SEMANTIC_TAGS = {
    "menu": ["nav"],
    "frame": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "article": ["article"],
    "content": ["main", "div"],
    "comment": ["section", "div"],
    "advert": ["aside", "div", "div"],
    "action": ["form", "div"],
}


class _LayoutGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.semantic = self.random.choice([0, 0, 0.7, 1, 1])
        self.named = self.random.choice(
            [0, 0.7, 1, 1] if not self.semantic else [0.3, 0.8, 1, 1]
        )
        self.paragraph_tag = self.random.choice(["p"] * 8 + ["div", "br"])
        self.paragraph_words = self.random.choice([8, 20, 35, 60])
        self.main_text: list[str] = []

    def maybe(self, probability: float) -> bool:
        return self.random.random() < probability

    def several(self, make_fragment, min_count: int, max_count: int) -> str:
        return "".join(
            make_fragment() for _ in range(self.random.randint(min_count, max_count))
        )

    def word(self) -> str:
        return "".join(
            self.random.choices(string.ascii_lowercase, k=self.random.randint(3, 8))
        )

    def phrase(self, max_words: int = 6) -> str:
        return self.word() + " words" * self.random.randrange(max_words)

    def prose(self, target_words: int) -> str:
        num_words = int(target_words * self.random.lognormvariate(-0.2, 0.7))
        return (
            self.word()
            + "".join(
                self.random.choices(
                    [" words", " word,", " word."], [12, 1, 1], k=num_words
                )
            )
            + "."
        )

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.phrase(max_words)}</a>'

    def box(
        self, role: str | None, inner_html: str, always_marked: bool = False
    ) -> str:
        tag = (
            self.random.choice(_SEMANTIC_TAGS.get(role, ["div"]))
            if self.maybe(self.semantic)
            else "div"
        )
        use_hint = role and (
            self.maybe(self.named) or always_marked and tag in ("div", "section")
        )
        class_name = (
            self.random.choice(HINTS[role].split())
            if use_hint
            else self.word() * self.maybe(0.6)
        )
        suffix = (
            self.random.choice(["", "", "", "", "", "", " post", "-content"])
            if use_hint
            else ""
        )
        return f'<{tag} class="{class_name}{suffix}">{inner_html}</{tag}>'

    def text(self, target_words: int) -> str:
        return self.random.choice(
            ["<p>{}</p>", "<p>{}</p>", "{}", "<div>{}</div>"]
        ).format(self.prose(target_words))

    def links(self, max_words: int = 2) -> str:
        if self.maybe(0.6):
            return f"<ul>{self.several(lambda: f'<li>{self.link(max_words)}</li>', 2, 7)}</ul>"
        separator = self.random.choice([" ", " | ", "<br>"])
        return self.several(lambda: self.link(max_words) + separator, 2, 5)

    def heading(self) -> str:
        return f"<h3>{self.phrase(3)}</h3>" * self.maybe(0.6)

    def clutter(self, always_marked: bool = False) -> str:
        role = self.random.choice(
            ["advert", "advert", "notice", "action", "menu", "sidebar"]
        )
        if role in ("menu", "sidebar"):
            return self.box(role, self.heading() + self.links(6))
        if role == "action":
            field = self.random.choice(
                [
                    "<input><button>go</button>",
                    f"<label>{self.phrase(3)}<input></label>",
                ]
            )
            return self.box(role, self.heading() + self.text(18) + field)
        extra_html = self.random.choice(
            ["", "", " " + self.link(), "<button>ok</button>"]
        )
        if self.maybe(0.25):
            tag = self.random.choice(["p", "p", "span"])
            return f'<{tag} class="{self.random.choice(HINTS[role].split())}">{self.prose(18)}{extra_html}</{tag}>'
        return self.box(role, self.text(18) + extra_html, always_marked)

    def records(self, target_words: int, role: str | None) -> str:
        """Generate comments or teasers as repeated containers, each with a short header and some prose."""
        tag = self.random.choice(
            ["div", "div", "li", "article" if self.semantic else "div"]
        )
        class_name = (
            role if role and self.maybe(self.named) else self.word() * self.maybe(0.7)
        )
        header_template = self.random.choice(
            ["<div>{}</div>", "<p><b>{}</b></p>", "<span>{}</span>", "<h4>{}</h4>"]
        )
        make_label = self.link if role is None or self.maybe(0.4) else self.phrase
        header_template, body_template = header_template * (
            class_name != "comment" or self.maybe(0.7)
        ), self.random.choice(["{}", "{}", "<div>{}</div>"])

        def make_record() -> str:
            body = body_template.format(
                self.several(lambda: f"<p>{self.prose(target_words)}</p>", 1, 2)
            )
            return f'<{tag} class="{class_name}">{header_template.format(make_label(4))}{body}</{tag}>'

        records_html = self.several(make_record, 1, 7)
        return self.heading() + (
            f"<ol>{records_html}</ol>" if tag == "li" else records_html
        )

    def kept(self, text: str, tag: str) -> str:
        self.main_text.append(text)
        inline_markup = self.random.choice(
            ['<a href="/">words words</a>', "<em>words words</em>"]
        )
        inner_html = text.replace(
            "words words", inline_markup, self.random.choice([0, 0, 0, 1, 2])
        )
        return (
            f"{inner_html}<br><br>" if tag == "br" else f"<{tag}>{inner_html}</{tag}>"
        )

    def paragraph(self) -> str:
        return self.kept(
            self.prose(self.paragraph_words if self.maybe(0.9) else 2),
            self.paragraph_tag,
        )

    def passage(self) -> str:
        choice = self.random.random()
        if choice < 0.08:
            return self.kept(self.phrase(), "h2") + self.paragraph()
        if choice < 0.14:
            make_item = self.random.choice([self.phrase, self.prose])
            return (
                f"<ul>{self.several(lambda: self.kept(make_item(9), 'li'), 2, 5)}</ul>"
            )
        if choice < 0.17:
            return f"<blockquote>{self.kept(self.prose(20), 'p')}</blockquote>"
        if choice < 0.21:
            return self.kept(
                self.prose(15), self.random.choice(["pre", "blockquote", "figcaption"])
            )
        if choice < 0.23:
            rows = self.several(
                lambda: f"<tr>{self.several(lambda: self.kept(self.phrase(3), 'td'), 2, 3)}</tr>",
                2,
                3,
            )
            return f"<table>{rows}</table>"
        return self.clutter(always_marked=True) if choice < 0.31 else self.paragraph()

    def article(self, comments: str) -> str:
        title = (
            self.kept(self.phrase(10), "h1" if self.maybe(0.85) else "h2")
            if self.maybe(0.92)
            else ""
        )
        byline = self.box("frame", self.phrase(), always_marked=True) * self.maybe(0.15)
        header_tag = "header" if self.maybe(self.semantic) else "div"
        header = (
            f"<{header_tag}>{title}{byline}</{header_tag}>"
            if self.maybe(0.25)
            else title + byline
        )
        body = self.paragraph() + self.several(
            self.passage, 0, self.random.choice([2, 6, 12])
        )
        for _ in range(self.random.choice([0, 0, 0, 0, 1, 3])):
            section = (
                self.kept(self.phrase(), "h2")
                + self.paragraph()
                + self.several(self.passage, 0, 3)
            )
            body += (
                f"<section>{section}</section>"
                if self.semantic
                else f"<div>{section}</div>"
            )
        if self.maybe(0.3):
            body = f'<div class="{"entry-content" if self.maybe(self.named) else self.word()}">{body}</div>'
        footer = self.box("footer", self.links()) * self.maybe(0.15) + comments
        if not self.semantic and self.paragraph_tag != "br" and self.maybe(0.12):
            return header + body + footer
        role = "article" if self.maybe(0.8) else "content"
        return (
            header + self.box(role, body + footer)
            if self.maybe(0.08)
            else self.box(role, header + body + footer)
        )

    def page(self) -> str:
        if self.maybe(0.012):
            return self.kept(self.phrase(), self.random.choice(["b", "p"]))
        if self.maybe(0.03):
            return self.paragraph() + self.several(self.passage, 0, 3)
        site_title = self.random.choice(
            ["", "<div>{}</div>", '<h1><a href="/">{}</a></h1>']
        ).format(self.phrase(3))
        if 1 in (self.named, self.semantic) and self.maybe(0.25):
            site_title = f"<h1>{self.phrase(3)}</h1>"
        menu = self.box("menu", self.links())
        header = site_title + self.text(8) * self.maybe(0.3)
        header = (
            self.box("frame", header + menu)
            if self.maybe(0.5)
            else self.box("frame", header) + menu
        )
        widgets = [
            lambda: self.links(7),
            lambda: self.records(18, None),
            lambda: self.text(35),
            self.clutter,
        ]
        sidebar = self.box(
            "sidebar",
            self.several(lambda: self.heading() + self.random.choice(widgets)(), 1, 3),
        )
        comments = self.box(
            "comment", self.records(self.random.choice([12, 30, 60]), "comment")
        ) * self.maybe(0.5)
        footer_content = [
            self.links() * self.maybe(0.6),
            self.several(lambda: self.text(self.random.choice([4, 14])), 1, 2),
        ]
        footer_content = (
            " ".join(self.random.sample(footer_content, 2))
            if self.maybe(0.8)
            else f"{self.phrase()} {self.links()}"
        )
        footer = self.box("footer", footer_content)

        nest_comments = self.maybe(0.25)
        body = (
            (self.article(comments * nest_comments) + comments * (not nest_comments))
            if self.maybe(0.97)
            else ""
        )
        for _ in range(self.random.choice([0, 0, 1, 1, 2])):
            body = self.box(
                self.random.choice(["content", None]),
                body + self.clutter() * self.maybe(0.2),
            )
        columns = (
            [body, sidebar][:: self.random.choice([1, -1])]
            if self.maybe(0.55)
            else [body]
        )
        body = "".join(columns)
        if not self.semantic and self.maybe(0.3):
            rows = [
                self.random.choice([header, self.links()]),
                "<td>".join(columns),
                self.random.choice([footer, footer_content]),
            ]
            return f"<table><tr><td>{'<tr><td>'.join(rows)}</table>"
        if self.maybe(0.4):
            body = f'<div class="{self.random.choice(["row", "content", "has-sidebar"])}">{body}</div>'
        before, after = (
            self.several(self.clutter, 0, max_count) for max_count in (2, 1)
        )
        page = (
            header * self.maybe(0.9) + before + body + after + footer * self.maybe(0.9)
        )
        return self.random.choice(
            ["{}"] * 12 + ["<div>{}</div>"] * 7 + ["<form><input>{}</form>"]
        ).format(page)


def practice_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic ``(html, main_text)`` pair, deterministic for a given seed."""
    generator = _LayoutGenerator(seed)
    return generator.page(), "\n".join(generator.main_text)
