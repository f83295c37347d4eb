"""Parse an HTML page into a tree of block elements with text runs as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML block elements grouped by structural role. All other elements are treated as inline.
KINDS = {
    "run": "",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr caption",
    "cell": "td th",
    "quote": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "aside": "nav menu aside footer dialog address",
    "form": "form fieldset legend search",
    "division": "div section center details summary",
}
# Keywords in class, id and role attributes, grouped by hint. The first two groups indicate main content.
HINTS = {
    "article": "article articlebody entry post story prose headline",
    "content": "content main body text",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toc skip toolbar tags links",
    "frame": "header masthead topbar head top meta byline",
    "footer": "footer foot contentinfo copyright legal colophon bottom",
    "sidebar": "sidebar side aside rail widget widgets complementary related recommended popular trending teaser",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner",
    "notice": "notice cookie cookies consent gdpr alert alertdialog dialog modal popup overlay paywall disclaimer",
    "action": "share sharing social newsletter subscribe signup login search form cta",
    "comment": "comment comments commentlist reply replies respond responses discussion disqus feedback reactions",
}
KIND_IDS = {name: kind_id for kind_id, name in enumerate(KINDS)}
HINT_FLAGS = {name: 1 << bit for bit, name in enumerate(HINTS)}

# Elements that contribute no page text, void elements (no end tag), and form field elements.
_SKIPPED_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas audio video".split()
)
_SKIPPED_TAGS |= {"select", "textarea", "button"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_FIELD_TAGS = frozenset("input select textarea button label".split())
# For each start tag: the open elements it implicitly closes, and the scope boundaries that stop the search for them.
_LISTS = {"ul", "ol", "dl", "menu", "td", "th"}
_TABLE = {"table"}
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LISTS),
    "dt": ({"dt", "dd"}, _LISTS),
    "dd": ({"dt", "dd"}, _LISTS),
    "td": ({"td", "th"}, _TABLE),
    "th": ({"td", "th"}, _TABLE),
    "tr": ({"tr"}, _TABLE),
}

_KIND_BY_TAG = {
    tag: KIND_IDS[name] for name, tags in KINDS.items() for tag in tags.split()
}
_HINT_BY_WORD = {
    word: HINT_FLAGS[name] for name, words in HINTS.items() for word in words.split()
}
_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "tag-social" or "has-sidebar" describe an element's topic or context, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|tag|has|with|no)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_AD_OR_NOTICE_HINTS = HINT_FLAGS["advert"] | HINT_FLAGS["notice"]


@dataclass(slots=True)
class Node:
    """An element or a text run. ``look`` holds its tag and class, and ``linked`` counts the characters inside links."""

    parent: int
    kind: int
    look: str = ""
    hints: int = 0
    hidden: bool = False
    text: str = ""
    linked: int = 0
    tags: int = 0
    fields: int = 0


def _extract_hints(attributes: dict[str, str | None]) -> int:
    hints = 0
    for name in ("class", "id", "role", "itemprop"):
        for word in _ATTRIBUTE_WORD_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", attributes.get(name) or "")
        ):
            hints |= _HINT_BY_WORD.get(word.lower(), 0)
    return hints


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(-1, KIND_IDS["division"])]
        self._open, self._open_tags = [("", 0)], Counter()
        self._run, self._linked, self._tags = [], 0, 0
        self._in_link = False
        # Open tag counts while inside a skipped element. The first key is the skipped element itself.
        self._unseen = Counter()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._run.append(data)
            self._linked += self._in_link * len(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen:
            self._unseen[tag] += 1
            return
        self._tags += 1
        self.nodes[self._open[-1][1]].fields += tag in _FORM_FIELD_TAGS
        attributes = dict(attrs)
        hints, hidden = (
            (_extract_hints(attributes), _is_hidden(attributes))
            if attributes
            else (0, False)
        )
        if tag in _SKIPPED_TAGS:
            self._unseen[tag] = 1
        elif tag in ("br", "hr"):
            self.end_run()
        elif tag in _KIND_BY_TAG:
            self._end_implied(tag)
            self._start(
                tag, _KIND_BY_TAG[tag], attributes.get("class") or "", hints, hidden
            )
        elif (
            (hidden or hints & _AD_OR_NOTICE_HINTS)
            and tag not in _VOID_TAGS
            and tag not in ("html", "body")
        ):
            self._start(tag, KIND_IDS["division"], "", hints, hidden)
        self._in_link |= tag == "a" and "href" in attributes

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._unseen:
            super().handle_startendtag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen[tag]:
            self._unseen[tag] -= 1
            if not next(iter(self._unseen.values())):
                self._unseen.clear()
        elif self._open_tags[tag]:
            self._unseen.clear()
            self._end(tag)
        elif tag == "p":
            self.end_run()
        self._in_link &= tag != "a"

    def end_run(self) -> None:
        text = " ".join("".join(self._run).split())
        if text and not self.nodes[self._open[-1][1]].hidden:
            link_chars = min(self._linked, len(text))
            self.nodes.append(
                Node(
                    self._open[-1][1],
                    KIND_IDS["run"],
                    text=text,
                    linked=link_chars,
                    tags=self._tags,
                )
            )
        self._run, self._linked, self._tags = [], 0, 0

    def _start(
        self, tag: str, kind: int, css_class: str, hints: int, hidden: bool
    ) -> None:
        self.end_run()
        parent = self._open[-1][1]
        self.nodes.append(
            Node(
                parent,
                kind,
                f"{tag}.{css_class}",
                hints,
                hidden or self.nodes[parent].hidden,
            )
        )
        self._open.append((tag, len(self.nodes) - 1))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self.end_run()
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
        # An unclosed link in a list or navigation bar must not turn the rest of the page into link text.
        self._in_link &= tag not in ("li", "ul", "nav", "td", "header")

    def _end_implied(self, tag: str) -> None:
        if self._open_tags["p"]:
            self._end("p")
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[name] for name in tags_to_close):
            nearest = next(
                name
                for name, _ in reversed(self._open)
                if name in tags_to_close or name in scope_tags
            )
            if nearest in tags_to_close:
                self._end(nearest)


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order: root first, parents before children. Malformed markup is accepted."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, and some versions of HTMLParser fail on them.
    builder.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
    builder.close()
    builder.end_run()
    return builder.nodes
