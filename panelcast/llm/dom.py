"""A small block-level view of HTML pages: nodes, their text and their features."""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

#: Elements that do not break a block of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label
mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr math semantics annotation
mi mn mo ms mtext mrow mfrac msqrt mroot mstyle mpadded msub msup msubsup munder mover munderover""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of the page.
HIDDEN = frozenset("""script style head title noscript template svg annotation object iframe canvas
select button textarea option datalist""".split())
#: Start tags that end an open element of the given kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in class, id and role attributes of parts around an article.
AROUND = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent
cookie cookies copyright disqus footer form gdpr header login masthead menu modal nav navbar navigation
newsletter notice pager pagination popup promo promoted recommended related replies reply respond share
sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget widgets""".split())
#: Words in the same attributes of the article itself.
INSIDE = frozenset("""article articlebody body content entry main post story text""".split())
TAG_KINDS = [{"p"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl", "dt", "dd"},
             {"table", "thead", "tbody", "tr", "td", "th"}, {"nav", "menu"}, {"footer"}, {"header"},
             {"aside"}, {"form", "fieldset"}, {"article", "main"}, {"div", "section"},
             {"blockquote", "pre", "figure", "figcaption"}]
FEATURES = len(TAG_KINDS) + 17
_OPEN_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")
_TOKEN = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Page(HTMLParser):
    """Block nodes of a page in document order, with all shown text.

    ``tags``, ``parents`` and ``tokens`` describe the nodes; ``pieces`` is the
    page as (node, text) pairs, where a null text marks the edge of a block.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.tokens = ["#page"], [-1], [frozenset()]
        self.pieces: list[tuple[int, str | None]] = []
        self.linked: list[int] = []
        self.open: list[tuple[str, int]] = [("#page", 0)]
        self.hidden = self.links = 0
        self.feed(_OPEN_TAG.sub("", html))  # a page cut off inside a tag
        self.close()

    def _pop(self, depth: int) -> None:
        for tag, node in self.open[depth:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
            if tag not in INLINE:
                self.pieces.append((node, None))
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            ends = CLOSES.get(tag, {"p"})
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] in ends:
                    self._pop(depth)
                    break
                if self.open[depth][0] not in INLINE and tag in CLOSES and self.open[depth][0] in (
                        "ul", "ol", "dl", "table", "select"):
                    break
            words = frozenset(word.lower() for name, value in attrs if value and name in (
                "class", "id", "role", "itemprop") for word in _TOKEN.findall(value))
            self.pieces.append((self.open[-1][1], None))
            if tag not in VOID:
                self.tags.append(tag)
                self.parents.append(self.open[-1][1])
                self.tokens.append(words)
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            self.open.append((tag, self.open[-1][1] if tag in INLINE else len(self.tags) - 1))
            self.hidden += tag in HIDDEN
            self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._pop(depth)
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append((self.open[-1][1], data))
            self.linked.append(len(data) if self.links else 0)

    def features(self) -> list[list[float]]:
        """One row of features per node: its kind, names, place, text and siblings."""
        count = len(self.tags)
        chars, links, marks, begin = [0] * count, [0] * count, [0] * count, [-1] * count
        total, texts = 0, iter(self.linked)
        for node, text in self.pieces:
            if text is not None:
                chars[node] += len(text)
                links[node] += next(texts)
                marks[node] += sum(map(text.count, ".,;:!?"))
                begin[node] = total if begin[node] < 0 else begin[node]
                total += len(text)
        nodes, depth, children = [1] * count, [0] * count, [[] for _ in range(count)]
        own = chars[:]
        for node in range(count - 1, 0, -1):
            parent = self.parents[node]
            children[parent].append(node)
            for sums in (chars, links, marks, nodes):
                sums[parent] += sums[node]
            if begin[node] >= 0 and (begin[parent] < 0 or begin[node] < begin[parent]):
                begin[parent] = begin[node]
        around, inside = [0] * count, [0] * count
        order, kinds = [0] * count, [Counter(self.tags[b] for b in group) for group in children]
        for group in children:
            for i, node in enumerate(group):
                order[node] = i
        rows = []
        for node in range(count):
            parent, tag = max(self.parents[node], 0), self.tags[node]
            depth[node] = depth[parent] + (node > 0)
            is_around = bool(self.tokens[node] & AROUND) or tag in ("nav", "footer", "aside", "form")
            is_inside = bool(self.tokens[node] & INSIDE) or tag in ("article", "main")
            around[node], inside[node] = around[parent] + is_around, inside[parent] + is_inside
            brothers = len(children[parent]) if node else 1
            size = max(chars[node], 1)
            rows.append([float(tag in kind) for kind in TAG_KINDS] + [
                float(len(self.tokens[node] & AROUND)), float(len(self.tokens[node] & INSIDE)),
                float(around[node]), float(inside[node]), float(depth[node]),
                math.log1p(chars[node]), math.log1p(own[node]), chars[node] / max(total, 1),
                links[node] / size, marks[node] / size, math.log1p(chars[node] / nodes[node]),
                math.log(nodes[node]), max(begin[node], 0) / max(total, 1), float(brothers),
                order[node] / brothers, kinds[parent][tag] / brothers if node else 1.0,
                chars[node] / max(chars[parent], 1)])
        return rows

    def text(self, kept: list[bool]) -> str:
        """The text of the kept nodes, one line per block."""
        lines, block = [], []
        for node, text in [*self.pieces, (0, None)]:
            if text is None:
                if block:
                    lines.append(" ".join("".join(block).split()))
                    block = []
            elif kept[node]:
                block.append(text)
        return "\n".join(filter(None, lines))
