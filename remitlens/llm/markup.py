"""Strip HTML markup from a page while preserving the spacing between its blocks."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html import unescape
from itertools import takewhile
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | frozenset(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr "
    "li menu ol p pre summary table th tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
_ARTICLE_TAGS = frozenset({"article", "main"})

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)

# Every alternative also matches when unterminated at the end of input, so no part of a page is scanned twice.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
           | [!?][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LONG_REFERENCE = re.compile("&#0*+([0-9]{1,8})[0-9]*|&#0+")


class Line(NamedTuple):
    """A block's text, content weight and position in the page structure.

    ``weight`` counts non-whitespace characters, excluding link text outside articles and headlines.
    """

    text: str = ""
    weight: int = 0
    is_headline: bool = False
    in_article: bool = False
    beside_headline: bool = False


@dataclass(frozen=True)
class _Context:
    """Parser state that text inherits from its enclosing elements."""

    hidden: bool = False
    named_furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    in_headline: bool = False
    beside_headline: bool = False


@dataclass
class _Element:
    tag: str
    context: _Context
    holds_blocks: bool = False


def strip_markup(html: str, gap: int) -> list[Line]:
    """Return one line per block of visible text, with ``gap`` blank lines around layout containers of blocks.

    Comments, scripts, styles and elements marked as boilerplate are removed along with the markup.
    """
    stripper, position = _MarkupStripper(gap), 0
    for match in _MARKUP.finditer(html):
        stripper.add_text(html[position : match.start()])
        position = match.end()
        if match["closing"]:
            stripper.close(match["tag"].lower())
        elif match["tag"]:
            stripper.open(match["tag"].lower(), match["attributes"])
    stripper.add_text(html[position:])
    stripper.end_line()
    return stripper.lines


class _MarkupStripper:
    def __init__(self, gap: int):
        self.lines: list[Line] = []
        self._gap = [Line()] * gap
        self._open = [_Element("", _Context())]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._weight = 0

    def add_text(self, raw: str) -> None:
        context = self._open[-1].context
        if raw and not (context.hidden or context.named_furniture):
            text = _decode(raw)
            self._texts.append(text)
            if context.in_article or context.in_headline or not context.in_link:
                self._weight += sum(map(len, text.split()))

    def end_line(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            context = self._open[-1].context
            self.lines.append(
                Line(
                    text,
                    self._weight,
                    context.in_headline,
                    context.in_article,
                    context.beside_headline,
                )
            )
        self._texts, self._weight = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag in _BOILERPLATE_TAGS):
            return
        # Implied end tags: a block closes an open paragraph; a link, list item or cell closes the previous one.
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag == "a" or tag == self._open[-1].tag in ("li", "dd", "dt", "td"):
            self.close(tag)
        parent = self._open[-1]
        if tag in _BLOCK_TAGS and not parent.holds_blocks:
            parent.holds_blocks = True
            self._mark_layout_change()
        if tag == "main" or (
            tag == "h1" and (parent.context.in_article or self._open_tags["form"])
        ):
            self._reveal_wrappers()
        if tag == "h1":
            parent.context = replace(parent.context, beside_headline=True)
        self._open.append(_Element(tag, _enter(parent.context, tag, attributes)))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open_tags[tag]:
            self._mark_layout_change()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _reveal_wrappers(self) -> None:
        """Clear the boilerplate flag on main content wrappers, which may be forms or be named after a sidebar."""
        for wrapper in takewhile(
            lambda element: element.context.named_furniture, reversed(self._open)
        ):
            wrapper.context = replace(wrapper.context, named_furniture=False)

    def _mark_layout_change(self) -> None:
        """Insert a gap if the innermost open element is a layout container that is not nested in an article."""
        element = self._open[-1]
        is_layout = (
            element.holds_blocks
            and element.tag in _LAYOUT_TAGS
            and not self._open[-2].context.in_article
        )
        if is_layout and self.lines and self.lines[-1].text:
            self.lines += self._gap


def _enter(context: _Context, tag: str, attributes: str) -> _Context:
    """Derive a newly opened element's context from its parent's ``context``."""
    keywords: set[str] = set()
    hidden = tag in _BOILERPLATE_TAGS or (tag == "header" and not context.in_article)
    if attributes and tag not in ("html", "body"):
        values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
        keywords = {
            word.lower()
            for name in ("class", "id", "role")
            for word in _NAME_WORD.findall(values.get(name, ""))
        }
        hidden |= "hidden" in values or "display:none" in values.get(
            "style", ""
        ).replace(" ", "")
        hidden |= (
            "header" in keywords
            and not context.in_article
            and keywords.isdisjoint({"article", "entry", "post"})
        )

    if hidden:
        return replace(context, hidden=True)
    if tag == "form" or (
        keywords & _BOILERPLATE_NAMES and keywords.isdisjoint({"has", "no", "with"})
    ):
        return replace(context, named_furniture=True)
    if tag == "h1":
        return replace(context, in_headline=True)
    if tag in _ARTICLE_TAGS:
        return replace(context, in_article=True)
    return replace(context, in_link=True) if tag == "a" else context


def _decode(raw: str) -> str:
    """Decode character references, including numeric ones that exceed Python's int conversion digit limit."""
    return (
        unescape(_LONG_REFERENCE.sub(lambda match: f"&#{match[1] or 0}", raw))
        if "&" in raw
        else raw
    )
