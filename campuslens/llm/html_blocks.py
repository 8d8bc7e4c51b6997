"""Splitting raw HTML into blocks of text, each with the path of its elements."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# A comment, an svg that closes itself, an element whose content is not text, or a tag.  A
# '>' inside a quoted attribute does not end a tag unless the quote never closes.  Names that
# only begin like one of these elements, such as svg-icon, are ordinary tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|select)(?![^\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*+)"
    r"(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+>)"
    r"|<[!?/][^>]*+>", re.S | re.I)
NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
# Elements whose end tag may be left out: a new one of these names ends them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}


@dataclass
class Block:
    """Text of one block, the names on its path, and the share of its characters in links."""
    text: str
    path: tuple[str, ...]
    linked: float


def _names(name: str, attributes: str) -> tuple[str, ...]:
    """The element's name and the words of its class, id and role.

    Those of the whole page tell what it holds somewhere, not what a block is.
    """
    if name in ("html", "body"):
        return (name,)
    values = " ".join(a or b or c for a, b, c in NAMED.findall(attributes))
    return (name, *(f".{w}" for w in re.split(r"[^a-z0-9]+", values.lower()) if w))


def html_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded.

    White space inside a block becomes one space.  Scripts, styles and comments hold no
    text; unclosed elements end where browsers end them.
    """
    blocks, parts, linked, links = [], [], 0, 0
    stack: list[tuple[str, tuple[str, ...]]] = []

    def flush() -> None:
        nonlocal parts, linked
        if parts:
            text = "".join(parts)
            text = " ".join((unescape(text) if "&" in text else text).split())
            if text:
                path = tuple(n for _, names in stack for n in names)
                blocks.append(Block(text, path, min(1.0, linked / len(text))))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if links:
                linked += len(text)

    at = 0
    for m in MARKUP.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if m["close"] else 1
            elif name == "br":
                parts.append(" ")
            continue
        flush()
        links = 0
        if m["close"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name not in EMPTY:
            while stack and (stack[-1][0] == "p" or name in ENDED_BY.get(stack[-1][0], ())):
                stack.pop()
            stack.append((name, _names(name, m["attributes"])))
    add(html[at:])
    flush()
    return blocks
