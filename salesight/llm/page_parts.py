"""Reading of web pages as nested containers with text."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

#: What ends a tag's name, and where to look up while reading its attributes.
_NAME_END, _STOP = re.compile(r"[\s/>]"), re.compile(r"""[<>"']""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements whose content is never shown as text.
HIDDEN = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select"}
#: Elements that hold parts of a page.
CONTAINERS = {"html", "head", "body", "div", "section", "article", "main", "nav", "header", "footer", "aside",
              "form", "ul", "ol", "dl", "table", "dialog", "menu", "figure", "details"}
#: Elements that do not interrupt a word.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}


@dataclass
class Part:
    """A container: how it is named, where it stands in the page (a hash of the names down to
    it), and the names of its child containers."""

    tag: str
    names: str
    parent: int
    path: int
    children: list[str] = field(default_factory=list)


def _tag_end(source: str, at: int) -> int:
    """Where the tag that starts at ``at`` ends, in time that grows with its length.

    A quoted value may hold any character; an unclosed quote ends at the next ">". A tag
    that was never closed ends where the next one starts.
    """
    at += 1
    while stop := _STOP.search(source, at):
        at = stop.start()
        if stop[0] == ">":
            return at + 1
        if stop[0] == "<":
            return at
        closing = source.find(stop[0], at + 1)
        if closing < 0:
            end = source.find(">", at)
            return end + 1 or len(source)
        at = closing + 1
    return len(source)


def page_parts(source: str | None) -> tuple[list[Part], list[tuple[int, str]]]:
    """The containers of a page, and its text as (container, piece) in page order.

    Character references are decoded. A piece with a single space marks a block's edge.
    Tags that are left open or closed twice do no harm. No text is read more than a few
    times, so a broken page takes no longer than a sound one.
    """
    source = source or ""
    parts = [Part("", "", -1, 0)]
    pieces: list[tuple[int, str]] = []
    open_parts, open_tags = [0], Counter()
    at = 0
    while at < len(source):
        if source[at] != "<":
            end = source.find("<", at)
            end = len(source) if end < 0 else end
            pieces.append((open_parts[-1], html.unescape(source[at:end])))
            at = end
            continue
        closes = source.startswith("</", at)
        first = source[at + 1 + closes:at + 2 + closes]
        if first == "!" or first == "?" or (closes and not first.isalpha()):
            mark = "-->" if source.startswith("<!--", at) else ">"
            end = source.find(mark, at)
            at = len(source) if end < 0 else end + len(mark)
            continue
        if not ("a" <= first.lower() <= "z"):
            pieces.append((open_parts[-1], "<"))
            at += 1
            continue
        end = _tag_end(source, at)
        inner = source[at + 1 + closes:end].rstrip(">")
        at = end
        name = _NAME_END.search(inner)
        tag = (inner[:name.start()] if name else inner).lower()
        if tag not in INLINE:
            pieces.append((open_parts[-1], " "))
        if closes:
            if open_tags[tag]:
                while True:
                    closed = parts[open_parts.pop()].tag
                    open_tags[closed] -= 1
                    if closed == tag:
                        break
        elif tag in HIDDEN:
            closing = re.compile(f"</{tag}\\b", re.IGNORECASE).search(source, at)
            at = _tag_end(source, closing.start()) if closing else len(source)
        elif tag in CONTAINERS and not inner.endswith("/"):
            names = " ".join("".join(n).lower() for n in _NAMES.findall(inner))
            parent = open_parts[-1]
            label = tag + "".join("." + n for n in names.split()[:2] if not any(c.isdigit() for c in n))
            path = xxhash.xxh64_intdigest(f"{parts[parent].path}/{label}".encode("utf-8", "surrogatepass")) - 2 ** 63
            parts.append(Part(tag, names, parent, path))
            parts[parent].children.append(label)
            open_parts.append(len(parts) - 1)
            open_tags[tag] += 1
    return parts, pieces


def squeezed(pieces: list[str]) -> str:
    """Text with each run of white space turned into one space, trimmed."""
    return " ".join("".join(pieces).split())
