"""Text blocks of web pages with the elements that they lie in."""

from __future__ import annotations

import re
from html import unescape

PIECE = re.compile(
    r"""<!--.*?(?:-->|$)|<svg(?=[\s/])(?:[^<>"']|"[^"]*"|'[^']*')*(?<=/)>"""   # a drawing without content
    r"|<(script|style|template|noscript|title|svg|textarea|select|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|$)"
    r"""|<(/?)([a-zA-Z][^\s/<>"']*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<""", re.S | re.I)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
# Elements that stand in the running text and don't end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr input".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An opening one ends an open one of the same kind.
SIBLINGS = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


def _path_names(tag: str, attributes: str) -> tuple[str, ...]:
    """An element's tag and the words of its class, id and role."""
    found = [tag]
    if attributes:
        for match in NAMES.finditer(attributes):
            found += ["." + w.lower().rstrip("s") for w in re.findall(r"[A-Za-z]+", "".join(filter(None, match.groups())))]
    return tuple(found)


def text_blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """The blocks of a page in order: names on the path to each, and its text
    with references decoded and white space made single spaces. Scripts,
    styles and markup hold no text; broken markup is read as far as it goes."""
    out, stack, text = [], [("", ())], []

    def end_block() -> None:
        if text:
            words = " ".join(unescape("".join(text)).split())
            if words:
                out.append((stack[-1][1], words))
            text.clear()

    for match in PIECE.finditer(html):
        tag = match.group(3)
        if tag is None:
            piece = match.group()
            if piece[0] != "<" or piece == "<":
                text.append(piece)
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        end_block()
        if match.group(2):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID:
            if tag in SIBLINGS and stack[-1][0] == tag or stack[-1][0] == "p":
                stack.pop()
            stack.append((tag, stack[-1][1] + _path_names(tag, match.group(4))))
    end_block()
    return out
