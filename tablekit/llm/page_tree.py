"""HTML pages as trees of blocks and the runs of text in them.

A small reader of tags, tolerant of pages as they are found: unclosed and misnested tags,
unquoted attributes, a page that breaks off. Inline markup joins the text around it.
"""

from __future__ import annotations

import re
from html import unescape

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base basefont bgsound br col embed frame hr img input keygen link meta param source track".split())
#: Elements whose content is not text of the page.
UNREAD = frozenset("script style noscript template title textarea select option button datalist iframe object applet "
                   "svg math canvas audio video noframes noembed map".split())
#: An opening tag ends an open element of these names, up to one of the limits.
ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "tr": (("tr",), ("table",)), "td": (("td", "th"), ("table", "tr")), "th": (("td", "th"), ("table", "tr"))}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))""", re.S)
_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in UNREAD}
ROOT = "body"


class Page:
    """A page's blocks and runs of text, each after the block that holds it.

    ``parents`` and ``depths`` place them in the tree. ``blocks`` has a tag name and its
    attributes, or None for a run of text; ``texts`` has the text and the number of its
    characters that are linked, or None for a block. ``linked`` tells where links make up
    more than half of the text in a node.
    """

    def __init__(self, html: str):
        self.parents, self.depths = [-1], [0]
        self.blocks: list[tuple[str, str] | None] = [(ROOT, "")]
        self.texts: list[tuple[str, int] | None] = [None]
        self._open = [(ROOT, 0)]
        self._run: list[str] = []
        self._linked, self._in_link = 0, False
        at = 0
        while tag := _TAG.search(html, at):
            self._read(html[at:tag.start()])
            at = tag.end()
            if name := tag[2]:
                name = name.lower()
                if not tag[1]:
                    self._opened(name, tag[3])
                    if name in UNREAD:
                        end = _END[name].search(html, at)
                        at = end.end() if end else len(html)
                else:
                    self._closed(name)
        self._read(html[at:])
        self._end_run()
        lengths, linked = ([text[i] if text else 0 for text in self._measured()] for i in (0, 1))
        for i in range(len(self.parents) - 1, 0, -1):
            lengths[self.parents[i]] += lengths[i]
            linked[self.parents[i]] += linked[i]
        self.linked = [2 * part > whole for part, whole in zip(linked, lengths)]

    def _measured(self):
        return [text and (len(text[0]), text[1]) for text in self.texts]

    def _add(self, block, text) -> int:
        parent = self._open[-1][1]
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.blocks.append(block)
        self.texts.append(text)
        return len(self.parents) - 1

    def _read(self, text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            self._run.append(text)
            if self._in_link:
                self._linked += len(text)

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self._add(None, (text, min(self._linked, len(text))))
        self._run, self._linked = [], 0

    def _opened(self, name: str, attributes: str) -> None:
        if name in INLINE:
            self._in_link = self._in_link or name == "a"
        elif name in ("br", "hr", "img") or name in UNREAD:
            self._run.append(" ")
        elif name in ("html", "head", "body"):
            self._end_run()
            if name == "body" and len(self.blocks) == 1:
                self.blocks[0] = (ROOT, attributes)
        elif name not in VOID:
            self._end_run()
            if self._open[-1][0] == "p":
                self._open.pop()
            if name in ENDS:
                ended, limits = ENDS[name]
                for place in range(len(self._open) - 1, 0, -1):
                    if self._open[place][0] in ended:
                        del self._open[place:]
                        break
                    if self._open[place][0] in limits:
                        break
            self._open.append((name, self._add((name, attributes), None)))

    def _closed(self, name: str) -> None:
        if name in INLINE:
            self._in_link = self._in_link and name != "a"
        elif name not in VOID and name not in ("html", "body"):
            self._end_run()
            for place in range(len(self._open) - 1, 0, -1):
                if self._open[place][0] == name:
                    del self._open[place:]
                    break
