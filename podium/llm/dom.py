"""HTML pages as flat arrays of block elements and the texts between them."""

from __future__ import annotations

import re
from html import unescape

# Elements that run on in a line of text; all others separate texts.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rb rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# What these hold is no text of the page.
SILENT = set(
    "audio button canvas datalist head iframe noscript object script select style svg template textarea title video".split()
)
# An element that starts ends the open ones named with it, up to the nearest of the last set.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "body": ({"head"}, {"body"}),
}
# The text of these is not markup.
RAW = {tag: re.compile(f"</{tag}[\\s/>]", re.I) for tag in ("script", "style", "textarea", "title")}
NAME = re.compile(r"[a-zA-Z][^\s/>]*")
# The rest of a tag, where quotes may hold its end sign.
REST = re.compile(r"""(?:[^"'>]++|"[^"]*+"|'[^']*+')*+>""")
ATTRIBUTE = re.compile(r"""(?<![^\s"'/])([a-zA-Z-]++)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]++))""")
PARAGRAPH = ({"p"}, {"table", "td", "th", "caption", "object", "template"})
NAMING = ("class", "id", "role", "itemprop")
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page:
    """Block elements in page order; element 0 stands for the page itself.

    ``parent``, ``end`` (one past the last element inside), ``tag``, ``names``
    (words of naming attributes), ``depth`` and ``marks`` (values of the attribute
    ``mark``) describe each element.  ``texts`` holds (element, text, whether it is
    in a link); the element is -1 for the space between blocks.  Wrong or missing
    end tags are read as browsers do in the common cases.  Time grows in
    proportion to the page, whatever it holds.
    """

    def __init__(self, html: str, mark: str = ""):
        self.parent, self.end, self.tag, self.names, self.depth, self.marks = [-1], [0], ["page"], [()], [0], [None]
        self.texts: list[tuple[int, str, bool]] = []
        self.open, self.silent, self.links, self.mark = [0], 0, 0, mark
        at, quoted = 0, True
        while at < len(html):
            sign = html.find("<", at)
            sign = len(html) if sign < 0 else sign
            if sign > at:
                self.add_text(html[at:sign])
            at, begin = sign, html[sign + 1 : sign + 3]
            if html.startswith("<!--", at):
                end = html.find("-->", at + 4)
            elif begin[:1] in ("!", "?") or (begin[:1] == "/" and not begin[1:].isalpha()):
                end = html.find(">", at)
            elif name := NAME.match(html, at + 1 + (begin[:1] == "/")):
                rest = REST.match(html, name.end()) if quoted else None
                # After a quote that nothing closes, tags end at the next sign.
                quoted = rest is not None
                end = rest.end() - 1 if rest else html.find(">", name.end())
                if end >= 0:
                    tag = name.group().lower()
                    if begin[:1] == "/":
                        self.close_tag(tag)
                    else:
                        self.open_tag(tag, html[name.end() : end])
                        if tag in RAW and (close := RAW[tag].search(html, end)):
                            end = close.start() - 1
                        elif tag in RAW:
                            end = -1
            else:
                self.add_text(html[at : at + 1])
                end = at
            at = len(html) if end < 0 else end + (3 if html.startswith("-->", end) and html.startswith("<!--", at) else 1)
        self.leave(0)

    def leave(self, level: int) -> None:
        """Close all open elements from ``level`` on."""
        for element in self.open[level:]:
            self.end[element] = len(self.tag)
            self.silent -= self.tag[element] in SILENT
        del self.open[level:]
        self.links = 0

    def open_tag(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            return
        self.texts.append((-1, " ", False))
        if tag in VOID:
            return
        closes, within = ENDS.get(tag, PARAGRAPH)
        for level in range(len(self.open) - 1, max(0, len(self.open) - 20), -1):
            name = self.tag[self.open[level]]
            if name in closes:
                self.leave(level)
                break
            if name in within:
                break
        found = {}
        if "=" in attributes:
            for name, *values in ATTRIBUTE.findall(attributes):
                found.setdefault(name.lower(), "".join(values))
        self.open.append(len(self.tag))
        self.parent.append(self.open[-2])
        self.end.append(0)
        self.tag.append(tag)
        self.names.append(tuple({part.lower() for name in NAMING for part in PARTS.findall(found.get(name, ""))}))
        self.depth.append(len(self.open) - 1)
        self.marks.append(found.get(self.mark))
        self.silent += tag in SILENT

    def close_tag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.texts.append((-1, " ", False))
        for level in range(len(self.open) - 1, max(0, len(self.open) - 1000), -1):
            if self.tag[self.open[level]] == tag:
                self.leave(level)
                return

    def add_text(self, text: str) -> None:
        if not self.silent:
            self.texts.append((self.open[-1], unescape(text) if "&" in text else text, self.links > 0))
