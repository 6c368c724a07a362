"""Made-up pages in many common layouts, to learn what sets the main text apart.

Elements whose text is main text carry the attribute ``main`` with the value 1;
parts inside them that are not carry 0.  The words mean nothing: only the shape
of a page and the names its elements commonly have are to be learnt.
"""

from __future__ import annotations

import random

MARK = "main"
# Names that sites give to the parts of a page.
NAMES = {
    "frame": "page wrapper container site layout row column outer inner main content grid",
    "article": "article post entry content story body text main news blog single detail page hentry prose",
    "header": "header top masthead branding banner site logo",
    "menu": "nav menu navbar navigation breadcrumb links tabs main primary",
    "notice": "cookie consent notice gdpr alert privacy popup modal banner warning message",
    "advert": "ad ads advert advertisement sponsored promo banner sponsor adsense",
    "side": "sidebar aside widget related recent popular tags secondary more trending recommended",
    "comments": "comments comment discussion replies respond reply reader responses thread",
    "form": "form search newsletter subscribe signup login contact",
    "share": "share social sharing related tags ad promo meta links author",
    "footer": "footer bottom copyright legal colophon site info",
}
TAGS = {
    "frame": "div div div main section",
    "article": "article article div div section main td",
    "header": "header header div",
    "menu": "nav nav div ul",
    "notice": "div div section aside dialog",
    "advert": "div div aside ins section",
    "side": "aside aside div section",
    "comments": "section div div ol aside",
    "form": "form",
    "share": "div aside ul nav",
    "footer": "footer footer div",
}
LETTERS = "eeeetttaaaooiinnsshhrrddlluucmfwygpbvk"


class Layout:
    """A random page; equal seeds give equal pages."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        # Some sites name nothing, others use names without a meaning.
        self.naming = self.draw.choices(["plain", "none", "random"], [8, 3, 1])[0]
        self.stop = self.draw.choice([".", ".", ".", "", "!!", ";"])

    def html(self) -> str:
        draw = self.draw
        before = [self.header(), self.menu()] + [self.notice(), self.advert(), self.side(), self.form()]
        kept = before[: draw.choice([0, 1, 2, 2])] + [part for part in before[2:] if draw.random() < 0.25]
        after = [p for p in (self.advert(), self.comments(), self.side(), self.form(), self.notice()) if draw.random() < 0.35]
        draw.shuffle(after)
        article = self.article() if draw.random() < 0.97 else ""
        middle = "".join([*kept, article, *after])
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3])):
            middle = self.element("frame", middle)
        head = f"<head><title>{self.words(5)}</title><script>var a='<p>'</script></head>"
        return f"<html>{head}<body>{middle}{self.footer() if draw.random() < 0.8 else ''}</body></html>"

    def words(self, most: int) -> str:
        size = self.draw.randint(1, most)
        return " ".join("".join(self.draw.choices(LETTERS, k=self.draw.randint(1, 9))) for _ in range(size))

    def sentences(self, most: int) -> str:
        return " ".join(self.words(self.draw.choice([3, 12, 25])).capitalize() + self.stop for _ in range(self.draw.randint(1, most)))

    def element(self, part: str, inside: str, mark: str = "") -> str:
        draw, names = self.draw, NAMES[part].split()
        tag = draw.choice(TAGS[part].split())
        if self.naming == "random":
            names = ["".join(draw.choices(LETTERS, k=6))]
        named = ""
        if self.naming != "none" and (part != "article" or draw.random() < 0.7):
            picked = draw.choice(["-", " ", "_"]).join(draw.sample(names, min(len(names), draw.choice([1, 1, 2]))))
            named = f' {draw.choice(["class", "class", "id"])}="{picked}"'
        return f"<{tag}{named}{mark}>{inside}</{tag}>"

    def links(self, most: int) -> str:
        items = [f'<a href="/">{self.words(3)}</a>' for _ in range(self.draw.randint(2, most))]
        if self.draw.random() < 0.7:
            return "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>"
        return " | ".join(items)

    def header(self) -> str:
        return self.element("header", self.heading() + self.draw.choice(["", self.menu()]))

    def heading(self) -> str:
        tag = self.draw.choice(["h1", "h2", "h3", "div", "p"])
        return f"<{tag}>{self.words(4)}</{tag}>"

    def menu(self) -> str:
        return self.element("menu", self.links(9))

    def notice(self) -> str:
        return self.element("notice", f"<p>{self.sentences(3)}</p><a href='/'>{self.words(2)}</a>" if self.draw.random() < 0.7 else self.sentences(2))

    def advert(self) -> str:
        return self.element("advert", self.draw.choice(["{}", "<p>{}</p>", "<a href='/'>{}</a>"]).format(self.sentences(3)))

    def side(self) -> str:
        return self.element("side", f"<h3>{self.words(3)}</h3>{self.links(8)}" + self.draw.choice(["", f"<p>{self.sentences(2)}</p>"]))

    def form(self) -> str:
        return self.element("form", f"<label>{self.words(4)}</label><input><p>{self.sentences(2)}</p>")

    def footer(self) -> str:
        return self.element("footer", self.draw.choice(["{}", "<p>{}</p>", "<p>{}</p>" + self.links(5)]).format(self.sentences(2)))

    def comments(self) -> str:
        tag = self.draw.choices(["div", "li", "p", "article"], [9, 9, 3, 1])[0]
        items = [f"<{tag}><b>{self.words(2)}</b> <p>{self.sentences(6)}</p></{tag}>" for _ in range(self.draw.randint(1, 8))]
        return self.element("comments", f"<h3>{self.words(3)}</h3>" + "".join(items))

    def share(self) -> str:
        return self.element("share", self.draw.choice([self.links(4), self.sentences(1)]))

    def article(self) -> str:
        draw, parts = self.draw, []
        size = draw.choice([1, 3, 8, 30])
        for _ in range(draw.randint(0, size)):
            text = self.sentences(draw.choice([1, 2, 6, 12]))
            parts.append(
                draw.choices(
                    [
                        f"<p>{text}</p>", f"<p><b>{text}<br>", f"<p>{text} <a href='/'>{self.words(4)}</a> {text}</p>",
                        f"<h2>{self.words(6)}</h2>", f"<ul><li>{text}</li><li>{self.words(5)}</li></ul>",
                        f"<blockquote>{text}</blockquote>", f"<table><tr><td>{self.words(3)}<td>{self.words(3)}</table>",
                        f"<figure><img><figcaption>{text}</figcaption></figure>", f"<pre>{text}</pre>", f"{text}<br>",
                        f"<div>{text}</div>",
                    ],
                    [30, 5, 4, 3, 3, 2, 1, 1, 1, 2, 3],
                )[0]
            )
        for _ in range(draw.choice([0, 0, 1, 1, 2])):
            # Without a name only links give such a part away.
            others = [self.advert, self.advert, self.side, self.notice, self.form, self.share]
            other = draw.choice(others) if self.naming == "plain" else self.menu
            parts.insert(draw.randint(0, len(parts)), other().replace(">", f' {MARK}="0">', 1))
        if self.naming == "plain" and draw.random() < 0.25:
            parts.append(self.comments().replace(">", f' {MARK}="0">', 1))
        title = f"<h1>{self.sentences(1)}</h1>"
        title = draw.choice([title, title, f"<header>{title}</header>", ""])
        return self.element("article", title + "".join(parts), f' {MARK}="1"')
