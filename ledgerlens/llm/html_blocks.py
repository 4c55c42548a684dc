"""Web pages as sequences of text blocks with their tag paths, and sample pages to learn from."""

from __future__ import annotations

import random
import re
from html import escape, unescape

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:[^>\"'/]|/(?!>)|\"[^\"]*\"|'[^']*')*+/>"
    r"|<(?P<raw>script|style|template|noscript|title|textarea|svg|iframe|object)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new one of these ends an open one of the same kind.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
#: Block tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                           "ol p pre section table ul".split())
#: Borders that an implied end never crosses.
CONTAINERS = frozenset("article aside body div footer form header main nav ol section table td ul".split())


def read_blocks(html: str) -> list[tuple[str, tuple[str, ...], float]]:
    """(text, path, share of the text inside links) of each block with text, in page order.

    The path lists open tags, outermost first, each with the words of its class, id and role. Character references
    are decoded, white space becomes one space, and scripts, styles, titles and comments are no text. Broken
    markup never fails: unclosed tags end with their container, and a tag cut off at the end is dropped.
    """
    blocks: list[tuple[str, tuple[str, ...], float]] = []
    names: list[str] = []
    path: list[str] = []
    parts: list[str] = []
    linked = links = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, tuple(path), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def close(index: int) -> None:
        nonlocal links
        links -= names[index:].count("a")
        del names[index:], path[index:]

    for found in MARKUP.finditer(html):
        if found.start() > at:
            parts.append(html[at:found.start()])
            linked += (found.start() - at) * (links > 0)
        at = found.end()
        tag = found["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            flush()
        elif tag in ("br", "wbr"):
            parts.append(" " * (tag == "br"))
        if found["end"]:
            if tag in names:
                close(len(names) - 1 - names[::-1].index(tag))
        elif tag not in VOID:
            ended = SELF_ENDING.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
            for index in range(len(names) - 1, -1, -1) if ended else ():
                if names[index] in ended:
                    close(index)
                    break
                if names[index] in CONTAINERS:
                    break
            called = " ".join(map("".join, NAMES.findall(found["attributes"]))) if "=" in found["attributes"] else ""
            names.append(tag)
            path.append(" ".join([tag, *(w.lower() for w in WORD_PARTS.findall(called))]))
            links += tag == "a"
    parts.append(html[at:])
    flush()
    return blocks


#: How pages name their parts: kind, tags, words of class and id, and typical phrases.
PARTS = {
    "nav": ("nav div ul header", "nav menu navbar navigation topnav links breadcrumb breadcrumbs", "Home|About us|Contact|Products|News|Archive"),
    "header": ("header div", "header masthead banner top branding logo site-header", "Welcome|Log in|Sign up|My account"),
    "footer": ("footer div", "footer copyright legal bottom site-footer colophon", "© 2024 All rights reserved|Privacy policy|Terms of use|Imprint"),
    "sidebar": ("aside div section", "sidebar related recommended popular widget trending more side right-rail", "Related articles|Most read|You may also like"),
    "notice": ("div section aside p", "notice cookie consent gdpr alert banner popup modal paywall", "We use cookies to improve this site|Accept all|This site requires JavaScript"),
    "advert": ("div aside section ins", "ad ads advert advertisement sponsored promo promotion banner-ad sponsor", "Advertisement|Buy now and save|Sponsored content|Limited offer"),
    "form": ("form div fieldset", "form search newsletter subscribe signup login contact", "Subscribe to our newsletter|Your e-mail address|Search|Send"),
    "comments": ("div section ol ul", "comments comment reply respond discussion disqus comment-list thread", "Leave a reply|3 comments|Reply|Posted by a reader"),
    "share": ("div ul", "share social sharing buttons follow tools tags pagination pager", "Share this|Tweet|Follow us|Next page"),
}
MAIN = ("article main div section td", "article content post entry story body main text entry-content article-body post-content page-content")
NEUTRAL = "wrap wrapper row col container inner outer box grid block page site layout clearfix section group".split()


class SamplePages:
    """Made-up page layouts around given texts, with the main text's blocks marked.

    Layouts vary in tags, names, nesting and order, so that a reader of them must weigh all signs together.
    """

    def __init__(self, texts: list[str], seed: int = 3):
        self.random = random.Random(seed)
        self.texts = [t for t in texts if len(t.split()) > 5] or ["The first sentence of a text. The second one, which is longer."]
        self.words = " ".join(self.texts[:200]).split()

    def _name(self, words: str, least: float = 0.15) -> str:
        if self.random.random() < least:
            return ""
        name = self.random.choice(words.split())
        if self.random.random() < 0.3:
            name = self.random.choice((name, f"{name}-{self.random.choice(NEUTRAL)}", f"{self.random.choice(NEUTRAL)}-{name}"))
        return f' {self.random.choice(("class", "class", "id"))}="{name}"'

    def _text(self, most: int) -> str:
        words = self.random.choice(self.texts).split()
        start = self.random.randrange(len(words))
        return escape(" ".join(words[start:start + self.random.randint(max(1, most // 4), most)]))

    def _few(self) -> str:
        return escape(" ".join(self.random.choices(self.words, k=self.random.randint(1, 3))))

    def _wrapped(self, html: str) -> str:
        for _ in range(self.random.choice((0, 0, 1, 2))):
            html = f"<div{self._name(' '.join(NEUTRAL), 0.4)}>{html}</div>"
        return html

    def junk(self, kind: str) -> str:
        """One part of a page that is not main text."""
        tags, names, phrases = PARTS[kind]
        pick, tag = self.random, self.random.choice(tags.split())
        say = lambda: pick.choice(phrases.split("|")) if pick.random() < 0.4 else self._few()
        if kind in ("nav", "share", "header") or kind in ("footer", "sidebar") and pick.random() < 0.6:
            item = "li" if tag in ("ul", "nav") and pick.random() < 0.8 else pick.choice(("li", "div", "span"))
            inside = "".join(f'<{item}><a href="/{i}">{say()}</a></{item}>' for i in range(pick.randint(2, 8)))
            inside = f"<ul>{inside}</ul>" if item == "li" and tag != "ul" else inside
        elif kind == "comments":
            inside = f"<h3>{say()}</h3>" + "".join(
                f"<{t}{self._name('comment reply comment-body author', 0.4)}><b>{self._few()}</b> <p>{self._text(40)}</p></{t}>"
                for t in pick.choices(("li", "div", "article"), k=pick.randint(1, 5)))
        elif kind == "form":
            inside = f"<label>{say()}</label><input name='q'><button>{say()}</button>" + (f"<p>{self._text(12)}</p>" if pick.random() < 0.4 else "")
        else:
            inside = "".join(pick.choice((f"<p>{self._text(25)}</p>", self._text(25), f"<span>{say()}</span>", f"<h4>{say()}</h4>"))
                             for _ in range(pick.randint(1, 3)))
        name = self._name(names, 0.0 if tag in ("div", "section", "ul", "ol", "p") else 0.5)
        return self._wrapped(f"<{tag}{name}>{inside}</{tag}>")

    def page(self) -> tuple[str, list[bool]]:
        """A page and, for each of its blocks, whether it is main text."""
        pick, mark = self.random, "⁣"  # an invisible separator marks main blocks until they are read
        body = [f"<h1>{mark}{self._text(10)}</h1>"] if pick.random() < 0.85 else []
        for _ in range(pick.choice((0, 1, 2, 3, 4, 6, 9, 14, 25))):
            kind = pick.random()
            if kind < 0.72:
                body.append(f"<p>{mark}{self._text(pick.choice((3, 12, 60, 120)))}</p>")
            elif kind < 0.82:
                body.append(pick.choice((f"<p><b>{mark}{self._text(10)}<br>", f"<h2>{mark}{self._text(8)}</h2>", f"<h3>{mark}{self._few()}</h3>")))
            elif kind < 0.9:
                body.append("<ul>" + "".join(f"<li>{mark}{self._text(12)}</li>" for _ in range(pick.randint(2, 5))) + "</ul>")
            elif kind < 0.95:
                body.append(pick.choice((f"<blockquote>{mark}{self._text(30)}</blockquote>", f"<pre>{mark}{self._text(20)}</pre>", f"<div>{mark}{self._text(40)}</div>")))
            else:
                body.append(f'<p>{mark}{self._text(20)} <a href="#">{self._few()}</a> {self._text(20)}</p>')
        inner = [k for k in ("advert", "share", "sidebar", "notice", "form", "comments") if pick.random() < 0.12]
        for kind in inner:
            body.insert(len(body) if kind == "comments" else pick.randint(0, len(body)), self.junk(kind))
        tag = pick.choice(MAIN[0].split())
        main = f"<{tag}{self._name(MAIN[1], 0.25)}>{''.join(body)}</{tag}>"
        main = f"<table><tr>{main}</tr></table>" if tag == "td" else main
        before = [self.junk(k) for k in ("notice", "header", "nav", "advert", "form", "sidebar", "share") if pick.random() < 0.4]
        after = [self.junk(k) for k in ("share", "advert", "sidebar", "comments", "form", "notice", "nav", "footer") if pick.random() < 0.45]
        html = f"<html><head><title>{self._few()}</title></head><body>{''.join(before)}{self._wrapped(main)}{''.join(after)}</body></html>"
        return html.replace(mark, ""), [text.startswith(mark) for text, _, _ in read_blocks(html)]
