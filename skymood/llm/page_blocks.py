"""Cut an HTML page into its leaf blocks of text, each with features for labelling."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements whose text is never shown as text of the page; annotations repeat a formula in another notation.
HIDDEN = frozenset("""head title script style noscript template svg select textarea button iframe object
    annotation annotation-xml""".split())
# What a head can hold. Anything else starts the body, as the head's end tag may be left out.
_IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Elements without content, and elements that stand inside a line of text, with those of formulas.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small
    span strike strong sub sup time tt u var
    math semantics annotation annotation-xml maction menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover
    mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover
    none""".split())
_ENDS_PARAGRAPH = "p"
# Words in class names and ids that tell what an element is for.
_PURPOSES = {
    "body": "article content story entry post main text prose body",
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs tabs toc pagination pager skip",
    "frame": "header masthead footer foot copyright legal branding colophon",
    "side": "sidebar aside widget related recommended popular trending more teaser teasers tags",
    "notice": "ad ads advert advertisement sponsor sponsored promo banner cookie consent notice alert popup modal",
    "talk": "comment comments reply replies discussion respond disqus reactions",
    "form": "form newsletter subscribe signup login search share social",
}
_PURPOSE = {word: name for name, words in _PURPOSES.items() for word in words.split()}
_STRUCTURE = frozenset("""article main section nav header footer aside form ul ol table dl blockquote pre figure
    figcaption h1 h2 h3 h4 h5 h6 p li td address details dialog""".split())


@dataclass
class Block:
    """Text of one leaf block and the names and values of its features."""

    text: str
    features: dict[str, float]


@dataclass
class _Open:
    tag: str
    names: frozenset
    hidden: bool


@dataclass
class _Text:
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    names: frozenset = frozenset()


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.depth: Counter[str] = Counter()  # open elements of each tag
        self.blocks: list[Block] = []
        self.now = _Text()

    def handle_starttag(self, tag, attrs):
        if self.open and self.open[-1].tag == "head" and tag not in _IN_HEAD:
            self._close("head")
        if tag in VOID:
            if tag != "wbr":  # only allows a line break within a word
                self.now.parts.append(" ")
            return
        if tag not in INLINE:
            self.finish_block()
            if self.depth[_ENDS_PARAGRAPH] and tag != "li":
                self._close(_ENDS_PARAGRAPH)
            elif tag in ("li", "dt", "dd", "tr", "td", "th", "option") and self.open and self.open[-1].tag == tag:
                self._close(tag)
        names = self.open[-1].names if self.open else frozenset()
        own = {tag} & _STRUCTURE
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                own = own | {_PURPOSE[w] for w in re.findall("[a-z]+", value.lower()) if w in _PURPOSE}
        hidden = tag in HIDDEN or bool(self.open) and self.open[-1].hidden
        self.open.append(_Open(tag, names | own if own - names else names, hidden))
        self.depth[tag] += 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.finish_block()
        self._close(tag)

    def _close(self, tag):
        before = self.depth[tag]
        while before and self.depth[tag] == before:
            self.depth[self.open.pop().tag] -= 1

    def handle_data(self, data):
        if self.open and self.open[-1].tag == "head" and not data.isspace():
            self._close("head")
        if self.open and self.open[-1].hidden:
            return
        self.now.parts.append(data)
        if self.depth["a"]:
            self.now.linked += len(data)
        if self.open and not data.isspace():
            self.now.names = self.open[-1].names

    def finish_block(self):
        now, self.now = self.now, _Text()
        if text := " ".join("".join(now.parts).split()):
            words = text.count(" ") + 1
            features = {"always": 1.0, "words": math.log(words) / 3, "links": min(1.0, now.linked / len(text)),
                        "sentence": float(text[-1] in ".!?\"”»…。"), "sign": float(text[0] in "©®™|»›"),
                        "stops": min(1.0, sum(map(text.count, ".,;")) / 5)}
            for name in now.names:
                features["in " + name] = 1.0
            self.blocks.append(Block(text, features))


def page_blocks(html: str) -> list[Block]:
    """Blocks of text in page order, white space reduced to single spaces.

    Unclosed and stray tags are tolerated: a block element ends an open
    paragraph, the first content of the body ends an open head, and an end tag
    without a start is ignored. Time grows with the page's length, however deep
    its elements are nested.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.finish_block()
    return parser.blocks
