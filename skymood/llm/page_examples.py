"""Labelled pages to train text extraction on, made from layout rules.

Every page mixes the parts that sites have in different markup: semantic
elements, plain containers with telling class names, or containers without
names. Words are random syllables, so a model can only learn from structure.
"""

from __future__ import annotations

import random

from skymood.llm.page_blocks import Block, page_blocks

_SYLLABLES = "ka lo mi ne tur sa vel ri po den ast or im bra".split()
_MARK = "§"  # ends every main block of a made page, and is taken off again


def _words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count))


def _sentences(rng: random.Random, most: int) -> str:
    return " ".join(_words(rng, rng.randint(1, 18)).capitalize() + "." for _ in range(rng.randint(1, most)))


def _wrap(rng: random.Random, semantic: str, names: str, inside: str, bare: float = 0.1) -> str:
    kind = rng.random()
    if kind < 0.45:
        return f"<{semantic}>{inside}</{semantic}>"
    if kind < 1 - bare:
        return f'<div {rng.choice(["class", "id"])}="{rng.choice(names.split())}">{inside}</div>'
    return f"<div>{inside}</div>"


def _links(rng: random.Random, most: int) -> str:
    links = [f'<a href="#">{_words(rng, rng.randint(1, 3))}</a>' for _ in range(rng.randint(2, most))]
    return "<ul>" + "".join(f"<li>{a}</li>" for a in links) + "</ul>" if rng.random() < 0.7 else " | ".join(links)


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, rng.randint(2, 9))}{_MARK}</h1>"] if rng.random() < 0.9 else []
    for _ in range(rng.randint(1, 12)):
        kind = rng.random()
        if kind < 0.8:
            text = _sentences(rng, 5)
            if rng.random() < 0.2:
                text = f'{text} <a href="#">{_words(rng, 2)}</a> {_words(rng, 2)}.'
            parts.append(f"<p>{text}{_MARK}</p>")
        elif kind < 0.88:
            parts.append(f"<h2>{_words(rng, rng.randint(1, 6))}{_MARK}</h2>")
        elif kind < 0.94:
            parts.append("<ul>" + "".join(f"<li>{_words(rng, rng.randint(2, 12))}{_MARK}</li>" for _ in range(3)) + "</ul>")
        else:
            parts.append(f"<blockquote>{_sentences(rng, 2)}{_MARK}</blockquote>")
    return _wrap(rng, rng.choice(["article", "main"]), "article content story entry post-body main-text", "".join(parts))


def _comments(rng: random.Random) -> str:
    said = "".join(f"<div><b>{_words(rng, 1)}</b><p>{_sentences(rng, 3)}</p></div>" for _ in range(rng.randint(1, 4)))
    return f'<{rng.choice(["section", "div"])} {rng.choice(["class", "id"])}="{rng.choice(["comments", "replies", "discussion"])}">{said}</div>'


def example_page(rng: random.Random) -> str:
    """One page; the main text's blocks end with a mark."""
    notice = lambda: (f'<div class="{rng.choice(["ad", "advert", "promo", "cookie-notice", "banner", "sponsored"])}">'
                      f'{rng.choice(["<p>", ""])}{_sentences(rng, 3)}</div>')
    before = [_wrap(rng, "header", "header masthead", _words(rng, 3) + _links(rng, 4)), _wrap(rng, "nav", "nav menu breadcrumbs", _links(rng, 8)),
              notice()]
    after = [_wrap(rng, "aside", "sidebar related widget", f"<h3>{_words(rng, 2)}</h3>" + rng.choice([_links(rng, 6), f"<p>{_sentences(rng, 2)}</p>"]), 0),
             _comments(rng), f"<form><label>{_words(rng, 3)}</label><p>{_sentences(rng, 1)}</p></form>", notice()]
    article = _article(rng)
    if rng.random() < 0.3:  # a notice or related links within the article
        article = article.replace("</p>", "</p>" + rng.choice([notice(), f'<aside><p>{_sentences(rng, 2)}</p></aside>']), 1)
    foot = _wrap(rng, "footer", "footer copyright legal", rng.choice(["&copy; ", ""]) + _sentences(rng, 2), 0)
    pick = lambda parts: "".join(p for p in parts if rng.random() < 0.6)
    return f"<html><body>{pick(before)}{article}{pick(after)}{foot if rng.random() < 0.9 else ''}</body></html>"


def labelled_pages(count: int, seed: int = 7) -> list[tuple[list[Block], list[int]]]:
    """Blocks of made pages, with label 1 for those of the main text."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        # The mark is read before features are taken, so it can't be learned.
        marked = example_page(rng)
        labels = [int(block.text.endswith(_MARK)) for block in page_blocks(marked)]
        pages.append((page_blocks(marked.replace(_MARK, "")), labels))
    return pages
