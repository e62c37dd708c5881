"""Main text of web pages, by a minimum cut between content and boilerplate.

A page is read into blocks of text. A classifier gives each block a weight: how
much more likely it is content than boilerplate, from the elements around it,
their class and id names, its length and its share of link text. Inner elements tell
more than outer ones, so an article counts even if the whole page is a form. Blocks that
follow one another, and blocks of one parent element, are likely of one kind,
which gives a cost for telling them apart. The labelling of least total cost is
the minimum cut of a graph in which the weights are capacities to the two
terminals and the costs are capacities between blocks.

A block whose weight exceeds the sum of its edges has the same label in every
minimum cut, so such blocks are settled first and their edges become weights of
their neighbours. Augmenting paths separate what is left.

Null and empty pages, and pages without content, have an empty text. Broken
markup is read as far as it goes. Repeated rows are treated alike.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame

from sitelens.llm.texts import with_text_columns

#: Elements whose content is never text of the page.
_SKIPPED = frozenset("script style noscript template title svg iframe object select textarea button canvas".split())
#: Elements that hold blocks, and elements that are blocks.
_HOLDERS = frozenset(
    "html body main article section div nav header footer aside form ul ol dl menu table blockquote figure fieldset details dialog".split()
)
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre address figcaption summary legend caption hr center option".split())
#: Elements that are boilerplate with all they hold, and elements that may hold a whole page.
_BOILERPLATE = frozenset("nav footer aside menu dialog".split())
_MAYBE_BOILERPLATE = frozenset("form fieldset header".split())
#: Words in class and id names of boilerplate and of content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies
    consent disqus footer header login masthead menu modal nav navbar navigation newsletter notice popup promo promoted
    recommended related respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story text".split())
#: Words that make a name tell how the page looks, as in "has-sidebar" or "comments-open".
_STATE_WORDS = frozenset("has no with without is open opened closed fixed sticky enabled disabled left right".split())
#: Log-odds of content that elements give to what they hold; beyond the last, nothing inside counts.
CONTENT, UNLIKELY, NEVER = 6.0, -8.0, -20.0

_TAG = re.compile(r"<(?:!--.*?(?:-->|$)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>)", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_ENDS = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in _SKIPPED}

#: Costs of telling apart blocks that follow one another, and blocks of one parent.
NEXT, SIBLINGS = 0.6, 1.0


class _Holder(NamedTuple):
    """An open element that holds blocks, numbered in page order."""

    name: str
    odds: float
    number: int


def _odds(name: str, attributes: str, outer: float) -> float:
    """Log-odds of content inside an element, from its names and the odds around it."""
    if outer <= NEVER / 2 or name in ("html", "body"):
        return outer
    found = 0.0
    if name in _BOILERPLATE or _names_boilerplate(attributes, outer > 0):
        found = NEVER
    elif name in _MAYBE_BOILERPLATE:
        # The header of an article belongs to it.
        found = UNLIKELY if name != "header" or outer <= 0 else 0.0
    elif name in ("article", "main"):
        found = CONTENT
    return outer / 2 + found if found else outer


def _names_boilerplate(attributes: str, in_content: bool) -> bool:
    if not attributes:
        return False
    names = (set(_WORD.findall(n)) for n in " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split())
    words = set().union(*(n for n in names if n.isdisjoint(_STATE_WORDS)))
    return not _BOILERPLATE_WORDS.isdisjoint(words) and not (in_content and not _CONTENT_WORDS.isdisjoint(words))


def _weight(text: str, linked: int, heading: bool, odds: float) -> float:
    """Log-odds that a block is content."""
    links = linked / len(text)
    prose = len(text) >= 80 or (len(text) >= 30 and text[-1] in ".!?…。")
    return odds + (1.6 if prose else 0.2 if heading else -0.8) - 4.0 * links


def blocks(html: str) -> list[tuple[str, float, int]]:
    """(text, weight, parent) of each block in page order."""
    found: list[tuple[str, float, int]] = []
    holders, held, at = [_Holder("", 0.0, 0)], [], 0
    link, linked, leaf, heading = False, 0, None, False

    def close() -> None:
        nonlocal linked, leaf, heading
        if held and (text := " ".join(unescape("".join(held)).split())):
            odds = holders[-1].odds if leaf is None else leaf
            found.append((text, _weight(text, min(linked, len(text)), heading, odds), holders[-1].number))
        held.clear()
        linked, leaf, heading = 0, None, False

    opened = 0
    while tag := _TAG.search(html, at):
        if tag.start() > at:
            held.append(html[at : tag.start()])
            linked += (tag.start() - at) * link
        at = tag.end()
        ending, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if name in _SKIPPED:
            if not ending and (end := _ENDS[name].search(html, at)):
                at = end.end()
            elif not ending and name in ("script", "style"):
                at = len(html)
        elif name in _HOLDERS:
            close()
            if not ending:
                opened += 1
                holders.append(_Holder(name, _odds(name, attributes, holders[-1].odds), opened))
            elif any(h.name == name for h in holders):
                while holders.pop().name != name:
                    pass
        elif name in _BLOCKS:
            close()
            if not ending:
                leaf = _odds(name, attributes, holders[-1].odds) if attributes else None
                heading = name[0] == "h" and name[1:].isdigit()
        elif name == "br":
            held.append(" ")
        elif name == "a":
            link = not ending
    held.append(html[at:] if "<" not in html[at:] else html[at : html.index("<", at)])
    close()
    return found


def cut(weights: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """True for each node on the content side of a minimum cut."""
    near: list[dict[int, float]] = [{} for _ in weights]
    for (a, b), cost in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + cost
    weights, label = list(weights), {}
    waiting = deque(range(len(weights)))
    while waiting:
        i = waiting.popleft()
        if i in label or abs(weights[i]) < sum(near[i].values()):
            continue
        label[i] = weights[i] > 0
        for j, cost in near[i].items():
            weights[j] += cost if label[i] else -cost
            del near[j][i]
            waiting.append(j)
        near[i] = {}
    left = [i for i in range(len(weights)) if i not in label]
    if left:
        label |= _max_flow(left, weights, near)
    return [label[i] for i in range(len(weights))]


def _max_flow(nodes: list[int], weights: list[float], near: list[dict[int, float]]) -> dict[int, bool]:
    """Shortest augmenting paths; -1 is the content terminal, -2 the other one."""
    room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in nodes} | {-1: {}, -2: {}}
    for i in nodes:
        a, b = (-1, i) if weights[i] > 0 else (i, -2)
        room[a][b], room[b][a] = abs(weights[i]), 0.0
    while True:
        came, waiting = {-1: -1}, deque([-1])
        while waiting and -2 not in came:
            a = waiting.popleft()
            for b, free in room[a].items():
                if free > 1e-9 and b not in came:
                    came[b] = a
                    waiting.append(b)
        if -2 not in came:
            return {i: i in came for i in nodes}
        path, b = [], -2
        while b != -1:
            path.append((came[b], b))
            b = came[b]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(html: str) -> str:
    """The content blocks of a page, one on each line."""
    found = blocks(html)
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, (_, _, parent) in enumerate(found):
        if i:
            edges[i - 1, i] = NEXT
        if parent in last:
            pair = last[parent], i
            edges[pair] = edges.get(pair, 0.0) + SIBLINGS
        last[parent] = i
    kept = cut([w for _, w, _ in found], edges)
    return "\n".join(text for (text, _, _), keep in zip(found, kept) if keep)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` and its length ``n_chars`` in the place of ``html``."""

    def start():
        def work(pages: list[str]):
            texts = [main_text(p) for p in pages]
            return texts, [len(t) for t in texts]

        return work

    return with_text_columns(pages, start, "text string, n_chars long", column="html", keep=False)
