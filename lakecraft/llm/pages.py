"""The main text of web pages, found by the density of text in the tree of their elements."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame

from lakecraft.llm.texts import map_texts


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


_VOID = _names("area base br col embed hr img input link meta param source track wbr")
_BLOCKS = _names(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main menu nav ol optgroup option p pre section summary table tbody tfoot thead tr ul"
)
#: Elements whose content is no markup, and never text of the page.
_RAW = _names("iframe noembed noframes noscript script style textarea title xmp")
_DROPPED = _RAW | _names("aside audio button canvas datalist dialog footer form head header input label menu nav object select svg template video")
_ROLES = _names("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar")

#: Elements that can hold a whole article, unlike a paragraph or a heading.
_HOLDERS = _names("body center dd details div fieldset form li main section table tbody td tr")

# An element that begins closes these open ones, unless one of the others was opened since.
_CELLS = _names("table td th caption")
_ENDS = {
    "li": (_names("li"), _names("ul ol menu")), "dt": (_names("dt dd"), _names("dl")), "dd": (_names("dt dd"), _names("dl")),
    "td": (_names("td th"), _names("table")), "th": (_names("td th"), _names("table")), "tr": (_names("tr"), _names("table")),
    "tbody": (_names("thead tbody tfoot"), _names("table")), "tfoot": (_names("thead tbody tfoot"), _names("table")),
    "option": (_names("option"), _names("select")), "a": (_names("a"), _CELLS | _BLOCKS),
}

_TAG = re.compile(r"""<(?:!--|(/?)([A-Za-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|[!?/][^>]*>)""")
_COMMENT_END = re.compile("--!?>")
_RAW_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in _RAW}
_UNFINISHED = re.compile("<[A-Za-z/!?]")
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_HIDDEN = re.compile(r"display\s*:\s*none", re.I)
_MAIN = re.compile(r"""role\s*=\s*["']?main\b""", re.I)
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
#: Words in classes and ids of what surrounds an article; a word before them may say that there is none of it.
_AROUND = re.compile(
    r"(?<![a-z])(?<!no[-_ ])(?<!has[-_ ])(?<!with[-_ ])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav|navbar|navigation|breadcrumbs?|sidebar|masthead|"
    r"footer|header|cookies?|consent|gdpr|notices?|popup|modal|newsletter|subscri\w*|signup|login|shar(?:e|ing)|social|comment\w*|disqus|repl(?:y|ies)|"
    r"respond|related|recommend\w*|widgets?|toolbar|pagination|pager|copyright|disclaimer)(?![a-z])"
)
_COMMENTS = re.compile(r"(?<![a-z])(?:comment|repl(?:y|ies)(?![a-z]))")


@dataclass(slots=True)
class Element:
    """An element and, once measured, what its subtree holds: characters, those in links, elements and links."""

    name: str
    parent: int
    landmark: str = ""
    around: bool = False
    holds_article: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 1
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0


@dataclass(slots=True)
class Run:
    """Text without markup inside; runs with the same ``block`` stand in one block."""

    element: int
    block: int
    text: str
    linked: bool


def _landmark(name: str, attributes: str) -> str:
    if name == "article" or "articlebody" in attributes.lower():
        return "article"
    return "main" if name == "main" or _MAIN.search(attributes) else ""


def _is_around(name: str, attributes: str, inside: bool) -> bool:
    """Whether an element by its name, role, class or id is something beside the article; ``inside`` one, a header is its title."""
    if name in _DROPPED and not (inside and name == "header"):
        return True
    if "=" not in attributes and "hidden" not in attributes:
        return False
    values = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)}
    if re.search(r"(?<![\w-])hidden(?![\w-])", _ATTRIBUTE.sub("", attributes)) or _HIDDEN.search(values.get("style", "")):
        return True
    marks = _HUMP.sub("-", f"{values.get('class', '')} {values.get('id', '')}").lower()
    if inside:
        marks = marks.replace("header", "")
    if name in ("article", "main", "body", "html"):
        return bool(name == "article" and _COMMENTS.search(marks))
    return values.get("role", "").lower() in _ROLES or bool(_AROUND.search(marks))


def read_tree(html: str) -> tuple[list[Element], list[Run]]:
    """The elements of a page, parents first, and its text; takes time in proportion to the page, however broken it is."""
    elements, runs, stack = [Element("html", -1, "html")], [], [0]
    at: defaultdict[str, list[int]] = defaultdict(list)  # where on the stack each name stands
    blocks, links, block, pos = [0], 0, 0, 0

    def last(names) -> int:
        return max((at[n][-1] for n in names if at[n]), default=0)

    def cut(depth: int) -> None:
        nonlocal links
        while len(stack) > depth:
            gone = elements[stack.pop()]
            at[gone.name].pop()
            links -= gone.links
            if blocks[-1] == len(stack):
                blocks.pop()

    def add(text: str) -> None:
        if text:
            runs.append(Run(stack[-1], block, unescape(text), links > 0))

    end = html.rfind(">") + 1
    while pos < end and (tag := _TAG.search(html, pos, end)):
        add(html[pos : tag.start()])
        pos = tag.end()
        if tag[0] == "<!--":
            closed = _COMMENT_END.search(html, tag.start() + 2)
            pos = closed.end() if closed else len(html)
            continue
        if not tag[2]:
            continue
        name = tag[2].lower()
        is_block = name in _BLOCKS
        block += is_block
        if name in ("br", "td", "th"):
            add(" ")
        if tag[1]:
            depth = at[name][-1] if at[name] else 0
            # What was opened outside a cell, or inline outside a block, stays open until that ends.
            if depth and depth >= (last(_CELLS) if is_block else blocks[-1] if name not in _CELLS else 0):
                cut(depth)
            continue
        if is_block and at["head"]:
            cut(at["head"][-1])
        if is_block and at["p"] and at["p"][-1] > last(_CELLS):
            cut(at["p"][-1])
        if name in _ENDS and (depth := last(_ENDS[name][0])) > last(_ENDS[name][1] - _ENDS[name][0]):
            cut(depth)
        if name in ("html", "body") and (name == "html" or at["body"]) or name in _VOID:
            continue
        if name in _RAW:
            closed = _RAW_ENDS[name].search(html, pos)
            pos = closed.start() if closed else len(html)
            continue
        element = Element(name, stack[-1], _landmark(name, tag[3]), _is_around(name, tag[3], bool(at["article"] or at["main"])), links=int(name == "a" and "href" in tag[3].lower()))
        if name == "h1" and at["form"]:
            elements[stack[at["form"][-1]]].holds_article = True  # some pages are one form
        if element.landmark and not element.around:
            up = stack[-1]
            while up >= 0 and not elements[up].holds_article:
                elements[up].holds_article = True
                up = elements[up].parent
        at[name].append(len(stack))
        if is_block:
            blocks.append(len(stack))
        links += element.links
        stack.append(len(elements))
        elements.append(element)
    if pos < len(html):
        rest = _UNFINISHED.search(html, pos)
        add(html[pos : rest.start() if rest else len(html)])
    return elements, runs


def _density(chars: int, link_chars: int, tags: int, links: int, share: float) -> float:
    """Characters for each element, more where few of them are links; ``share`` is that of links in the page's text."""
    if not chars:
        return 0.0
    base = math.log(chars / max(chars - link_chars, 1) * link_chars + share * chars + math.e)
    return chars / tags * math.log(chars / max(link_chars, 1) * tags / max(links, 1) + 1) / math.log(base + 1)


def _measure(elements: list[Element], runs: list[Run]) -> None:
    """Fill in what each subtree holds, its composite density, and the sum of the densities of its children and own text."""
    sizes = [len(" ".join(run.text.split())) for run in runs]
    for run, size in zip(runs, sizes):
        elements[run.element].chars += size
        elements[run.element].link_chars += size * run.linked
    for element in reversed(elements[1:]):
        up = elements[element.parent]
        up.chars += element.chars
        up.link_chars += element.link_chars
        up.tags += element.tags
        up.links += element.links
    share = (elements[0].link_chars + 1) / (elements[0].chars + 1)
    for run, size in zip(runs, sizes):
        elements[run.element].density_sum += _density(size, size * run.linked, 1, int(run.linked), share)
    for element in elements[1:]:
        element.density = _density(element.chars, element.link_chars, element.tags, element.links, share)
        elements[element.parent].density_sum += element.density
    elements[0].density = _density(elements[0].chars, elements[0].link_chars, elements[0].tags, elements[0].links, share)


def _dense(elements: list[Element], root: int) -> set[int]:
    """The subtree below ``root`` with the largest sum of densities, and what else is as dense as the way to it.

    Where one part of that subtree outweighs all others together, these are the page around the text. The last
    heading before the text belongs to it wherever it stands.
    """
    inside = [i == root for i in range(len(elements))]
    for i in range(root + 1, len(elements)):
        inside[i] = inside[elements[i].parent]
    holders = [i for i, e in enumerate(elements) if inside[i] and (e.name in _HOLDERS or i == root)]
    best = max(holders, key=lambda i: elements[i].density_sum)
    for i in holders:
        if elements[i].parent == best and 2 * elements[i].density > elements[best].density_sum:
            best = i
    path, up = {best}, best
    while up != root:
        up = elements[up].parent
        path.add(up)
    threshold = max(min(elements[i].density for i in path), elements[best].density / 2)
    others = {
        i for i, e in enumerate(elements) if inside[i] and i not in path and e.density >= threshold and 2 * e.link_chars < e.chars
    }
    titles = [i for i, e in enumerate(elements[:best]) if inside[i] and e.name == "h1" and e.chars]
    return {best, *others, *titles[-1:]}


def main_text(html: str) -> str:
    """The text of a page's article, a line for each block; empty if the page has none.

    What names, roles, classes and ids mark as something else is left out first, unless an article lies in it. Of
    several articles the one with the largest sum of densities counts. In a page without one, density alone decides.
    """
    elements, runs = read_tree(html)
    for element in elements[1:]:
        element.around = elements[element.parent].around or element.around and not element.holds_article
    runs = [run for run in runs if not elements[run.element].around]
    _measure(elements, runs)
    for landmark in ("article", "main", "html"):
        found = [i for i, e in enumerate(elements) if e.landmark == landmark and e.chars]
        if found:
            root = max(found, key=lambda i: (elements[i].density_sum, -i))
            break
    else:
        return ""
    # An article inside another is part of it.
    up = root
    while landmark == "article" and up >= 0:
        root, up = up if elements[up].landmark == "article" else root, elements[up].parent
    chosen = {root} if landmark == "article" else _dense(elements, root)
    kept = [False] * len(elements)
    for i, element in enumerate(elements):
        kept[i] = i in chosen or element.parent >= 0 and kept[element.parent]
    lines: dict[int, list[str]] = {}
    for run in runs:
        if kept[run.element]:
            lines.setdefault(run.block, []).append(run.text)
    return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in lines.values())))


def extract_pages(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """Per row: key and text, the ``main_text`` of the whole page; a null page counts as empty. Repeated rows and null keys stay."""
    return map_texts(pages, lambda: lambda texts: [list(map(main_text, texts))], "text string", key, html)
