"""The main text of web pages, found by scoring the page's tree.

Each paragraph earns points for its length and its commas and passes them to its
ancestors, in full to the parent and less to each one above. An element's points
are discounted by the share of its text that is link text. The best container is
the article; siblings that score nearly as well, and paragraphs beside it that
read like text, belong to it too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from mensura.llm.tables import column_types

# Elements whose content is never text of the page.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp", "noembed", "noframes"}
# Elements that hold menus, forms and the like.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "canvas", "object", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main",
    "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "aside",
}
# An opening tag ends these open elements, as far as the nearest of the second set.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
# Words in a class, id or role that mark a part as no text of the article.
UNWANTED = set("""ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner
sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead header cookie cookies consent notice notices
alert popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended
comment comments commentlist disqus respond reply replies widget pagination pager toolbar search complementary
contentinfo""".split())

# Words that also name parts of an article. Such a part inside an article is dropped only if links make up
# a good share of its text, or if it holds a form.
AMBIGUOUS = set("search related recommended header share sharing social respond response widget masthead".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Elements nested more deeply than this become siblings, as in browsers.
MOST_DEPTH = 512

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>")
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_RAW_END = {name: re.compile(f"</(?i:{name})", re.ASCII) for name in RAW}
_HIDDEN = re.compile(r"(?:^|\s)(?:hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|style\s*=\s*[\"'][^\"']*display\s*:\s*none)", re.I)


class Element:
    __slots__ = ("name", "parent", "depth", "skip", "inside", "link", "score", "size", "linked", "doubtful", "form")

    def __init__(self, name: str, parent: Element | None, skip: bool = False) -> None:
        if parent is not None and parent.depth >= MOST_DEPTH:
            parent = parent.parent
        self.name, self.parent, self.depth = name, parent, parent.depth + 1 if parent else 0
        self.skip = skip or (parent is not None and parent.skip)
        self.inside = name in ("article", "main") or (parent is not None and parent.inside)
        self.link = name == "a" or (parent is not None and parent.link)
        self.score, self.size, self.linked = 0.0, 0, 0  # points, and characters of text and of link text
        self.doubtful, self.form = False, False  # whether to judge it by its content, and whether it holds a form


def _marked(attributes: str) -> set[str]:
    """The words of an element's class, id and role that mark unwanted parts."""
    return UNWANTED.intersection(_WORD.findall(" ".join("".join(m) for m in _MARKS.findall(attributes)).lower()))


def _opened(name: str, attributes: str, parent: Element) -> Element:
    """The element of an opening tag, marked if it is no text of the article, or may be none."""
    if name in ASIDE or (name == "header" and not parent.inside):
        if name == "form":
            at = parent
            while at and not at.form:
                at.form, at = True, at.parent
        return Element(name, parent, True)
    if not attributes or name in ("html", "body", "article", "main"):
        return Element(name, parent)
    marks = set() if name in HEADINGS else _marked(attributes)
    may_be_text = marks <= AMBIGUOUS and (parent.inside or name == "section")
    element = Element(name, parent, bool(_HIDDEN.search(attributes)) or bool(marks) and not may_be_text)
    element.doubtful = bool(marks)
    return element


def _drop_doubtful(blocks: list[tuple[Element, str, int]], elements: list[Element]) -> None:
    """Mark the doubtful elements that consist of links or hold a form, and all within them."""
    sizes: dict[Element, list[int]] = {e: [0, 0] for e in elements if e.doubtful and not e.skip}
    if not sizes:
        return
    for holder, text, linked in blocks:
        at = holder
        while at:
            if at in sizes:
                sizes[at][0] += len(text)
                sizes[at][1] += linked
            at = at.parent
    for e in elements:  # parents come before their children
        size, linked = sizes.get(e, (0, 0))
        e.skip = e.skip or (e.parent is not None and e.parent.skip) or (e in sizes and (e.form or 3 * linked > size))


def _tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name or text, attributes); kind is text, open or close."""
    at = 0
    while True:
        tag = html.find("<", at)
        if tag < 0:
            yield "text", html[at:], ""
            return
        if tag > at:
            yield "text", html[at:tag], ""
        if html.startswith("<!--", tag):
            end = html.find("-->", tag + 2)
            at = len(html) if end < 0 else end + 3
        elif html.startswith(("<!", "<?"), tag):
            end = html.find(">", tag)
            at = len(html) if end < 0 else end + 1
        elif not (found := _TAG.match(html, tag) or _LOOSE_TAG.match(html, tag)):
            if re.match(r"</?[a-zA-Z]", html[tag : tag + 3]):  # a tag that the end of the page cuts off
                return
            yield "text", "<", ""
            at = tag + 1
        else:
            close, name, attributes = found[1], found[2].lower(), found[3]
            at = found.end()
            if name in RAW and not close:
                end = _RAW_END[name].search(html, at)
                at = html.find(">", end.end()) + 1 or len(html) if end else len(html)
            else:
                yield ("close" if close else "open"), name, attributes


def _tree(html: str) -> tuple[list[tuple[Element, str, int]], list[Element]]:
    """The blocks of text in page order (holder, text, link characters), and all elements in page order."""
    here = root = Element("html", None)
    elements, blocks, run, linked = [root], [], [], 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(run)).split()) if run else ""
        if text:
            holder = here
            while holder.parent and holder.name not in BLOCKS:
                holder = holder.parent
            blocks.append((holder, text, min(linked, len(text))))
        run.clear()
        linked = 0

    for kind, name, attributes in _tokens(html):
        if kind == "text":
            if not here.skip:
                run.append(name)
                linked += len(name.strip()) if here.link else 0
        elif name == "br":
            run.append(" ")
        elif name in VOID:
            if name == "hr":
                flush()
        elif kind == "open":
            if name in ("html", "body") and any(e.name == name for e in elements[1:2]):
                continue
            if name in BLOCKS or name in ASIDE:
                flush()
                ends, within = ENDS.get(name, ({"p"}, {"td", "th", "table", "button", "object"}))
                top = here
                while top.parent and top.name not in ends and top.name not in within:
                    # A paragraph ends at the next block; formatting left open in it ends with it.
                    if name not in ENDS and top.name in BLOCKS:
                        break
                    top = top.parent
                if top.name in ends and top.parent:
                    here = top.parent
            here = _opened(name, attributes, here)
            elements.append(here)
        else:
            top = here
            while top.parent and top.name != name:
                if name not in BLOCKS and name not in ASIDE and top.name in BLOCKS:
                    break  # the end of formatting does not end a block
                top = top.parent
            if top.name == name and top.parent:
                if name in BLOCKS or name in ASIDE:
                    flush()
                here = top.parent
    flush()
    return blocks, elements


def _score(blocks: list[tuple[Element, str, int]], elements: list[Element]) -> None:
    for holder, text, linked in blocks:
        points = 1 + text.count(",") + text.count("，") + text.count("、") + min(len(text) // 100, 3)
        if linked > len(text) / 2 or holder.name in HEADINGS:
            points = 0
        at, level = holder, 0
        while at:
            at.size += len(text)
            at.linked += linked
            if level or at.name not in ("p", "pre", "td", "blockquote"):
                at.score += points / max(1, level)
                level += 1
            else:
                level = 1
            at = at.parent
    for e in elements:
        e.score *= 1 - e.linked / max(1, e.size)
        if e.name in ("article", "main"):
            e.score = 1.5 * e.score + 5 * (e.size > 0)


def _within(e: Element | None, top: Element) -> bool:
    while e is not None and e is not top:
        e = e.parent
    return e is top


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by an empty line; empty if there is none."""
    blocks, elements = _tree(html)
    _drop_doubtful(blocks, elements)
    blocks = [b for b in blocks if not b[0].skip]
    if not blocks:
        return ""
    _score(blocks, elements)
    best = max(elements, key=lambda e: e.score)  # of equals, the first: the outermost
    if best.size == 0:
        return ""
    if best.name in ("p", "pre", "li", "td") and best.parent:
        best = best.parent
    chosen = [best]
    if best.name not in ("article", "main", "body", "html"):
        for e in elements:
            if e.parent is best.parent and e is not best and not e.skip and e.size:
                density = e.linked / e.size
                if e.score >= max(10, 0.2 * best.score) or (e.name == "p" and density < 0.25 and e.size > 80):
                    chosen.append(e)
                elif e.name in ("h1", "h2") and density < 0.25:
                    chosen.append(e)
    elif best.name == "article":
        chosen += [e for e in elements if e.name == "article" and e.parent is best.parent and e.score >= 0.2 * best.score]
    return "\n\n".join(text for holder, text, _ in blocks if any(_within(holder, top) for top in chosen))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of `pages`.

    The whole html is read. A null html, and a page without an article, has an
    empty text. Repeated rows stay repeated; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) if h.is_valid else "" for h in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    schema = column_types(pages, "page_id", "url") + ", text string, n_chars bigint"
    return pages.select("page_id", "url", "html").mapInArrow(run, schema)
