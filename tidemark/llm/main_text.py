"""The main text of web pages, by maximum-scoring subsequence.

A page is a sequence of words and tags. A word scores by the container it
stands in, positive in general; a tag scores negative. The weights come from
labelled pages: those that mark their main text with a single article element.
One linear scan finds the contiguous region with the highest sum. Parts inside
the region that are never main text (forms, scripts, adverts, ...) are left
out of the result.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import accumulate
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*+(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is text only for the parser.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
# Elements that never hold main text.
NEVER = RAW | {"nav", "aside", "footer", "form", "button", "select", "menu", "dialog", "head"}
CONTAINERS = NEVER | {"article", "main", "section", "div", "header", "body", "table", "td"}
# Containers nested deeper than this are taken as following each other, as browsers do.
DEEPEST = 512
# Words in class, id or role that say the same of any container.
NEVER_NAMED = re.compile(
    r"(?i)(?:^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|comments?|disqus|sidebar|menu|nav\w*|breadcrumbs?|"
    r"footer|masthead|newsletter|subscribe|share|social|related|popup|modal|search|complementary|contentinfo)(?:$|[\s_-])"
)
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4",
    "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "thead", "tr", "ul",
}
APART = {"br", "td", "th", "option", "img"}


@dataclass
class Piece:
    """A tag, or the text between two tags."""

    tag: str = ""
    text: str = ""
    where: tuple[str, ...] = ()
    never: bool = False


@dataclass
class Container:
    """A container element, and the pieces [first, last) between its tags."""

    name: str
    label: str
    named: bool
    first: int
    last: int
    where: tuple[str, ...]


def parse(page: str) -> list[Piece]:
    """Tags and texts in page order. ``where`` holds the different containers open
    at a text. A cell ends the cell before it, with or without an end tag."""
    out: list[Piece] = []
    containers: list[Container] = []
    open_: list[Container] = []
    at, end = 0, len(page)

    def text(a: int, b: int) -> None:
        if a < b:
            out.append(Piece(text=page[a:b], where=open_[-1].where if open_ else ()))

    def leave(i: int) -> None:
        """End all open containers from the i-th on, ahead of the latest tag."""
        for closed in open_[i:]:
            closed.last = len(out) - 1
        del open_[i:]

    while at < end:
        m = MARKUP.search(page, at)
        if not m:
            text(at, end)
            break
        text(at, m.start())
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        out.append(Piece(tag=name, never=name in RAW))
        if m[1]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i].name == name:
                    leave(i)
                    break
        elif name in RAW:
            close = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else end
        elif name in CONTAINERS and not m[3].endswith("/"):
            named = " ".join(a or b or c for a, b, c in NAMES.findall(m[3]))
            by_name = bool(named and name not in ("article", "body", "main") and NEVER_NAMED.search(named))
            if name == "td":
                inner = next((i for i in range(len(open_) - 1, -1, -1) if open_[i].name in ("td", "table")), None)
                if inner is not None and open_[inner].name == "td":
                    leave(inner)
            if len(open_) == DEEPEST:
                leave(DEEPEST - 1)
            label, where = f"{name} {named.lower()}".strip(), open_[-1].where if open_ else ()
            open_.append(Container(name, label, by_name, len(out), -1, where if label in where else (*where, label)))
            containers.append(open_[-1])
    for left_open in open_:
        left_open.last = len(out)
    _mark_never(out, containers)
    return out


def _mark_never(pieces: list[Piece], containers: list[Container]) -> None:
    """Mark what is never main text, tags included: elements of NEVER and
    containers named so. A name says nothing of a container that wraps the
    page's longest article or main element, as in "layout right-sidebar", or
    most of its words where no such element stands outside named containers."""
    by_element = _spans(c for c in containers if c.name in NEVER)
    named = [c for c in containers if c.named and c.name not in NEVER]
    if named:
        counts = [len(p.text.split()) for p in pieces]
        for first, last in by_element:
            counts[first:last] = [0] * (last - first)
        words = [0, *accumulate(counts)]
        size = lambda c: words[c.last] - words[c.first]
        inside = lambda c, spans: any(a <= c.first and c.last <= z for a, z in spans)
        main = [c for c in containers if c.name in ("article", "main") and size(c)]
        longest = [max(some, key=size) for name in ("article", "main") if (some := [c for c in main if c.name == name])]
        around = _spans(named)
        most = words[-1] / 2 if all(inside(c, around) for c in main) else words[-1]
        named = [c for c in named if size(c) <= most and not any(inside(x, [(c.first, c.last)]) for x in longest)]
    for first, last in _spans([*named, *(c for c in containers if c.name in NEVER)]):
        for piece in pieces[first - 1 : last + 1]:
            piece.never = True


def _spans(containers: Iterable[Container]) -> list[tuple[int, int]]:
    """The outermost of the containers, as [first, last) in page order."""
    out: list[tuple[int, int]] = []
    for c in sorted(containers, key=lambda c: (c.first, -c.last)):
        if not out or c.first >= out[-1][1]:
            out.append((c.first, c.last))
    return out


@dataclass
class Weights:
    """Scores of words by container and of tags by name."""

    containers: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)

    def of(self, piece: Piece) -> float:
        if piece.never:  # left out in any case, so it parts nothing
            return 0.0
        if piece.tag:
            return self.tags.get(piece.tag, -0.1)
        return len(piece.text.split()) * min((self.containers.get(c, 1.0) for c in piece.where), default=1.0)


def learn_weights(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", labelled_pages: int = 500) -> Weights:
    """Count words by container and tags by name, inside and outside the
    marked main text, over at most ``labelled_pages`` pages taken by a hash of
    their id. A word's weight is the logarithm of the ratio, from -3 to 1; a
    tag's is from -0.1 (inside only) to -0.2 (outside only), so that
    a word outweighs the tags around it."""

    def count(batches):
        seen: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for page in batch.column(0).to_pylist():
                inside = 0
                for piece in parse(page):
                    if piece.tag:
                        inside = int(inside == 0) if piece.tag == "article" else inside
                        seen["tag", piece.tag][inside] += 1
                    else:
                        main = any(c.split(" ")[0] == "article" for c in piece.where) and not piece.never
                        for c in set(piece.where):
                            seen["container", c][main] += len(piece.text.split())
        rows = [{"kind": k, "name": n, "outside": v[0], "inside": v[1]} for (k, n), v in seen.items()]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    once = F.size(F.split(F.lower(html_col), "<article[ >]")) == 2
    labelled = pages.where(once).orderBy(F.xxhash64(id_col), html_col).limit(labelled_pages).select(html_col)
    counts = labelled.mapInArrow(count, "kind string, name string, outside long, inside long").groupBy("kind", "name").agg(F.sum("outside").alias("o"), F.sum("inside").alias("i"))
    weights = Weights()
    for kind, name, outside, inside in counts.collect():
        if kind == "tag":
            weights.tags[name] = -0.1 - 0.1 * outside / (outside + inside)
        elif name not in ("body", "article"):
            weights.containers[name] = max(-3.0, min(1.0, log((inside + 1) / (outside + 1)) + 1))
    return weights


def best_region(scores: list[float]) -> tuple[int, int]:
    """[first, last) of the contiguous run with the highest positive sum; the first and longest of equal ones."""
    best, region, total, first = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, first = 0.0, i
        total += score
        if total > best:
            best, region = total, (first, i + 1)
    return region


def main_text(page: str, weights: Weights) -> str:
    """The main text of one page: blocks joined by line breaks."""
    pieces = parse(page)
    a, z = best_region([weights.of(p) for p in pieces])
    blocks, now = [], []
    for piece in pieces[a:z]:
        if piece.tag in BLOCKS:
            blocks.append("".join(now))
            now = []
        elif piece.tag in APART:
            now.append(" ")
        elif not piece.tag and not piece.never:
            now.append(html.unescape(piece.text))
    blocks.append("".join(now))
    return "\n".join(b for b in (" ".join(x.split()) for x in blocks) if b)


def extract_main_text(pages: DataFrame, html_col: str = "html", weights: Weights | None = None, id_col: str = "page_id") -> DataFrame:
    """``pages`` with ``text`` in place of the html: the whole main text, empty
    where there is none (null and empty pages too). A column ``text`` of the
    input is replaced. Without ``weights`` they are learned from ``pages``."""
    weights = weights or learn_weights(pages, id_col, html_col)
    rest = [c for c in pages.columns if c not in (html_col, "text")]

    def extract(batches):
        for batch in batches:
            texts = pa.array([main_text(p or "", weights) for p in batch.column(len(rest)).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(rest)], texts], [*rest, "text"])

    schema = pages.select(*rest, F.lit("").alias("text")).schema
    return pages.select(*rest, html_col).mapInArrow(extract, schema)
