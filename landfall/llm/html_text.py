"""The main text of web pages.

Pages of one host share a layout. So each page's containers are scored by the
running text they hold, the best one votes with its generalised path of tags
and classes, and the votes are counted per host. Each page is then read again
with the path that won on its host; a page without that container uses its own
best one. Where the article goes on around a container, the one further out is
taken, so headings, leads and closing paragraphs stay with their article.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import stage

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>|([^<]+|<)", re.DOTALL
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_RAW = frozenset("script style noscript template textarea title svg math iframe object select button".split())
_CONTAINERS = frozenset(
    "html head body main article section div nav aside header footer form table tbody td ul ol dl figure fieldset dialog".split()
)
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr th thead tfoot pre blockquote hr figcaption address caption center".split())
_SKIPPED_TAGS = frozenset("head nav aside header footer dialog".split())
#: Containers that hold whole pages or articles. Their names tell what else is
#: on the page, not what they are.
_NEVER_SKIPPED = frozenset("html body main article".split())
#: Containers that are parts of the text around them.
_PARTS = frozenset("section table tbody td ul ol dl figure".split())
#: Characters without links from which a text counts as a paragraph of an article
#: wherever it stands.
PARAGRAPH = 80
#: Words in classes and ids of parts that aren't the article.
_SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|replies|"
    r"respond|sidebar|signup|sponsor|sponsored|subscribe|toolbar)(?:$|[\s_\d-])",
    re.IGNORECASE,
)

#: Words that name such parts, but sections of articles too; the part's text decides.
_DOUBTFUL_NAMES = re.compile(r"(?:^|[\s_-])(?:related|share|sharing|social|widget)(?:$|[\s_\d-])", re.IGNORECASE)


class Block(NamedTuple):
    """A run of text between block tags, and the containers that hold it."""

    path: tuple[str, ...]
    text: str
    linked: int  # characters in links
    doubtful: tuple[int, ...]  # forms and doubtful parts that hold it


def _is_paragraph(block: Block) -> bool:
    return len(block.text) - 2 * block.linked >= PARAGRAPH


def _without_doubtful(found: list[Block], forms: set[int]) -> list[Block]:
    """Leave out forms, unless they hold more of the page's paragraphs than there are
    outside, and doubtful parts with more other text than paragraphs."""
    inside: dict[int, int] = defaultdict(int)
    free = 0
    for block in found:
        size = len(block.text)
        paragraph = _is_paragraph(block)
        free += size * (paragraph and not forms.intersection(block.doubtful))
        for part in block.doubtful:
            inside[part] += size * paragraph if part in forms else size if paragraph else -size
    out = {part for part, size in inside.items() if size <= (free if part in forms else 0)}
    return [block for block in found if not out.intersection(block.doubtful)]


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without those in menus, forms and the like.
    If the names of its parts leave nothing, they are not looked at."""
    return _blocks(page, True) or _blocks(page, False)


def _blocks(page: str, by_name: bool) -> list[Block]:
    found: list[Block] = []
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = []  # tag, generalised name, whether it is skipped, doubtful parts
    forms: set[int] = set()
    n_doubtful = 0
    parts: list[str] = []
    linked = link = 0
    position = 0
    while match := _TOKEN.match(page, position):
        position = match.end()
        closing, tag, attributes, text = match.groups()
        if text:
            if not (stack and stack[-1][2]):
                parts.append(text)
                linked += len(text) * (link > 0)
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in _RAW and not closing:
            if not attributes.endswith("/"):
                end = re.compile(f"</{tag}\\b[^>]*>", re.IGNORECASE).search(page, position)
                position = end.end() if end else len(page)
            continue
        if tag == "a":
            link = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        if tag not in _BLOCKS:
            continue
        if parts:
            clean = " ".join(html.unescape("".join(parts)).split())
            if clean:
                found.append(Block(tuple(s[1] for s in stack), clean, linked, stack[-1][3] if stack else ()))
        parts, linked = [], 0
        if stack and stack[-1][0] == "head":  # its end can be left out
            stack.pop()
            if tag == "head":
                continue
        if tag in _CONTAINERS:
            if closing:
                if any(s[0] == tag for s in stack):
                    while stack.pop()[0] != tag:
                        pass
            elif not attributes.endswith("/"):
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
                named = by_name and tag not in _NEVER_SKIPPED and bool(_SKIPPED_NAMES.search(names))
                skipped = bool(stack and stack[-1][2]) or tag in _SKIPPED_TAGS or named
                general = ".".join([tag, *sorted(set(re.sub(r"\d+", "0", names).lower().split()))])
                doubtful = stack[-1][3] if stack else ()
                if tag in ("form", "fieldset") or by_name and tag not in _NEVER_SKIPPED and _DOUBTFUL_NAMES.search(names):
                    n_doubtful += 1
                    doubtful += (n_doubtful,)
                    if tag == "form":
                        forms.add(n_doubtful)
                stack.append((tag, general, skipped, doubtful))
    if parts and (clean := " ".join(html.unescape("".join(parts)).split())):
        found.append(Block(tuple(s[1] for s in stack), clean, linked, stack[-1][3] if stack else ()))
    return _without_doubtful(found, forms)


def _whole(path: tuple[str, ...]) -> tuple[str, ...]:
    """The innermost container on a path that isn't just a part of another."""
    while path and path[-1].split(".")[0] in _PARTS:
        path = path[:-1]
    return path


def _widened(found: list[Block], path: tuple[str, ...]) -> tuple[str, ...]:
    """The outermost container around ``path`` that adds more article text than
    other text. Text that stands in it directly belongs to the article, and so do
    paragraphs in other containers."""
    for depth in range(len(path) - 1, 0, -1):
        outer = path[:depth]
        if _whole(outer) != outer:
            continue
        article = other = 0
        for block in found:
            if block.path[:depth] == outer and block.path[: len(path)] != path:
                plain = len(block.text) - 2 * block.linked
                if plain >= PARAGRAPH or plain > 0 and _whole(block.path) == outer:
                    article += plain
                else:
                    other += len(block.text)
        if article > other:
            path = outer
    return path


def best_path(found: list[Block]) -> tuple[str, float]:
    """The container of the article, and its score; an empty path is the whole page.

    A block counts in full for its own container and a fifth less for each one
    further out, so the innermost container that holds nearly all text wins. From
    there it is widened to the outermost one that adds article text.
    """
    scores: dict[tuple[str, ...], float] = defaultdict(float)
    for block in found:
        worth = float(max(0, len(block.text) - 2 * block.linked))
        path = _whole(block.path)
        while True:
            scores[path] += worth
            worth *= 0.8
            if not path:
                break
            path = _whole(path[:-1])
    if not scores:
        return "", 0.0
    path = max(scores, key=lambda p: (scores[p], p))
    return " ".join(_widened(found, path)), scores[path]


def text_in(found: list[Block], path: str) -> str:
    """The text of the containers at ``path``, and of what the article adds around
    them; of the page's best one if it has none."""
    wanted = tuple(path.split(" ")) if path else ()
    if wanted and any(b.path[: len(wanted)] == wanted for b in found):
        wanted = _widened(found, wanted)
    else:
        wanted = tuple(best_path(found)[0].split())
    return "\n\n".join(b.text for b in found if b.path[: len(wanted)] == wanted)


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    Missing or empty pages give an empty text. Pages without a host vote among
    themselves. Repeated rows are extracted alike. Other columns are ignored.
    """
    page = pages.select(
        "page_id",
        "url",
        F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1)), F.lit("")).alias("host"),
        F.coalesce("html", F.lit("")).alias("html"),
    )

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [best_path(blocks(value.as_py())) for value in batch["html"]]
            paths, scores = pa.array([b[0] for b in best], pa.string()), pa.array([b[1] for b in best], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["host"], paths, scores], ["host", "path", "score"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_in(blocks(h.as_py()), p.as_py() or "") for h, p in zip(batch["html"], batch["path"])]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    votes = (
        page.select("host", "html")
        .mapInArrow(vote, "host string, path string, score double")
        .where(F.col("score") > 0)
        .groupBy("host", "path")
        .agg(F.count("*").alias("pages"), F.sum("score").alias("score"))
    )
    winners = stage(
        votes.groupBy("host").agg(F.max_by("path", F.struct("pages", "score", "path")).alias("path")), "host-paths"
    )
    return (
        page.join(winners, "host", "left")
        .select("page_id", "url", "html", "path")
        .mapInArrow(read, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
    )
