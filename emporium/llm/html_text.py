"""Main text of web pages by a recurrent block labeller.

A page is cut into leaf blocks: stretches of text between block-level tags.
Each block is described by the tags, classes and ids on its path and by its
words, both hashed into vectors. A bidirectional LSTM reads a page's blocks in
order and labels each as article text or not, so that a block is judged in the
light of the whole page.

The labeller is trained on made-up layouts: the regions that pages are built
from, in many orders and under many names, filled with texts of a bounded
sample of the given pages.
"""

from __future__ import annotations

import html as markup
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.arrow import texts
from emporium.llm.block_labeller import BlockLabeller
from emporium.llm.sampling import hashed_sample

#: Pages whose texts fill the layouts, and layouts to train on.
SAMPLE_PAGES, LAYOUTS = 300, 1500
PATH_SLOTS, WORD_SLOTS = 192, 32
#: Pages labelled together.
TOGETHER = 256

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()) | frozenset(
    "math menclose merror mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose whole contents are no text of the page, and what ends them.
UNREAD = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "template", "select", "textarea", "title")}
#: Open tags that a new one ends, unless one of the others stands between them.
ENDS = {
    "p": ("p", "div table td th li dd section article aside blockquote"),
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "option": ("option", "select datalist"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "tr": ("tr", "table"),
    "tbody": ("thead tbody tfoot", "table"),
    "tfoot": ("thead tbody tfoot", "table"),
}
ENDS = {tag: (frozenset(ended.split()), frozenset(within.split())) for tag, (ended, within) in ENDS.items()}
#: Tags deeper than this lie side by side, so that unclosed ones cost no more than others.
DEEPEST = 100

#: A quoted value that is never closed ends with the page. Nothing here is read twice.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^'\">]++)*+)(?:>|\Z)", re.S
)
#: The end of a self-closed tag; a slash right after an unquoted value belongs to the value.
_CLOSED = re.compile(r"(?:\A|[\s\"'])/\Z")
_NAMES = re.compile(r"\b(?:class|id|role)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_PART = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")

#: Regions of a page as (tags, names); names are parts of classes and ids.
ARTICLE = [("article", ""), ("main", ""), ("div", "content"), ("div", "article body"), ("div", "post"), ("div", "entry content"), ("section", "story"), ("div", "main"), ("div", "text")]
OTHERS = [
    ("nav", ""), ("div", "menu"), ("ul", "nav"), ("div", "navbar"), ("div", "breadcrumb"), ("header", ""), ("div", "header"), ("div", "masthead"),
    ("footer", ""), ("div", "footer"), ("div", "copyright"), ("aside", ""), ("div", "sidebar"), ("div", "related"), ("div", "widget"),
    ("div", "cookie notice"), ("div", "banner"), ("div", "notice"), ("div", "alert"), ("div", "ad"), ("div", "ads"), ("div", "advert"),
    ("div", "sponsored"), ("div", "promo"), ("form", ""), ("form", "search"), ("div", "newsletter"), ("div", "share social"),
    ("section", "comments"), ("div", "comment"), ("ol", "comments list"), ("div", "reply"), ("div", "popup modal"),
]
#: Regions that also stand inside an article without being part of it.
WITHIN = [r for r in OTHERS if r[0] not in ("nav", "header", "footer")] + [("footer", ""), ("nav", "")]


def _slot(word: str, slots: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % slots


def _tokens(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Begin, end, name, whether it ends one, and attributes of each tag; comments have no name."""
    at = 0
    while m := _TOKEN.search(page, at):
        name, at = (m[2] or "").lower(), m.end()
        if name in UNREAD and not m[1]:
            if not _CLOSED.search(m[3]):
                end = UNREAD[name].search(page, at)
                at = end.end() if end else len(page)
            name = ""
        yield m.start(), at, name, bool(m[1]), m[3] or ""


def _open(path: list[tuple[str, ...]], tag: str, names: str) -> None:
    """Put a tag on the path, after ending those that it ends."""
    ended, within = ENDS.get(tag, ((), ()))
    for k in range(len(path) - 1, 0, -1) if ended else ():
        if path[k][0] in within:
            break
        if path[k][0] in ended:
            del path[k:]
            break
    del path[DEEPEST:]
    path.append((tag, *("." + x for x in _PART.findall(names))))


def blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """Each leaf block's path of tags and names, its text, and the share of it in links."""
    found, path, parts, linked, at = [], [("html",)], [], 0, 0

    def close() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", markup.unescape("".join(parts))).strip()
        if text:
            found.append((tuple(x for names in path for x in names), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    in_link = False
    for begin, end, tag, ends, attributes in _tokens(page):
        parts.append(page[at:begin])
        linked += (begin - at) * in_link
        at = end
        if tag in INLINE:
            in_link = not (ends or _CLOSED.search(attributes)) if tag == "a" else in_link
            parts.append(" " if tag == "br" else "")
            continue
        if not tag:
            continue
        close()
        if ends:
            deep = next((k for k in range(len(path) - 1, 0, -1) if path[k][0] == tag), 0)
            if deep:
                del path[deep:]
        elif tag not in VOID and not _CLOSED.search(attributes):
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if attributes else ""
            _open(path, tag, names)
    parts.append(page[at:])
    close()
    return found


def features(page: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row per block: hashed path, hashed words, length and share of links."""
    x = np.zeros((len(page), PATH_SLOTS + WORD_SLOTS + 2), np.float32)
    known: dict[tuple[str, ...], list[int]] = {}
    for row, (path, text, links) in zip(x, page):
        if path not in known:
            known[path] = [_slot(p, PATH_SLOTS) for p in path]
        row[known[path]] = 1
        words = text.lower().split()
        slots = [_slot(word, WORD_SLOTS) for word in words]
        row[PATH_SLOTS:-2] = np.bincount(slots, minlength=WORD_SLOTS) / max(1, len(words))
        row[-2:] = np.log1p(len(text)) / 8, links
    return x


def _layout(rng: random.Random, long_texts: list[str], short_texts: list[str]) -> tuple[list, list[int]]:
    """A made-up page as blocks with labels."""
    page, labels = [], []

    def region(kind: tuple[str, str], outer: tuple[str, ...], label: int, n: int) -> None:
        tag, names = kind
        inner = (*outer, tag, *("." + x for x in names.split()))
        for _ in range(n):
            leaf = rng.choice([("p",), ("p",), ("div",), ("ul", "li"), ("h2",), ()] if label else [("ul", "li"), ("p",), ("div",), ("h3",), ()])
            long = rng.random() < (0.8 if label else 0.3)
            page.append(((*inner, *leaf), rng.choice(long_texts if long else short_texts), 0.0 if label or rng.random() < 0.5 else 1.0))
            labels.append(label)

    body = ("html", "body", *rng.choice([(), (), ("div",), ("div", ".wrapper"), ("div", ".page")]))
    for kind in rng.sample(OTHERS, rng.randint(0, 4)):
        region(kind, body, 0, rng.randint(1, 6))
    main = rng.choice(ARTICLE[:2]) if rng.random() < 0.5 else rng.choice(ARTICLE)
    inside = (*body, main[0], *("." + x for x in main[1].split()))
    page.append(((*inside, *rng.choice([(), ("header",)]), "h1"), rng.choice(short_texts), 0.0))
    labels.append(1)
    for _ in range(rng.randint(1, 3)):
        region(main, body, 1, rng.randint(1, 5))
        if rng.random() < 0.3:
            region(rng.choice(WITHIN), inside, 0, rng.randint(1, 3))
    for kind in rng.sample(OTHERS, rng.randint(0, 4)):
        region(kind, body, 0, rng.randint(1, 6))
    return page, labels


def train(pages: DataFrame, html_col: str = "html", seed: int = 0) -> BlockLabeller:
    """Fit the labeller on layouts filled with texts of about ``SAMPLE_PAGES`` different pages, chosen by hash."""
    rows = pages.select(F.col(html_col).alias("html")).where("html <> ''")
    sample = hashed_sample(rows, SAMPLE_PAGES, "html").collect()
    given = sorted({text for r in sample for _, text, _ in blocks(r[0])}, key=lambda t: (len(t), t)) or ["text"]
    rng = random.Random(seed)
    middle = len(given) // 2
    made = [_layout(rng, given[middle:], given[: middle + 1]) for _ in range(LAYOUTS)]
    labeller = BlockLabeller(PATH_SLOTS + WORD_SLOTS + 2, seed=seed)
    labeller.fit([features(page) for page, _ in made], [np.array(y, np.float32) for _, y in made])
    return labeller


def extract_text(pages: DataFrame, labeller: BlockLabeller, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per page: ``page_id``, the columns ``keep``, and ``text``, the article's blocks in page order, one per line.

    Character references are decoded and white space inside a block becomes one
    space. Null and empty pages and pages without an article have an empty
    text. Repeated rows each get a row; extra columns are ignored."""
    weights, hidden = labeller.weights, labeller.hidden

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = BlockLabeller(0, hidden, weights=weights)
        for whole in batches:
            for at in range(0, len(whole), TOGETHER):
                batch = whole.slice(at, TOGETHER)
                cut = [blocks((page or b"").decode("utf-8", "replace")) for page in texts(batch.column(1))]
                chosen = model.predict([features(page) for page in cut])
                found = ["\n".join(b[1] for b, p in zip(page, ps) if p >= 0.5) for page, ps in zip(cut, chosen)]
                yield pa.record_batch([batch.column(0), *batch.columns[2:], pa.array(found, pa.string())], names=names)

    narrow = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(html_col).alias("html"), *keep)
    kept = [f for f in narrow.schema.fields if f.name in keep]
    names = ["page_id", *(f.name for f in kept), "text"]
    return narrow.mapInArrow(run, T.StructType([narrow.schema["page_id"], *kept, T.StructField("text", T.StringType())]))
