"""The main text of web pages, found by deducing each site's template.

Pages of one host are made from one template: sections nested in each other, with
fixed texts and with slots that every page fills anew. Tags in their place (their
path of sections) and blocks of text are tokens. Tokens that occur on exactly the
same pages form an equivalence class; a text in one class with the tag around it
comes with that tag, so it is part of the template. What remains of each page,
whichever slots it lies in, is its own text.

Parts whose tag or name says that they are menus, notices and the like are left
out first, also on hosts with too few pages to deduce a template.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.url_rules import host
from tidemark.session import stage

#: Up to this many hosts have their fixed texts broadcast; more are joined by a shuffle.
BROADCAST_HOSTS = 100_000

# Elements that never hold main text.
_ASIDE = set("head title nav header footer aside form script style noscript template iframe button select option textarea "
             "svg math object canvas dialog menu".split())
# Words in a class, id or role that mark such parts.
_ASIDE_NAMES = re.compile(r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|menu|nav\w*|breadcrumbs?|comments?|replies|"
                          r"cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|footer|header|copyright)(?:$|[\s_-])")
_RAW = set("script style noscript textarea title template iframe".split())
_SECTIONS = set("html body article main section div nav header footer aside form ul ol table td".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
              "time tt u var wbr br img".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMES = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)")
_SPACE = re.compile(r"\s+")


def read_blocks(page: str) -> Iterator[tuple[str, bool, str]]:
    """``(section path, aside, text)`` of every block of text, in page order.

    Blocks end at tags that are not inline; white space inside one becomes a
    space. Tags left open end with what encloses them.
    """
    stack: list[tuple[str, bool, str]] = []
    pieces: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, bool, str]]:
        text = _SPACE.sub(" ", html.unescape("".join(pieces))).strip()
        pieces.clear()
        if text:
            yield (stack[-1][2] if stack else ""), any(s[1] for s in stack), text

    while at < len(page):
        found = _TOKEN.search(page, at)
        pieces.append(page[at:found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if name in _INLINE:
            if name in ("br", "img"):
                pieces.append(" ")
            continue
        yield from block()
        if found[1]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
        elif name in _RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in _VOID and not found[3].endswith("/") and (name in _SECTIONS or name in _ASIDE):
            marks = " ".join(m.strip("\"'") for m in _NAMES.findall(found[3]))
            label = re.sub(r"\d+", "", f"{name}.{marks}" if marks else name)
            path = f"{stack[-1][2]}/{label}" if stack else label
            stack.append((name, name in _ASIDE or bool(_ASIDE_NAMES.search(marks)), path))
    yield from block()


def _name(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _text_name(path: str, text: str) -> int:
    return _name(f"{path}\n{text}")


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of each page, once: ``host, page, section, text``; a tag by itself has no ``text``."""
    for batch in batches:
        rows = set()
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            if page:
                own = _name(page)
                for path, aside, text in read_blocks(page):
                    if not aside:
                        section = _name(path)
                        rows.add((host, own, section, None))
                        rows.add((host, own, section, _text_name(path, text)))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if i else pa.string()) for i, c in enumerate(zip(*rows))], ["host", "page", "section", "text"])


def fixed_texts(pages: DataFrame, least_pages: int) -> DataFrame:
    """``(host, texts)``: names of the texts that belong to each host's template.

    ``pages`` has ``host`` and ``html``. A token's occurrence vector is the set of
    different pages that have it, compared by its size and two sums of hashes.
    """
    tokens = pages.mapInArrow(_tokens, "host string, page long, section long, text long").distinct()
    mark = [F.pmod(F.xxhash64("page", F.lit(salt)), F.lit(1 << 32)) for salt in (1, 2)]
    vectors = stage(pages.sparkSession, tokens.groupBy("host", "section", "text").agg(
        F.count("*").alias("pages"), F.sum(mark[0]).alias("first"), F.sum(mark[1]).alias("second")).where(F.col("pages") >= least_pages), "occurrences")
    key = ["host", "section", "pages", "first", "second"]
    return (vectors.where("text is not null").join(vectors.where("text is null").select(key), key)
            .groupBy("host").agg(F.collect_list("text").alias("texts")))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, fixed in zip(batch["html"].to_pylist(), batch["texts"].to_pylist()):
            fixed = set(fixed or ())
            texts.append("\n\n".join([text for path, aside, text in read_blocks(page or "")
                                      if not aside and not (fixed and _text_name(path, text) in fixed)]))
        yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_text(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                 least_pages: int = 10) -> DataFrame:
    """``(id, url, text)``: every page's main text, blocks joined by an empty line.

    A text counts as template when it stands wherever its section does, on at
    least ``least_pages`` different pages of the host. Everything else outside
    menus, notices and the like is kept. Null and empty pages give an empty text;
    repeated rows stay.
    """
    source = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"),
                          host(F.col(url_column)).alias("host"))
    kind = source.schema["id"].dataType.simpleString()
    fixed = stage(pages.sparkSession, fixed_texts(source.select("host", "html"), least_pages), "fixed-texts")
    if fixed.count() <= BROADCAST_HOSTS:
        fixed = F.broadcast(fixed)
    return (source.join(fixed, "host", "left").select("id", "url", "html", "texts")
            .mapInArrow(_extract, f"id {kind}, url string, text string").withColumnRenamed("id", id_column))
