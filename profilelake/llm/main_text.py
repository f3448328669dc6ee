"""Main text of web pages, through wrappers inferred from the pages of each host's templates.

A page is read as a stream of text blocks, each under its path of elements. Its article is what
it marks as such, or else what stands under the element that holds most of its text. Pages of a
host with the same such element are one template. Their streams are aligned one after another into
a wrapper, a regular expression without unions: blocks that only some pages have become optional,
runs of like blocks become repeated groups, and texts that differ become slots. What is no slot
belongs to the template, not to the article. A template seen on several pages also tells where the
article stands on those that do not show it themselves: short ones, with as much text around it.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass, replace
from difflib import SequenceMatcher

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelake.session import fresh_path
from profilelake.sources.tables import read_table, write_table

# Wrapper rules up to this size are sent to every task; larger sets of hosts are joined.
BROADCAST_BYTES = 16 << 20
MERGE_LEVELS = (256, 1)
LONGEST_GROUP = 4
# The element with the article has this share of the text outside the surroundings.
ARTICLE_SHARE = 0.8
TEMPLATE_PAGES = 3
# An element that holds the article on other pages of the host does so on a page with this share of its text.
SLOT_SHARE = 0.2

# Elements without text of their own for the reader, with all they hold.
_SILENT = "script|style|noscript|template|svg|iframe|object|textarea|math|canvas"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{_SILENT})\b[^>]*/>|<({_SILENT})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var".split()
)
# Elements that are parts of a text and hold no whole article.
_TEXT_PARTS = frozenset("blockquote dd details dl dt figure h1 h2 h3 h4 h5 h6 li ol p pre table ul".split())
# Elements, and words in class, id or role, that mark what stands around an article.
_AROUND = frozenset(
    "aside button dialog footer form head header menu nav select "
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus gdpr login modal navbar navigation newsletter notice popup promo promotion "
    "related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE = frozenset(["article", "main"])
_ARTICLE_NAMES = frozenset(["article", "articlebody", "content", "entry", "main", "post", "story"])
_CONTAINERS = frozenset(["div", "section"])
_AROUND_MARK, _ARTICLE_MARK = "!", "*"
# Elements that never wrap an article, unless it is marked as one.
_NO_WRAPPER = frozenset("aside button dialog footer head header menu nav select".split())


@dataclass(eq=False, slots=True)
class Element:
    """An element of a page: its step in paths, the step without a mark as surroundings, its text."""

    tag: str
    step: str
    inner_step: str
    chars: int = 0
    first: str | None = None

    def starts_with(self, tag: str) -> None:
        """Note what the element holds first: an element, or text of its own (no tag)."""
        if self.first is None:
            self.first = tag

    def place(self) -> str:
        """The element's step in a path. Plain containers are told apart by what they hold first, as a
        menu, an article and a footer may all be one kind of element."""
        return f"{self.step}>{self.first or ''}" if self.tag in _CONTAINERS else self.step

    @property
    def around(self) -> bool:
        return self.step.endswith(_AROUND_MARK)


@dataclass(frozen=True)
class Part:
    """One part of a wrapper: a group of blocks by path, and what is known of it.

    `pages` has digests of up to `TEMPLATE_PAGES` different articles it stands in; copies count once.
    """

    paths: tuple[str, ...]
    text: str | None
    optional: bool = False
    repeated: bool = False
    pages: tuple[str, ...] = ()


def element(tag: str, attributes: str) -> Element:
    """An element with its step in a path: its tag, marked if it holds an article or stands around one."""
    names = " ".join(value.strip("\"'") for value in _NAMES.findall(attributes)) if attributes else ""
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    inner = tag
    if tag in _ARTICLE or words & _ARTICLE_NAMES or "articlebody" in names.lower():
        inner = tag + _ARTICLE_MARK
    around = tag not in ("html", "body") and (tag in _AROUND or words & _AROUND)
    return Element(tag, tag + _AROUND_MARK if around else inner, inner)


def free_wrappers(found: list[tuple[tuple[Element, ...], str]]) -> None:
    """Take the mark as surroundings from elements that hold the article of the page.

    Such an element holds an article or main element with more text than stands outside all
    surroundings, where no other one is. On a page without any, it holds most of the text, and
    three times as much as stands outside.
    """
    total = sum(len(text) for _, text in found)
    while True:
        free, open_articles = 0, set()
        articles: dict[Element, tuple[Element, ...]] = {}
        wrappers: dict[Element, None] = {}
        for chain, text in found:
            first = next((at for at, held in enumerate(chain) if held.around), None)
            if first is None:
                free += len(text)
                open_articles.update(held for held in chain if held.inner_step.endswith(_ARTICLE_MARK))
            else:
                wrappers[chain[first]] = None
                for at in range(first + 1, len(chain)):
                    if chain[at].tag in _ARTICLE and not chain[at].around:
                        articles[chain[at]] = chain[:at]
        if not wrappers:
            return
        largest = max(articles, key=lambda held: held.chars, default=None)
        if largest and largest.chars > free and not any(
            held.tag in _ARTICLE and held not in articles[largest] for held in open_articles
        ):
            holders = [held for held in articles[largest] if held.around]
        elif not open_articles:
            holders = [
                held
                for held in wrappers
                if held.tag not in _NO_WRAPPER and 2 * held.chars > total and held.chars >= 3 * free
            ]
        else:
            return
        if not holders:
            return
        for held in holders:
            held.step = held.inner_step


def blocks(page: str | None) -> list[tuple[str, str]]:
    """Text blocks of a page in order, as (path, text): references decoded, white space folded."""
    page = page or ""
    stack: list[Element] = []
    found: list[tuple[tuple[Element, ...], str]] = []
    pieces: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            found.append((tuple(stack), text))
            if stack:
                stack[-1].starts_with("")
            for held in stack:
                held.chars += len(text)

    at = 0
    for token in _TOKEN.finditer(page):
        pieces.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        if not tag:
            continue
        closing = token[2] or token[5]
        opened = None if closing else element(tag, token[4] or token[7] or "")
        if tag == "br":
            pieces.append(" ")
        elif tag in _INLINE and not (opened and opened.around):
            if closing and any(held.tag == tag for held in stack):
                close_block()
                while stack.pop().tag != tag:
                    pass
        elif tag in _VOID:
            close_block()
        elif closing:
            close_block()
            if any(held.tag == tag for held in stack):
                while stack.pop().tag != tag:
                    pass
        else:
            close_block()
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and stack and stack[-1].tag == tag:
                stack.pop()  # its end tag may be left out
            elif tag not in _INLINE and stack and stack[-1].tag == "p":
                stack.pop()  # a block ends the paragraph before it
            if stack:
                stack[-1].starts_with(tag)
            stack.append(opened)
    pieces.append(page[at:])
    close_block()
    free_wrappers(found)
    return [("/".join(held.place() for held in chain), text) for chain, text in found]


def fold_repeats(parts: list[Part]) -> list[Part]:
    """`parts` with runs of like blocks, or of like groups of blocks, folded into repeated groups."""
    folded: list[Part] = []
    for part in parts:
        folded.append(part)
        for length in range(1, LONGEST_GROUP + 1):
            last, before = folded[-length:], folded[-2 * length : -length]
            if len(before) < length:
                break
            paths = tuple(path for p in last for path in p.paths)
            earlier = folded[-length - 1]
            if earlier.paths == paths and (length > 1 or earlier.repeated or part.paths == earlier.paths):
                folded[-length - 1 :] = [replace(earlier, text=None, repeated=True)]
                break
            if length > 1 and paths == tuple(path for p in before for path in p.paths):
                optional = all(p.optional for p in before)
                folded[-2 * length :] = [Part(paths, None, optional, True, before[0].pages)]
                break
    return folded


def digest(*texts: str) -> str:
    """Short digest of a list of texts."""
    return hashlib.blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=12).hexdigest()


def page_parts(found: list[tuple[str, str]]) -> list[Part]:
    """The wrapper of a single page."""
    page = digest(*(text for _, text in found))
    return fold_repeats([Part((path,), text, pages=(page,)) for path, text in found])


def align(left: list[Part], right: list[Part]) -> list[Part]:
    """The wrapper that covers the pages of both wrappers."""
    if [part.paths for part in left] == [part.paths for part in right]:
        pairs = zip(left, right, strict=True)
        return [join_parts(a, b) for a, b in pairs]
    out: list[Part] = []
    steps = SequenceMatcher(None, [p.paths for p in left], [p.paths for p in right], autojunk=False)
    for kind, a, a_end, b, b_end in steps.get_opcodes():
        if kind == "equal":
            out += [join_parts(x, y) for x, y in zip(left[a:a_end], right[b:b_end], strict=True)]
        else:
            out += [replace(part, optional=True) for part in (*left[a:a_end], *right[b:b_end])]
    return fold_repeats(out)


def join_parts(a: Part, b: Part) -> Part:
    return Part(
        a.paths,
        a.text if a.text == b.text else None,
        a.optional or b.optional,
        a.repeated or b.repeated,
        tuple(sorted({*a.pages, *b.pages})[:TEMPLATE_PAGES]),
    )


def article_blocks(found: list[tuple[str, str]]) -> tuple[str | None, list[tuple[str, str]]]:
    """The blocks of a page's article, and the path of the element that holds them.

    Nothing around an article counts. Where the page marks its article, all else that stands in it
    does, and the path is None; otherwise all under the element that holds most of the text does.
    """
    free = [block for block in found if _AROUND_MARK not in block[0]]
    marked = [block for block in free if _ARTICLE_MARK in block[0]]
    size = lambda some: sum(len(text) for _, text in some)
    if marked:
        # An article element with little of the marked text is a teaser beside the article.
        inner = [block for block in marked if f"article{_ARTICLE_MARK}" in block[0]]
        return None, inner if size(inner) >= (1 - ARTICLE_SHARE) * size(marked) else marked
    root, total = "", size(free)
    while True:
        below: dict[str, int] = {}
        for path, text in free:
            path += "/"
            if path.startswith(root) and (rest := path[len(root) :]):
                child = rest.split("/")[0]
                below[child] = below.get(child, 0) + len(text)
        best = max(below, key=below.get, default="")
        if not best or best in _TEXT_PARTS or below[best] < ARTICLE_SHARE * total:
            return root, [block for block in free if f"{block[0]}/".startswith(root)]
        root += f"{best}/"


def under(found: list[tuple[str, str]], root: str) -> list[tuple[str, str]]:
    """The blocks below an element that do not stand around an article."""
    return [block for block in found if f"{block[0]}/".startswith(root) and _AROUND_MARK not in block[0]]


def marked_root(held: list[tuple[str, str]]) -> str:
    """Path of the element that marks the article which holds most of the given blocks."""
    sizes: dict[str, int] = {}
    for path, text in held:
        steps = path.split("/")
        last = max(at for at, step in enumerate(steps) if _ARTICLE_MARK in step)
        root = "/".join(steps[: last + 1]) + "/"
        sizes[root] = sizes.get(root, 0) + len(text)
    return max(sizes, key=sizes.get)


def template_keys(root: str, wrapper: list[Part]) -> list[str]:
    """Keys of the blocks of a wrapper that stay the same on several pages."""
    return sorted(
        {
            digest(root, path, part.text)
            for part in wrapper
            for path in part.paths
            if part.text is not None and len(part.pages) >= TEMPLATE_PAGES
        }
    )


def article_text(page: str | None, fixed: Collection[str], roots: Collection[str] = ()) -> str:
    """Text of a page's article.

    `roots` are the elements that hold the article in the templates of the page's host. Of those that the
    page has, the innermost counts, unless the page has its article elsewhere. Blocks whose
    keys are in `fixed` are left out, unless no other is left.
    """
    found = blocks(page)
    root, held = article_blocks(found)
    size = lambda some: sum(len(text) for _, text in some)
    known = [other for other in roots if (_ARTICLE_MARK in other if root is None else other.startswith(root))]
    # The innermost element says most, if the page has more than a few words there.
    for other in sorted(known, key=lambda other: (-other.count("/"), other)):
        slots = under(found, other)
        if size(slots) >= (size(held) if root is None else SLOT_SHARE * size(held)) > 0:
            root, held = root if root is None else other, slots
            break
    own = held
    if root is not None and len(fixed):
        fixed = set(fixed)
        own = [(path, text) for path, text in held if digest(root, path, text) not in fixed]
    return " ".join(text for _, text in own or held)


def _dump(wrapper: list[Part]) -> str:
    return json.dumps([asdict(part) for part in wrapper])


def _load(text: str) -> list[Part]:
    return [Part(**{**part, "paths": tuple(part["paths"]), "pages": tuple(part["pages"])}) for part in json.loads(text)]


def host_rules(pages: DataFrame) -> DataFrame:
    """What the templates of each host have in common: host, roots (the elements that hold the article)
    and fixed (keys of the blocks that belong to the template). `pages` has host and html.

    Each task aligns the pages it reads; the tasks' wrappers are then aligned per template, in two
    steps, so that a host with most of the pages is no task's burden.
    """

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[tuple[str, str], list[Part]] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"], strict=True):
                root, held = article_blocks(blocks(page))
                if held:
                    parts, template = page_parts(held), (host, marked_root(held) if root is None else root)
                    wrappers[template] = align(wrappers[template], parts) if template in wrappers else parts
        task = TaskContext.get().partitionId()
        for (host, root), wrapper in wrappers.items():
            row = {"host": [host], "root": [root], "task": [task], "wrapper": [_dump(wrapper)]}
            yield pd.DataFrame(row, dtype=object)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        texts = sorted(group["wrapper"])
        wrapper = _load(texts[0])
        for text in texts[1:]:
            wrapper = align(wrapper, _load(text))
        return group.head(1).assign(wrapper=[_dump(wrapper)])

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, roots = [], []
            for root, text in zip(batch["root"], batch["wrapper"], strict=True):
                wrapper = _load(text)
                # What a marked article holds is all its own.
                keys.append([] if _ARTICLE_MARK in root else template_keys(root, wrapper))
                roots.append([root] if any(len(part.pages) >= TEMPLATE_PAGES for part in wrapper) else [])
            yield pd.DataFrame({"host": batch["host"].tolist(), "fixed": keys, "roots": roots}, dtype=object)

    schema = "host string, root string, task int, wrapper string"
    wrappers = pages.select("host", "html").mapInPandas(infer, schema)
    for parts in MERGE_LEVELS:
        wrappers = wrappers.groupBy("host", "root", F.pmod("task", F.lit(parts))).applyInPandas(merge, schema)
    rules = wrappers.mapInPandas(choose, "host string, fixed array<string>, roots array<string>")
    lists = [F.flatten(F.collect_list(name)).alias(name) for name in ("fixed", "roots")]
    return rules.where(F.size("roots") > 0).groupBy("host").agg(*lists)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`pages(url, html)` with the article of each page in `text`, its blocks joined by one space.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left out.
    A null or empty html gives an empty text; pages without a host in their url are each read alone.
    A column of `pages` named `text` is replaced.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]*)", 1)), F.lit(""))
    path = fresh_path(spark, "host-rules")
    write_table(host_rules(pages.select(host.alias("host"), "html").where("host != ''")), path)
    rules = read_table(spark, path).withColumnsRenamed({"host": "_host", "fixed": "_fixed", "roots": "_roots"})
    size = rules.agg(F.sum(F.length(F.to_json("_fixed")) + F.length(F.to_json("_roots")) + F.length("_host"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        rules = F.broadcast(rules)

    @F.pandas_udf("string")
    def article(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for page_column, fixed_column, root_column in columns:
            rows = zip(page_column, fixed_column, root_column, strict=True)
            texts = [
                article_text(page, () if fixed is None else fixed, () if roots is None else roots)
                for page, fixed, roots in rows
            ]
            yield pd.Series(texts, dtype=object)

    return (
        pages.drop("text")
        .withColumn("_host", host)
        .join(rules, "_host", "left")
        .withColumn("text", article("html", "_fixed", "_roots"))
        .drop("_host", "_fixed", "_roots")
    )
