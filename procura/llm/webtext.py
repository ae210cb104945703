"""Main text of web pages by wrapper induction.

Pages of one host are made from one template.  A few pages of each host are
parsed into trees and aligned by simple tree matching.  Nodes whose text is
the same on all of them belong to the template; where it varies, there is a
slot.  The wrapper leads to the smallest element around the slots that hold
running text, and only that element is read.  Slots of links, like menus and
lists of other stories, are no running text.  Where prose varies that is not the
article's, as in adverts and readers' comments, only its class can tell; an
element that holds most of the text is content whatever its class says.

The sample for each host is a documented number of pages, so a host with a
third of all pages needs no large task.  It only finds the path.  Text that
stays the same from page to page, like a notice under every article, is
counted over all pages of the host and left out.  Wrappers are joined to the
pages, and each page's whole text is extracted in the task that holds it.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Collection, Iterable
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Pages of a host that its wrapper is learned from, at most.
SAMPLE_PAGES = 6
#: Different pages that a text is on, at least, to count as part of their template.
TEMPLATE_PAGES = 3

#: Elements that never hold an article's text.
SKIPPED = frozenset("head script style noscript template nav footer button select textarea iframe svg object menu".split())
#: Elements that hold other text than the article's, unless the article itself lies in them.
ASIDE = frozenset("header aside form dialog".split())
#: Words of class names for such parts in other elements.
BOILERPLATE = frozenset((
    "ad ads advert adverts advertisement advertising sponsor sponsors sponsored banner banners nav navbar navigation menu menus header footer"
    " sidebar cookie cookies notice notices consent promo promos promotion comment comments share social newsletter subscribe related"
    " breadcrumb breadcrumbs popup modal"
).split())
#: Words that go with these without changing what they say; with any other, as in ``share-price``, a name says something else.
PLAIN_WORDS = frozenset((
    "area articles bar block bottom box button buttons column container content form group inner item items left links list main"
    " outer page panel posts primary right secondary section site slot stories thread top unit user widget wrap wrapper"
).split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: An element that starts ends an open element of these kinds: paragraphs, items, cells.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements that mark an article; one that lies outside of menus, adverts and the like outweighs any of these.
ARTICLES = frozenset(("article", "main"))


def names_boilerplate(marks: str) -> bool:
    """Whether one of an element's class names, ids or roles stands for a menu, an advert or the like."""
    for name in marks.lower().split():
        words = {w.rstrip("0123456789") for w in re.split(r"[_-]+", name)} - {""}
        if words & BOILERPLATE and words <= BOILERPLATE | PLAIN_WORDS:
            return True
    return False


class Element:
    """An element with its children, which are elements and strings.

    ``shape`` stands for its and its descendants' labels, ``nodes`` counts them.
    """

    __slots__ = ("name", "label", "boilerplate", "children", "shape", "nodes")

    def __init__(self, name: str, attributes: list[tuple[str, str | None]] = ()) -> None:
        marks = " ".join(v or "" for k, v in attributes if k in ("class", "id", "role"))
        self.name = name
        self.label = ".".join([name, *re.sub(r"\d+", "", marks).split()])
        self.boilerplate = name in SKIPPED or name in ASIDE or bool(marks and names_boilerplate(marks))
        self.children: list[Element | str] = []

    def elements(self) -> list[Element]:
        return [c for c in self.children if isinstance(c, Element)]

    def runs(self, content: set[int] | None = None, read: set[int] | None = None) -> list[tuple[int, str]]:
        """Text outside of boilerplate, block by block, with white space as one space.

        Each run comes with a key of its text and the names of the elements
        around it.  Elements whose ids are in ``content`` are no boilerplate;
        without it, only ``SKIPPED`` elements are.  With ``read``, only text
        inside those elements counts.
        """
        found: list[tuple[int, str]] = []
        parts: list[str] = []
        place = 0
        waiting: list = [(self, 0, read is None), (None, 0, True)][::-1]
        while waiting:
            node, path, inside = waiting.pop()
            if isinstance(node, str):
                if inside:
                    parts.append(node)
                    place = path
            elif node is None:
                if run := " ".join("".join(parts).split()):
                    digest = hashlib.blake2b(run.encode("utf-8", "replace"), digest_size=8, salt=place.to_bytes(4)).digest()
                    found.append((int.from_bytes(digest, signed=True), run))
                parts = []
            elif node is self or (inside and not node.boilerplate) or (node.name not in SKIPPED if content is None else id(node) in content):
                inside = inside or id(node) in read
                if node.name in INLINE:
                    waiting += [(c, path, inside) for c in reversed(node.children)]
                else:
                    inner = zlib.crc32(node.name.encode("utf-8", "replace"), path)
                    waiting += [(None, 0, True), *[(c, inner, inside) for c in reversed(node.children)], (None, 0, True)]
        return found

    def text(self) -> str:
        """All text outside of ``SKIPPED`` elements."""
        return " ".join(run for _, run in self.runs())


class TreeBuilder(HTMLParser):
    """Builds the tree of a page; elements that are not closed end with their parent."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("document")]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        ended = ENDED_BY.get(tag, () if tag in INLINE or tag in EMPTY else ("p",))
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name in ended:
                del self.open[depth:]
                break
            if self.open[depth].name not in INLINE and self.open[depth].name != "p":
                break
        element = Element(tag, attrs)
        self.open[-1].children.append(element)
        if tag not in EMPTY:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name == tag:
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def parse(html: str | None) -> Element:
    """The tree of a page; null is an empty page.

    Elements whose text is mostly that of two or more links count as boilerplate.
    """
    builder = TreeBuilder()
    builder.feed(html if isinstance(html, str) else "")
    builder.close()
    page = builder.open[0]
    measured: dict[int, tuple[int, int, int]] = {}
    for node in reversed(descendants(page)):
        inner = [measured[id(c)] for c in node.elements()]
        size = sum(len(c.strip()) for c in node.children if isinstance(c, str)) + sum(i[0] for i in inner)
        linked, links = (size, 1) if node.name == "a" else (sum(i[1] for i in inner), sum(i[2] for i in inner))
        measured[id(node)] = size, linked, links
        if links > 1 and 2 * linked > size and node.name not in INLINE and node.name not in ARTICLES and node is not page:
            node.boilerplate = True
        node.shape = hash((node.label, *(c.shape for c in node.elements())))
        node.nodes = 1 + sum(c.nodes for c in node.elements())
    return page


def descendants(root: Element) -> list[Element]:
    """An element and all below it, parents first."""
    found = [root]
    for node in found:
        found += node.elements()
    return found


def _match_children(a: Element, b: Element, known: dict) -> tuple[int, list[tuple[int, int]]] | list[tuple[Element, Element]]:
    """How many nodes of two elements match, and which children; or the pairs that must be ``known`` first.

    Equal shapes at both ends of the lists match each other; no other match
    could do better.  The rest is aligned in order by dynamic programming.
    """
    left, right = a.elements(), b.elements()
    shorter, start, end = min(len(left), len(right)), 0, 0
    while start < shorter and left[start].shape == right[start].shape:
        start += 1
    while end < shorter - start and left[-1 - end].shape == right[-1 - end].shape:
        end += 1
    rows, columns = range(start, len(left) - end), range(start, len(right) - end)
    unlike = {(left[i].shape, right[j].shape): (left[i], right[j]) for i in rows for j in columns if left[i].label == right[j].label}
    missing = [pair for key, pair in unlike.items() if key[0] != key[1] and key not in known]
    if missing:
        return missing
    worth = {key: x.nodes if key[0] == key[1] else known[key][0] for key, (x, _) in unlike.items()}
    best = [[0] * (len(columns) + 1)]
    for i in rows:
        above, line = best[-1], [0]
        for j, diagonal, up in zip(columns, above, above[1:]):
            line.append(max(up, line[-1], diagonal + worth.get((left[i].shape, right[j].shape), 0)))
        best.append(line)
    pairs = [(k, k) for k in range(start)] + [(len(left) - k, len(right) - k) for k in range(1, end + 1)]
    total, i, j = 1 + sum(left[k].nodes for k, _ in pairs) + best[-1][-1], len(rows), len(columns)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((start + i, start + j))
    return total, pairs


def align(a: Element, b: Element) -> tuple[int, list[tuple[Element, Element]]]:
    """Simple tree matching: the largest number of nodes that match in order, and the pairs.

    Two elements match if their labels are equal.  Elements of equal shape
    match node by node, and others are aligned once for each pair of shapes, so
    that long lists and deep pages take little time and no recursion.
    """
    if a.label != b.label:
        return 0, []
    known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}
    waiting = [(a, b)]
    while waiting:
        x, y = waiting[-1]
        found = None if (x.shape, y.shape) in known else _match_children(x, y, known)
        if isinstance(found, list):
            waiting += found
            continue
        if found:
            known[x.shape, y.shape] = found
        waiting.pop()
    pairs = [(a, b)]
    for x, y in pairs:
        left, right = x.elements(), y.elements()
        pairs += zip(left, right) if x.shape == y.shape else [(left[i], right[j]) for i, j in known[x.shape, y.shape][1]]
    return known[a.shape, b.shape][0], pairs


def induce(pages: list[str]) -> str:
    """The wrapper of same-host pages: how deep to read, and the path to most of their varying text.

    The path leads through the elements that hold most of the text in slots,
    whatever their classes say.  Reading starts at the first element on it that
    has running text beside the next one, or at an article.  Where nothing
    varies, as with one page or copies of it, all text counts.
    """
    first, *others = trees = [parse(p) for p in pages]
    texts: dict[int, str] = {}
    text = lambda node: texts.get(id(node)) or texts.setdefault(id(node), node.text())
    same = [[(id(x), id(y)) for x, y in align(first, other)[1] if not x.elements() and text(x) == text(y)] for other in others]
    template = set.intersection(*[{x for x, _ in pairs} for pairs in same]) if same else set()
    kept = {x: {x, *(y for pairs in same for z, y in pairs if z == x)} for x in template}
    template = set().union(*kept.values())
    if all(id(node) in template for node in descendants(first) if not node.elements() and node.name not in SKIPPED):
        template = set()
    weights = {i: w for tree in trees for i, w in _weigh(tree, template).items()}
    nodes, path, start = trees, [first.label], None
    while nodes[0].name not in ARTICLES:
        inside: dict[str, list[Element]] = {}
        for child in (c for node in nodes for c in node.elements() if id(c) in weights):
            inside.setdefault(child.label, []).append(child)
        total = {label: _total(weights[id(c)] for c in some) for label, some in inside.items()}
        largest = max(total, key=lambda label: (total[label], label), default=None)
        beside = [total[label] for label, some in inside.items() if label != largest and not all(c.boilerplate for c in some)]
        loose = sum(len(c.strip()) for node in nodes for c in node.children if isinstance(c, str))
        others_hold = _total([*beside, (False, loose)])
        if start is None and others_hold[1] and not (largest and total[largest][0]):
            start = len(path)
        if largest is None or total[largest] <= others_hold:
            break
        nodes = inside[largest]
        path.append(largest)
    return " ".join([str(start or len(path)), *path])


def _total(weights: Iterable[tuple[bool, int]]) -> tuple[bool, int]:
    marked, sizes = zip(*weights)
    return any(marked), sum(sizes)


def _weigh(tree: Element, template: set[int]) -> dict[int, tuple[bool, int]]:
    """For each element that may hold content: whether an article lies in it, and its characters outside of ``template``."""
    order = [tree]
    for node in order:
        order += [c for c in node.elements() if c.name not in SKIPPED and id(c) not in template]
    weights: dict[int, tuple[bool, int]] = {}
    for node in reversed(order):
        inner = [weights[id(c)] for c in node.elements() if id(c) in weights]
        own = sum(len(c.strip()) for c in node.children if isinstance(c, str))
        weights[id(node)] = _total([*inner, (node.name in ARTICLES, own)])
    return weights


def extract(html: str | None, wrapper: str | None, template: Collection[int] = ()) -> str:
    """The text inside a page's content, without adverts and the like and the host's ``template``.

    Elements on the path that the wrapper names hold the content and are
    never left out.  A page without that path, or without text there, is read
    through a wrapper of its own.  Text that makes up most of a page is no
    template of it, as on a host with many versions of one page.
    """
    page = parse(html)
    for path in (wrapper, None):
        start, *labels = (path if path is not None else induce([html])).split(" ")
        found, content, read = [page] if labels[0] == page.label else [], {id(page)}, [page]
        for depth, label in enumerate(labels[1:], 2):
            found = [c for node in found for c in node.elements() if c.label == label]
            content.update(map(id, found))
            if depth <= int(start):
                read = found
        runs = page.runs(content, set(map(id, read)))
        if found and runs:
            break
    own = [run for key, run in runs if key not in template]
    return " ".join(own if 2 * sum(map(len, own)) >= sum(len(run) for _, run in runs) else [run for _, run in runs])


def host(url: str) -> Column:
    """A page's host, lower-cased; empty if the address is null or has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1), F.lit("")))


def learn_wrappers(pages: DataFrame, sample: int = SAMPLE_PAGES) -> DataFrame:
    """``host`` and ``wrapper``, from the ``sample`` pages of each host with the smallest hashes."""

    def learn(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [key[0]], "wrapper": [induce(rows.sort_values(["drawn", "html"])["html"].tolist())]})

    place = F.row_number().over(Window.partitionBy("host").orderBy("drawn", "html"))
    return (
        pages.filter("html is not null")
        .select(host("url").alias("host"), F.xxhash64("page_id", "url").alias("drawn"), "html")
        .withColumn("place", place)
        .filter(F.col("place") <= sample)
        .groupBy("host")
        .applyInPandas(learn, "host string, wrapper string")
    )


def learn_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``: keys of the runs of text that are the same across the host's pages.

    These are on more than half of all its pages, and on ``TEMPLATE_PAGES`` at
    least.  Copies of a page count once, so that they do not turn its text
    into template.  A host has at most twice as many as a page has runs.
    """

    @F.pandas_udf("array<long>")
    def keys(html: pd.Series) -> pd.Series:
        return pd.Series([sorted({key for key, _ in parse(h).runs()}) for h in html], dtype=object)

    different = pages.filter("html is not null").select(host("url").alias("host"), keys("html").alias("keys")).distinct()
    counts = (
        different.select("host", F.explode(F.concat("keys", F.array(F.lit(None).cast("long")))).alias("key"))
        .groupBy("host", "key")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= TEMPLATE_PAGES)
    )
    sizes = counts.filter("key is null").select("host", F.col("n").alias("pages"))
    return (
        counts.filter("key is not null")
        .join(sizes, "host")
        .filter("2 * n > pages")
        .groupBy("host")
        .agg(F.collect_list("key").alias("template"))
    )


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``.  A null or empty page has
    an empty text.  Pages without a host share one wrapper.  Repeated rows are
    returned as often as they come.
    """

    @F.pandas_udf("string")
    def read(html: pd.Series, wrapper: pd.Series, template: pd.Series) -> pd.Series:
        whole = lambda w: w if isinstance(w, str) else None
        known = lambda t: () if t is None else frozenset(t.tolist())
        return pd.Series([extract(h, whole(w), known(t)) for h, w, t in zip(html, wrapper, template)], dtype=object)

    located = pages.select("page_id", "url", "html", host("url").alias("host"))
    wrappers = learn_wrappers(pages).join(learn_templates(pages), "host", "left")
    texts = located.join(wrappers, "host", "left").select("page_id", "url", read("html", "wrapper", "template").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in ``folder``."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet"))
