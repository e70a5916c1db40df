"""Main text of web pages through wrappers learned per host.

A wrapper is a union-free regular expression over the tokens of a page: tags,
slots for text that differs from page to page, and groups that are optional or
repeated.  It starts as one page of the host and is aligned with page after
page.  Adjacent copies of a token group become a repeated group, tokens that
only one side has become optional, and differing strings become text slots.
Wrappers can be aligned with each other in the same way, so that every task
first learns from its own pages and no host's pages have to meet.

The region of a wrapper that holds its main text is then read from every page of the host.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followrank.llm.spread import PARTS

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)>""", re.S)
#: A quote opens a value only right behind the equals sign, as in browsers.
CLASSES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements without content, elements whose content is no markup, and elements that run on within a line.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: An open element that a new one of the second set ends.
ENDS = {
    "p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
}
#: An end tag closes no element beyond these.
SCOPES = frozenset("article aside body div footer form header main nav section table".split())
#: Elements and words in class names of what is not the article.
OTHER_TAGS = RAW | frozenset("nav header footer aside form button select dialog menu svg head".split())
OTHER_NAMES = frozenset("""ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices pager
    pagination popup promo promoted promotion related replies reply search share sharing sidebar signup skip social sponsor
    sponsored subscribe toolbar widget contentinfo complementary""".split())
MAIN_NAMES = frozenset({"articlebody", "main"})
#: Words of an id that tell about the part of a page; others may name the topic of one page.
ID_NAMES = OTHER_NAMES | MAIN_NAMES | frozenset("article body content entry page post story text wrapper".split())
#: Elements inside each other from which on further ones count as part of those around them.
DEEPEST = 150
#: Share of an element's text that one child must hold for the search to go down into it.
MOST = 0.7
#: Pages from which on a string that never differs counts as part of the template.
SURE_PAGES = 3


class Node:
    """One element of a page or of a wrapper.

    ``pages`` counts the pages that have it; it is optional if its parent has
    more.  ``text`` is its own string, or None for a slot, ``size`` the length of all text in it.
    """

    __slots__ = ("label", "pages", "repeated", "text", "size", "children")

    def __init__(self, label: str, pages: int = 1, repeated: bool = False, text: str | None = "", size: int = 0, children: list | None = None):
        self.label, self.pages, self.repeated, self.text, self.size, self.children = label, pages, repeated, text, size, children or []

    def dump(self) -> list:
        return [self.label, self.pages, self.repeated, self.text, self.size, [c.dump() for c in self.children]]

    @classmethod
    def load(cls, value: list) -> Node:
        return cls(*value[:5], [cls.load(c) for c in value[5]])


def label(tag: str, attributes: str) -> str:
    """The tag with the words of its class, id and role."""
    found: set[str] = set()
    for name, *values in CLASSES.findall(attributes) if attributes else ():
        value = "".join(values)
        parts = re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower() + " " + value.lower()
        words = set(re.split(r"[^a-z]+", parts)) - {""}
        found |= words & ID_NAMES if name.lower() == "id" else words
    return " ".join([tag, *sorted(found)])


def is_other(name: str) -> bool:
    tag, *words = name.split(" ")
    return tag in OTHER_TAGS or (tag not in ("body", "html", "article", "main") and not OTHER_NAMES.isdisjoint(words)) or (tag == "article" and "comment" in words)


def events(page: str) -> Iterator[tuple[str, str]]:
    """("text", string), ("open", label), ("close", "") and ("break", "") in page order, each element closed.

    At most ``DEEPEST`` elements are open at once, and one more that is not part of the article.
    Of deeper ones only the text and the breaks between blocks are told.
    """
    stack: list[tuple[str, str]] = []  # tag, and how it was told: "open", "other" or ""
    at, raw = 0, ""

    def closed(upto: int) -> Iterator[tuple[str, str]]:
        for tag, told in reversed(stack[upto:]):
            if told or tag not in INLINE:
                yield ("close" if told else "break"), ""
        del stack[upto:]

    while at < len(page):
        if raw:
            end = re.compile(rf"</{raw}\b", re.I).search(page, at)
            at, raw = (end.start() if end else len(page)), ""
            continue
        m = TOKEN.search(page, at)
        if m is None:
            yield "text", page[at:]
            break
        if m.start() > at:
            yield "text", page[at : m.start()]
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            where = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if where is not None and (tag in SCOPES or all(t not in SCOPES for t, _ in stack[where + 1 :])):
                yield from closed(where)
            continue
        if tag in VOID:
            if tag not in INLINE:
                yield "break", ""
            continue
        for i in range(len(stack) - 1, -1, -1):  # end tags that may be left out
            if tag in ENDS.get(stack[i][0], ()):
                yield from closed(i)
                break
            if stack[i][0] in SCOPES or stack[i][0] in ("ul", "ol", "dl"):
                break
        name = label(tag, m[3])
        if len(stack) < DEEPEST:
            told = "open"
        else:
            told = "other" if is_other(name) and all(t != "other" for _, t in stack[DEEPEST:]) else ""
        stack.append((tag, told))
        if told or tag not in INLINE:
            yield ("open", name) if told else ("break", "")
        if tag in RAW and not m[3].endswith("/"):
            raw = tag
    yield from closed(0)


def page_wrapper(page: str) -> Node:
    """The wrapper that fits one page, with its repeated groups folded."""
    top = Node("")
    path = [top]
    for kind, value in events(page):
        if kind == "open":
            path.append(Node(value))
        elif kind == "close":
            done = path.pop()
            done.size += sum(c.size for c in done.children)
            fold(path[-1].children, done)
        elif kind == "text" and path[-1].label.split(" ")[0] not in RAW and (value := value.strip()):
            path[-1].size += len(value)
            path[-1].text = value if path[-1].text == "" else None
    top.size += sum(c.size for c in top.children)
    return top


def fold(children: list[Node], more: Node) -> None:
    """Appends a token group; if that completes a copy of the groups in front, both become one repeated group."""
    children.append(more)
    for length in (1, 2, 3):
        last, before = children[-length:], children[-2 * length : -length]
        if len(before) == length and [c.label for c in last] == [c.label for c in before]:
            for a, b in zip(before, last):
                align(a, b, same_page=True)
                a.repeated = True
            del children[-length:]
            break


def align(wrapper: Node, other: Node, same_page: bool = False) -> None:
    """Widens ``wrapper`` so that it also fits what ``other`` fits."""
    wrapper.pages = max(wrapper.pages, other.pages) if same_page else wrapper.pages + other.pages
    wrapper.repeated |= other.repeated
    wrapper.size += other.size
    if wrapper.text != other.text:
        wrapper.text = None
    a, b = wrapper.children, other.children
    if [c.label for c in a] == [c.label for c in b]:
        for x, y in zip(a, b):
            align(x, y, same_page)
        return
    merged: list[Node] = []
    for kind, i, k, j, m in SequenceMatcher(None, [c.label for c in a], [c.label for c in b], autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y in zip(a[i:k], b[j:m]):
                align(x, y, same_page)
        merged += a[i:k] + ([] if kind == "equal" else b[j:m])
    wrapper.children = merged


def main_region(wrapper: Node) -> list[str]:
    """The path of labels to the element that holds the main text, empty if nothing does.

    An element marked as the article is taken, the one with most text if there are
    several.  Otherwise the way goes down from the page while one child holds most
    of the text that differs between pages.
    """
    marked: list[tuple[int, list[str]]] = []

    def search(node: Node, path: list[str]) -> None:
        for c in node.children:
            if not is_other(c.label):
                tag, *words = c.label.split(" ")
                if tag in ("article", "main") or not MAIN_NAMES.isdisjoint(words):
                    marked.append(((tag == "article") * 1_000_000_000 * wrapper.pages + c.size, [*path, c.label]))
                search(c, [*path, c.label])

    search(wrapper, [])
    if marked:
        return max(marked)[1]

    def varying(node: Node) -> int:
        """Length of the text of a node without other regions and template strings."""
        if is_other(node.label) or (not node.children and node.text is not None and node.pages >= SURE_PAGES):
            return 0
        return node.size - sum(c.size for c in node.children) + sum(map(varying, node.children))

    path, node = [], wrapper
    while node.children:
        best = max(node.children, key=varying)
        if best.label.split(" ")[0] in ("p", "h1", *INLINE) or not varying(best) or varying(best) < MOST * varying(node):
            break
        path.append(best.label)
        node = best
    return path


def fixed_strings(wrapper: Node, region: list[str]) -> list[str]:
    """Strings in the region that all pages have in the same place, such as notices; none while there are few pages."""
    if wrapper.pages < SURE_PAGES:
        return []
    nodes = [wrapper]
    for name in region:
        nodes = [c for n in nodes for c in n.children if c.label == name]
    found = set()
    while nodes:
        node = nodes.pop()
        nodes += node.children
        if node.text and not node.children and node.pages == wrapper.pages and node.label.split(" ")[0] not in INLINE:
            found.add(plain(node.text))
    return sorted(found)


def plain(block: str) -> str:
    return " ".join(html.unescape(block).split())


def region_text(page: str, region: list[str], fixed: Collection[str] = ()) -> str | None:
    """The text of the elements at ``region``, without other parts and ``fixed`` blocks; None if the page has no such element."""
    path: list[str] = []
    blocks, block, found, hidden = [], [], not region, 0
    inside = len(region)
    for kind, value in events(page):
        if kind == "open":
            path.append(value)
            hidden += is_other(value) and (len(path) > inside or not region)
            found |= path == region
        within = path[:inside] == region and not hidden
        if kind == "text" and within:
            block.append(value)
        elif kind == "break" or (kind != "text" and path[-1].split(" ")[0] not in INLINE):
            blocks.append("".join(block))
            block = []
        if kind == "close":
            gone = path.pop()
            hidden -= is_other(gone) and (len(path) >= inside or not region)
    blocks.append("".join(block))
    texts = [text for text in map(plain, blocks) if text and text not in fixed]
    return " ".join(texts) if found else None


def main_text(page: str | None, region: list[str] | None, fixed: Collection[str] | None = None) -> str:
    """The main text by the host's wrapper, or by the page's own if that does not fit it."""
    if not page:
        return ""
    text = region_text(page, region, fixed or ()) if region else None
    return text if text is not None else region_text(page, main_region(page_wrapper(page))) or ""


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """``host, region, fixed`` for every host of ``pages`` (``host, html``)."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str | None, Node] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                if page:
                    found = page_wrapper(page)
                    if host in held:
                        align(held[host], found)
                    else:
                        held[host] = found
            yield passed_on(held)
            held = {}

    def passed_on(held: dict[str | None, Node]) -> pa.RecordBatch:
        return pa.record_batch({"host": pa.array(held, pa.string()), "wrapper": pa.array([json.dumps(n.dump()) for n in held.values()], pa.string())})

    def merge(rows: pa.Table) -> Node:
        first, *others = sorted(rows.column("wrapper").to_pylist())
        wrapper = Node.load(json.loads(first))
        for other in others:
            align(wrapper, Node.load(json.loads(other)))
        return wrapper

    def merge_part(rows: pa.Table) -> pa.Table:
        return pa.table({"host": rows.column("host")[:1], "wrapper": pa.array([json.dumps(merge(rows).dump())])})

    def merge_host(rows: pa.Table) -> pa.Table:
        wrapper, kind = merge(rows), pa.list_(pa.string())
        region = main_region(wrapper)
        return pa.table({"host": rows.column("host")[:1], "region": pa.array([region], kind), "fixed": pa.array([fixed_strings(wrapper, region)], kind)})

    learned = pages.mapInArrow(learn, "host string, wrapper string")
    # Wrappers of a host that fills many tasks are aligned in two steps.
    parts = learned.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64))).applyInArrow(merge_part, "host string, wrapper string")
    return parts.groupBy("host").applyInArrow(merge_host, "host string, region array<string>, fixed array<string>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, region`` for every row of ``pages`` (``page_id, url, html``).

    Character references are decoded, white space within a block counts as one
    space, and blocks are joined by one space.  Null and empty pages give an empty
    text.  Pages with a null or odd url form hosts of their own kind; other columns are not read.
    """
    hosted = pages.select(
        "page_id", "url", F.lower(F.regexp_extract("url", r"^(?:[^:/?#]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)).alias("host"),
        F.col("html").cast("string").alias("html"), F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)).alias("part"),
    ).withColumn("host", F.coalesce("host", F.lit("")))
    regions = hosted.select("host", "part").distinct().join(learn_wrappers(hosted.select("host", "html")), "host", "left")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                texts = [main_text(*x) for x in zip(*(rows.column(c).to_pylist() for c in ("html", "region", "fixed")))]
                yield pa.record_batch({"page_id": rows.column("page_id"), "url": rows.column("url"), "text": pa.array(texts, pa.string()), "region": rows.column("region")})

    # A host's pages are dealt into parts, so that a large one does not fill a single task.
    return hosted.join(regions, ["host", "part"], "left").select("page_id", "url", "html", "region", "fixed").mapInArrow(
        read, "page_id long, url string, text string, region array<string>"
    )
