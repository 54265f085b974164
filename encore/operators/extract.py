"""Record extraction from stored HTML pages, as one Spark job over a page table.

Pages are parsed on the executors with the standard library's
``html.parser`` (``mapInArrow``; no parser is installed on the driver or
needed there).  A page is parsed once into a light element tree following
the usual lenient rules: void elements never hold children, an end tag
closes the most recent open element of that name and is ignored when none
is open, script and style bodies are raw text, comments are dropped, and
whatever is open at the end of a cut-off page is closed there.

A layout names the block, card and field elements; the timetable layout is
the default.  Each card yields one row with the text of its fields: all
descendant text, entities decoded, joined without separator and untrimmed;
NULL when the element is missing and ``''`` when it is empty.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.session import ship_package

# Elements that never have content or an end tag in HTML.
VOID_TAGS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem", "meta",
    "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame", "image", "isindex",
    "nextid", "spacer",
])
# Elements whose text is code or markup, not visible text.
HIDDEN_TEXT_TAGS = frozenset(["script", "style", "template"])
# The start of a tag, looked for after a page's last ">".
UNFINISHED_TAG = re.compile(r"<(?:[a-zA-Z/!?]|\Z)")
# Pages are turned into Python strings so many at a time.
PAGES_AT_ONCE = 64


@dataclass(frozen=True)
class Selector:
    """An element test: tag name and, optionally, a class.

    With ``exact`` false the class must be one of the element's class tokens
    (never a prefix); with ``exact`` true the whole class attribute, as
    written, must equal ``cls``.  ``cls`` None accepts any element of the tag.
    """

    tag: str
    cls: str | None = None
    exact: bool = False

    def matches(self, node: "Node") -> bool:
        if node.tag != self.tag:
            return False
        if self.cls is None:
            return True
        if node.cls is None:
            return False
        if self.exact:
            return node.cls == self.cls
        return self.cls in node.cls.split()


@dataclass(frozen=True)
class Layout:
    """Where records sit in a page: blocks, cards inside blocks, and fields.

    ``block_fields`` are read once per block and copied onto its cards;
    ``card_fields`` list candidate selectors, the first existing one wins.
    """

    block: Selector
    card: Selector
    block_fields: tuple[tuple[str, Selector], ...] = ()
    card_fields: tuple[tuple[str, tuple[Selector, ...]], ...] = ()

    @property
    def field_names(self) -> list[str]:
        return [n for n, _ in self.block_fields] + [n for n, _ in self.card_fields]


def _div(cls: str) -> Selector:
    return Selector("div", cls)


# The timetable layout: day blocks, their date and weekday, and card fields.
TIMETABLE_LAYOUT = Layout(
    block=_div("PosterCatalogItem"),
    card=_div("PosterCatalogItem-card"),
    block_fields=(("date", _div("PosterCatalogItem-date")), ("day_of_week", _div("PosterCatalogItem-day"))),
    card_fields=(
        ("type", (_div("PosterCard-subtitle"),)),
        ("name", (_div("PosterCard-contentWrapper"),)),
        ("age", (_div("PosterCard-age"),)),
        ("time", (_div("PosterCard-time"),)),
        ("scene", (_div("PosterCard-sceneText"),)),
        ("tickets", (_div("PosterCard-tickets"),
                     Selector("button", "RoundedButton PosterCard-button isDisabled", exact=True),
                     Selector("button", "RoundedButton PosterCard-button isTransparentBlack", exact=True))),
        ("price", (_div("PosterCard-price"),)),
    ),
)


@dataclass(eq=False)
class Node:
    tag: str
    cls: str | None
    parent: "Node | None"
    children: list = field(default_factory=list)
    hidden: bool = False

    def text(self) -> str:
        """All descendant text outside hidden elements, in document order."""
        out: list[str] = []
        self._collect(out)
        return "".join(out)

    def _collect(self, out: list[str]) -> None:
        todo = [self]
        while todo:
            item = todo.pop()
            if isinstance(item, str):
                out.append(item)
            elif not item.hidden:
                todo.extend(reversed(item.children))

    def descendants(self):
        todo = list(reversed(self.children))
        while todo:
            item = todo.pop()
            if isinstance(item, Node):
                yield item
                todo.extend(reversed(item.children))

    def first(self, selector: Selector) -> "Node | None":
        for node in self.descendants():
            if selector.matches(node):
                return node
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", None, None)
        self.stack = [self.root]

    def _open(self, tag, attrs):
        cls = None
        for k, v in attrs:
            if k == "class":
                cls = v if v is not None else ""
                break
        parent = self.stack[-1]
        node = Node(tag, cls, parent, hidden=parent.hidden or tag in HIDDEN_TEXT_TAGS)
        parent.children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._open(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)

    def handle_endtag(self, tag):
        if tag in VOID_TAGS:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Node:
    """Parse a page leniently into a tree; never raises on malformed markup.

    A tag that a cut-off page ends in is dropped, so it never shows as text.
    """
    builder = _TreeBuilder()
    unfinished = UNFINISHED_TAG.search(html, html.rfind(">") + 1)
    builder.feed(html[:unfinished.start()] if unfinished else html)
    builder.close()
    return builder.root


def extract_records(html: str, layout: Layout = TIMETABLE_LAYOUT) -> tuple[int, list[dict]]:
    """Return (number of blocks, one dict of field texts per card).

    A card belongs to its nearest enclosing block, so nested blocks never
    count a card twice; cards outside every block are ignored.
    """
    root = parse_html(html)
    blocks = [n for n in root.descendants() if layout.block.matches(n)]
    block_set = set(map(id, blocks))
    block_values = {}
    for b in blocks:
        values = {}
        for name, sel in layout.block_fields:
            found = b.first(sel)
            values[name] = None if found is None else found.text()
        block_values[id(b)] = values
    records = []
    for node in root.descendants():
        if not layout.card.matches(node):
            continue
        owner = node.parent
        while owner is not None and id(owner) not in block_set:
            owner = owner.parent
        if owner is None:
            continue
        rec = dict(block_values[id(owner)])
        for name, candidates in layout.card_fields:
            found = None
            for sel in candidates:
                found = node.first(sel)
                if found is not None:
                    break
            rec[name] = None if found is None else found.text()
        records.append(rec)
    return len(blocks), records


def _parsed_schema(layout: Layout) -> T.StructType:
    card = T.StructType([T.StructField(n, T.StringType()) for n in layout.field_names])
    return T.StructType([
        T.StructField("page_id", T.LongType()), T.StructField("run_id", T.LongType()),
        T.StructField("venue_id", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html_complete", T.BooleanType()),
        T.StructField("day_blocks", T.LongType()), T.StructField("error", T.StringType()),
        T.StructField("cards", T.ArrayType(card)),
    ])


def parse_pages(pages: DataFrame, layout: Layout = TIMETABLE_LAYOUT) -> DataFrame:
    """Parse pages where they are read: one row per distinct page with its cards.

    Columns as :func:`parse_each`.  Pages are distinct by ``page_id``; repeats are
    dropped after parsing, so only the small parsed rows are shuffled.
    """
    return parse_each(pages, layout).dropDuplicates(["page_id"])


def parse_each(pages: DataFrame, layout: Layout = TIMETABLE_LAYOUT) -> DataFrame:
    """Parse every row of ``pages``, without a shuffle.

    Columns: page_id, run_id, venue_id, fetched_at, html_complete,
    day_blocks, error (NULL, 'no_html' or the parser's complaint), cards
    (array of field structs).
    """
    schema = _parsed_schema(layout)
    arrow_schema = pa.schema([
        pa.field("page_id", pa.int64()), pa.field("run_id", pa.int64()), pa.field("venue_id", pa.int64()),
        pa.field("fetched_at", pa.timestamp("us")), pa.field("html_complete", pa.bool_()),
        pa.field("day_blocks", pa.int64()), pa.field("error", pa.string()),
        pa.field("cards", pa.list_(pa.struct([pa.field(n, pa.string()) for n in layout.field_names]))),
    ])
    names = layout.field_names

    def parse_batches(batches):
        for batch in (b.slice(at, PAGES_AT_ONCE) for b in batches for at in range(0, b.num_rows, PAGES_AT_ONCE)):
            htmls = batch.column("html").to_pylist()
            blocks, errors, cards, complete = [], [], [], []
            for html in htmls:
                if html is None:
                    blocks.append(0), errors.append("no_html"), cards.append([]), complete.append(False)
                    continue
                complete.append(html.rstrip().lower().endswith("</html>"))
                try:
                    n_blocks, recs = extract_records(html, layout)
                    blocks.append(n_blocks), errors.append(None)
                    cards.append([{k: r.get(k) for k in names} for r in recs])
                except Exception as exc:
                    blocks.append(0), errors.append(f"{type(exc).__name__}: {exc}"), cards.append([])
            yield pa.RecordBatch.from_arrays([
                batch.column("page_id"), batch.column("run_id"), batch.column("venue_id"),
                batch.column("fetched_at").cast(pa.timestamp("us")),
                pa.array(complete, pa.bool_()), pa.array(blocks, pa.int64()), pa.array(errors, pa.string()),
                pa.array(cards, arrow_schema.field("cards").type),
            ], schema=arrow_schema)

    ship_package(pages.sparkSession)
    return (pages.select("page_id", "run_id", "venue_id", "fetched_at", "html")
            .mapInArrow(parse_batches, schema))


def page_cards(parsed: DataFrame, layout: Layout = TIMETABLE_LAYOUT) -> DataFrame:
    """One row per card: page identity, then the layout's fields."""
    return (parsed.select("page_id", "run_id", "venue_id", "fetched_at", F.explode("cards").alias("_c"))
            .select("page_id", "run_id", "venue_id", "fetched_at",
                    *[F.col("_c")[n].alias(n) for n in layout.field_names]))


def page_audit(parsed: DataFrame) -> DataFrame:
    """Per page: day blocks, cards, cards without name or tickets, complete."""
    return parsed.select(
        "page_id", "run_id", "venue_id", "day_blocks",
        F.size("cards").cast("long").alias("cards"),
        F.size(F.filter("cards", lambda c: c["name"].isNull())).cast("long").alias("cards_without_name"),
        F.size(F.filter("cards", lambda c: c["tickets"].isNull())).cast("long").alias("cards_without_tickets"),
        F.col("html_complete").alias("complete"))


def page_problems(parsed: DataFrame) -> DataFrame:
    """Pages that failed to parse or yielded no cards, for the job report."""
    return (parsed.where(F.col("error").isNotNull() | (F.size("cards") == 0))
            .select("page_id", "run_id", "venue_id",
                    F.coalesce(F.col("error"), F.lit("no_cards")).alias("problem")))


def custom_layout(block: str, card: str, field_tag: str, field_name: str = "field") -> Layout:
    """A layout of bare tags: any ``block`` element, ``card`` elements inside
    it and the card's first ``field_tag`` element."""
    return Layout(block=Selector(block), card=Selector(card),
                  card_fields=((field_name, (Selector(field_tag),)),))
