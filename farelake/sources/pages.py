"""Offer cards from captured search-result pages.

Each page's markup is parsed once, on the executors, by a small streaming
HTML parser from the standard library inside ``mapInArrow``: pages are
independent, so the work is spread over tasks with no shuffle. The parser only
finds cards and copies out the raw text of their four fields; turning that
text into clock times and fares is done afterwards with Spark expressions.

A card is a ``div`` whose classes include the card class. Inside it:

- departure / arrival: a ``span`` whose ``aria-label`` starts with the
  departure / arrival prefix;
- airline: a ``span`` directly under an element carrying all airline classes;
- price: a ``span`` directly under an element carrying all price classes.

A field is the text content of its first match in document order, nested
elements included and entities decoded; a missing element gives NULL. Script,
style and comment contents are never parsed as markup.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's code inside the serialized functions, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class CardSelectors:
    """Where a result page keeps an offer card and its fields."""

    card_class: str = "yR1fYc"
    departure_label: str = "Departure time:"
    arrival_label: str = "Arrival time:"
    airline_classes: tuple[str, ...] = ("sSHqwe", "tPgKwe", "ogfYpf")
    price_classes: tuple[str, ...] = ("YMlIz", "FpEdX")


DEFAULT_SELECTORS = CardSelectors()

FIELDS = ("departure", "arrival", "airline", "price")

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))

# Pages whose cards a Python worker holds together, however many pages a batch has.
PAGES_AT_ONCE = 100

CARD_TYPE = T.StructType(
    [
        T.StructField("card_pos", T.IntegerType(), False),
        *[T.StructField(f"{f}_text", T.StringType(), True) for f in FIELDS],
    ]
)


class TolerantParser(HTMLParser):
    """A parser that passes over unknown marked sections such as ``<![if IE]>``, as browsers do.

    The standard parser ends with an error there.
    """

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)


class _Element(NamedTuple):
    """What a start tag means for the cards."""

    tag: str
    is_card: bool
    field: str | None  # the field that its own label names
    inner: str | None  # the field that a span directly inside holds


def _element(tag: str, classes: str | None, label: str | None, sel: CardSelectors) -> _Element:
    names, label = frozenset((classes or "").split()), label or ""
    field = inner = None
    if tag == "span":
        if label.startswith(sel.departure_label):
            field = "departure_text"
        elif label.startswith(sel.arrival_label):
            field = "arrival_text"
    if names.issuperset(sel.airline_classes):
        inner = "airline_text"
    elif names.issuperset(sel.price_classes):
        inner = "price_text"
    return _Element(tag, tag == "div" and sel.card_class in names, field, inner)


class _Cards:
    """Collects the cards while a page's tags and texts pass by in order."""

    def __init__(self, sel: CardSelectors):
        self.outside = _element("", None, None, sel)
        self.stack: list[_Element] = []
        self.found: list[dict] = []
        self.open_cards: list[tuple[int, dict]] = []  # (stack depth, card)
        self.captures: list[tuple[int, dict, str, list[str]]] = []  # (depth, card, field, parts)
        self.raw_depth = 0

    def start(self, element: _Element) -> None:
        tag = element.tag
        if self.raw_depth or tag in VOID_ELEMENTS:
            return
        parent = self.stack[-1] if self.stack else self.outside
        self.stack.append(element)
        if tag in RAW_TEXT_ELEMENTS:
            self.raw_depth = len(self.stack)
        elif element.is_card:
            card = {"card_pos": len(self.found) + 1, **{f"{f}_text": None for f in FIELDS}}
            self.found.append(card)
            self.open_cards.append((len(self.stack), card))
        elif tag == "span" and self.open_cards:
            field = element.field or parent.inner
            if field is None:
                return
            for _, card in self.open_cards:
                if card[field] is None and not any(c is card and f == field for _, c, f, _ in self.captures):
                    self.captures.append((len(self.stack), card, field, []))

    def end(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                self.close_to(i + 1)
                return
        # An end tag with no open element of that name is ignored.

    def close_to(self, depth: int) -> None:
        while len(self.stack) >= depth:
            d = len(self.stack)
            if self.raw_depth == d:
                self.raw_depth = 0
            if self.captures:
                for cap in self.captures:
                    if cap[0] == d:
                        cap[1][cap[2]] = "".join(cap[3])
                self.captures = [c for c in self.captures if c[0] != d]
            if self.open_cards and self.open_cards[-1][0] == d:
                self.open_cards.pop()
            self.stack.pop()

    def text(self, data: str) -> None:
        if not self.raw_depth:
            for cap in self.captures:
                cap[3].append(data)


class _CardParser(TolerantParser):
    """Reads markup of every kind."""

    def __init__(self, sel: CardSelectors):
        super().__init__(convert_charrefs=True)
        self.sel = sel
        self.cards = _Cards(sel)

    def handle_starttag(self, tag, attrs):
        attr = dict(attrs)
        self.cards.start(_element(tag, attr.get("class"), attr.get("aria-label"), self.sel))

    def handle_startendtag(self, tag, attrs):
        # A self-closed element has no content: it can open nothing.
        if tag not in VOID_ELEMENTS and not self.cards.raw_depth:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.cards.end(tag)

    def handle_data(self, data):
        self.cards.text(data)


# Plain markup, between "<" and ">". Captured pages rarely hold anything else.
PLAIN_START = re.compile(r"""([a-zA-Z][a-zA-Z0-9]*)(?:[ \n]+[a-zA-Z][a-zA-Z0-9-]*(?:="[^"]*"|='[^']*')?)*[ \n]*/?""")
PLAIN_ATTRIBUTE = re.compile(r"""[ \n]([a-zA-Z][a-zA-Z0-9-]*)(?:="([^"]*)"|='([^']*)')?""")
PLAIN_END = re.compile(r"/([a-zA-Z][a-zA-Z0-9]*)")
COMMENT_END = re.compile(r"--\s*>")


def _plain_element(markup: str, sel: CardSelectors) -> _Element | None:
    """The element of a start tag in plain markup, else None."""
    match = PLAIN_START.fullmatch(markup)
    if match is None:
        return None
    values = {name.lower(): unescape(one or other) for name, one, other in PLAIN_ATTRIBUTE.findall(markup, match.end(1))}
    return _element(match[1].lower(), values.get("class"), values.get("aria-label"), sel)


def _plain_cards(html: str, sel: CardSelectors) -> list[dict] | None:
    """The cards of a page in plain markup, several times faster than :class:`_CardParser`, else None.

    Most tags of a page are repeated letter by letter, so each different one is read once.
    """
    cards, starts, ends = _Cards(sel), {}, {}
    inside = None  # the comment or raw text element that goes on
    for part in html.split("<")[1:]:
        markup, closed, text = part.partition(">")
        if inside == "!--" or (inside is None and part.startswith("!--")):
            match = COMMENT_END.search(part, 0 if inside else 3)
            inside = None if match else "!--"
            if match and match.end() < len(part):
                cards.text(unescape(part[match.end():]))
            continue
        if inside is not None:
            if not closed or markup.lower() != f"/{inside}":
                if markup.startswith("/") and markup[1:].strip().lower().startswith(inside):
                    return None
                continue
            inside = None
        if not closed:
            return None
        if markup.startswith("/"):
            tag = ends.get(markup)
            if tag is None:
                match = PLAIN_END.fullmatch(markup)
                if match is None:
                    return None
                tag = ends[markup] = match[1].lower()
            cards.end(tag)
        elif markup[:8].lower() != "!doctype":
            element = starts.get(markup)
            if element is None:
                element = starts[markup] = _plain_element(markup, sel)
                if element is None:
                    return None
            cards.start(element)
            if markup.endswith("/"):
                # A self-closed element has no content.
                cards.end(element.tag)
            elif element.tag in RAW_TEXT_ELEMENTS:
                inside = element.tag
                continue
        if text and cards.captures:
            cards.text(unescape(text))
    if inside is not None:
        return None
    cards.close_to(1)
    return cards.found


def parse_cards(html: str | None, sel: CardSelectors = DEFAULT_SELECTORS) -> list[dict]:
    """All offer cards of one page, in document order, with their raw field texts."""
    if not html or sel.card_class not in html:
        # Without the card class anywhere in the markup no card can exist.
        return []
    cards = _plain_cards(html, sel)
    if cards is None:
        parser = _CardParser(sel)
        parser.feed(html)
        parser.close()
        parser.cards.close_to(1)
        cards = parser.cards.found
    return cards


def page_fault(html: str | None) -> str | None:
    """``cut_short`` when the capture ends before the page does."""
    return None if (html or "").rstrip()[-len("</html>") :].lower() == "</html>" else "cut_short"


def checked_cards(html: str | None, sel: CardSelectors = DEFAULT_SELECTORS) -> tuple[list[dict], str | None]:
    """The page's cards and its fault. A page that can't be parsed has no cards and is ``unreadable``."""
    try:
        return parse_cards(html, sel), page_fault(html)
    except Exception as error:
        return [], f"unreadable: {type(error).__name__}"


def _arrow_card_type() -> pa.DataType:
    return pa.list_(
        pa.struct(
            [pa.field("card_pos", pa.int32(), nullable=False)]
            + [pa.field(f"{f}_text", pa.string()) for f in FIELDS]
        )
    )


def parsed_batches(
    batches: Iterator[pa.RecordBatch], keep: list[str], sel: CardSelectors = DEFAULT_SELECTORS
) -> Iterator[pa.RecordBatch]:
    """Columns ``keep``, the cards and the fault of every page, at most ``PAGES_AT_ONCE`` pages at a time."""
    card_type = _arrow_card_type()
    for whole in batches:
        for start in range(0, whole.num_rows, PAGES_AT_ONCE):
            batch = whole.slice(start, PAGES_AT_ONCE)
            checked = [checked_cards(html.as_py(), sel) for html in batch.column("html")]
            cards = pa.array([found for found, _ in checked], type=card_type)
            faults = pa.array([fault for _, fault in checked], type=pa.string())
            cols = [batch.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays([*cols, cards, faults], names=[*keep, "cards", "fault"])


def page_cards(pages: DataFrame, sel: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """One row per page: its columns other than ``html``, ``cards`` (an array of cards) and ``fault``.

    Pages without cards keep their row with an empty array, so per-page counts
    need no join back to the pages. ``fault`` is NULL for a whole page, else ``cut_short``
    (its cards are still listed) or ``unreadable``: a page never ends the job.
    """
    keep = [c for c in pages.columns if c != "html"]
    out_schema = T.StructType(
        [f for f in pages.schema.fields if f.name != "html"]
        + [T.StructField("cards", T.ArrayType(CARD_TYPE, False), False), T.StructField("fault", T.StringType())]
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return parsed_batches(batches, keep, sel)

    return pages.mapInArrow(parse_batches, out_schema)
