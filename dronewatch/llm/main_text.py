"""The main text of web pages, by the distribution of text over lines.

Markup is stripped from a page, which leaves lines of text (one per block
element) and empty lines where menus, headers, footers, side columns,
notices, adverts, forms, comments and scripts stood. Summing the lengths of text
outside links over a sliding window of lines gives a curve: it surges where an
article begins and dives where it ends, at a removed part or at a menu that no
name gives away. Text between a surge and its dive is one stretch.
The stretch with most text is the article. All other text in the same
article element, or else in the same content container, belongs to it too,
however short; stretches outside belong to it when they are of similar weight
and not made of links.

A null or empty page has no text. Pages are handled one by one, so repeated
rows and ids need no care; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Set

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dronewatch.llm.pieces import in_parts, texts_of

#: Lines summed at a time.
WINDOW = 3
#: Empty lines that stand for a removed part, so that no window spans it.
GAP = WINDOW
#: Least text of a stretch outside the article's container, as a share of the largest one's, to count as part of it.
ALSO = 0.2

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCK = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure
h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead title tr ul""".split())
_STARTS_BLOCK = _BLOCK | frozenset("aside dialog footer form header menu nav search".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CELLS, _ROWS = frozenset(["td", "th"]), frozenset(["td", "th", "tr", "caption", "colgroup"])
_ROW_GROUPS = _ROWS | {"thead", "tbody", "tfoot"}
#: What tags inside a table, a cell or an item leave open around it.
_AROUND_ROWS = frozenset(["html", "table"])
_AROUND_CELLS = _AROUND_ROWS | {"caption", "td", "th"}
_AROUND_ITEMS = (_STARTS_BLOCK | _AROUND_CELLS) - {"address", "div", "p"}
#: By start tag: the open elements that end there without an end tag, and what stays open around them.
_ENDS = {
    "li": (frozenset(["li"]), _AROUND_ITEMS),
    **dict.fromkeys(["dt", "dd"], (frozenset(["dt", "dd"]), _AROUND_ITEMS)),
    **dict.fromkeys(_CELLS, (_CELLS, _AROUND_ROWS)),
    "tr": (_ROWS, _AROUND_ROWS),
    **dict.fromkeys(["thead", "tbody", "tfoot"], (_ROW_GROUPS, _AROUND_ROWS)),
    **dict.fromkeys(["rt", "rp"], (frozenset(["rt", "rp"]), _AROUND_CELLS | {"ruby"})),
    **{t: (frozenset([t]), _AROUND_CELLS) for t in ("a", "button", "option")},
}
_CODE = frozenset("script style textarea".split())
_RAW = frozenset("script style noscript template textarea title iframe svg math canvas".split())
_DROPPED = frozenset("nav header footer aside form button select dialog menu head object video audio".split())
_DROPPED_NAME = re.compile(
    r"(^|[\s_-])(ads?|adverts?|advert(isement|ising)|banner|breadcrumbs?|comments?|replies|cookies?|consent|disclaimer|"
    r"footer|header|masthead|login|signup|menu|nav|navbar|navigation|newsletter|notices?|alert|modal|overlay|popup|"
    r"pager|pagination|promo|promoted|related|share|sharing|sidebar|side(?=$|[\s_]|-(?:bar|column|menu|nav|panel))|social|sponsor(ed)?|subscribe|subscription|"
    r"tags|toolbar|widgets?|disqus)($|[\s_-])", re.IGNORECASE)
_CONTENT_NAME = re.compile(r"(^|[\s_-])(content|article|story|post|entry)($|[\s_-])", re.IGNORECASE)
_DROPPED_ROLE = frozenset("navigation banner contentinfo complementary search form alert dialog menu".split())
_TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.DOTALL)
#: For pages with a tag that never ends: no tag goes on past the next one, so each is read once.
_SHORT_TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([A-Za-z][^\s/<>]*)((?:[^<>\"']|\"[^\"<>]*\"|'[^'<>]*'|[\"'])*+)(?:>|(?=<)|$)|<[!?][^<>]*>?",
                        re.DOTALL)
_TAG_START = re.compile(r"<[!?/A-Za-z]")
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_TELLING = frozenset(["class", "id", "role", "hidden", "aria-hidden"])
_SPACE = re.compile(r"\s+")


def _attributes(written: str) -> list[tuple[str, str]]:
    """Names and values of the attributes that tell what an element is for."""
    return [(name.lower(), "".join(value)) for name, *value in _ATTRIBUTE.findall(written) if name.lower() in _TELLING]


def _next_tag(page: str, at: int, pattern: re.Pattern) -> tuple[re.Match | None, re.Pattern]:
    """The next tag, and the pattern to go on with."""
    while start := _TAG_START.search(page, at):
        found = pattern.match(page, start.start())
        if not found and pattern is _TAG:
            pattern, found = _SHORT_TAG, _SHORT_TAG.match(page, start.start())
        if found:
            return found, pattern
        at = start.end()
    return None, pattern


def _is_dropped(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in _DROPPED and not (tag == "header" and inside_article):
        return True
    if tag in ("body", "html", "main", "article") or "=" not in attributes and "hidden" not in attributes:
        return False
    for name, said in _attributes(attributes):
        if name == "hidden" or name == "aria-hidden" and said == "true":
            return True
        if name == "role" and said.lower() in _DROPPED_ROLE:
            return True
        named = _DROPPED_NAME.search(said) if name != "role" else None
        if named and not (inside_article and named[2].lower() == "header"):  # an article's own heading
            return True
    return False


def _is_content(tag: str, attributes: str) -> bool:
    if tag == "main":
        return True
    if tag not in _BLOCK or tag in ("body", "html") or "=" not in attributes:
        return False
    return any(said.lower() == "main" if name == "role" else name in ("class", "id") and _CONTENT_NAME.search(said)
               for name, said in _attributes(attributes))


class OpenElements:
    """The elements around a place in a page, ended as HTML ends them, with or without an end tag."""

    def __init__(self) -> None:
        self.tags: list[str] = []
        #: For each of `tags`, the outermost article around it (above 0), else content container (below 0), else 0.
        self.homes: list[int] = []
        #: Place of the dropped element in `tags`, if inside one.
        self.dropped: int | None = None

    def add(self, tag: str, home: int) -> None:
        """Open an element; `home` is what it is called if it is the outermost article or content container."""
        outer = self.homes[-1] if self.homes else 0
        self.tags.append(tag)
        self.homes.append(home if home > 0 >= outer or not outer else outer)

    def start(self, tag: str) -> None:
        """End what a start tag ends."""
        if tag in _STARTS_BLOCK:
            self._close(self._find({"p"}, _AROUND_CELLS | {"button"}))
        if tag in _ENDS:
            self._close(self._find(*_ENDS[tag], outermost=True))
        elif tag in _HEADINGS and self.tags and self.tags[-1] in _HEADINGS:
            self._close(len(self.tags) - 1)

    def end(self, tag: str) -> None:
        """End the nearest element of an end tag, and what is open inside it."""
        names = _HEADINGS if tag in _HEADINGS else {tag}
        around = _AROUND_ROWS if tag == "table" or tag in _ROW_GROUPS else _AROUND_CELLS
        at = self._find(names, around | {"ol", "ul"} if tag == "li" else around | {"button"} if tag == "p" else around)
        if at is not None and tag not in _STARTS_BLOCK and not _STARTS_BLOCK.isdisjoint(self.tags[at:]):
            del self.tags[at], self.homes[at]  # blocks outlast an inline element that ends inside them
            if self.dropped is not None and at <= self.dropped:
                self.dropped = self.dropped - 1 if at < self.dropped else None
        else:
            self._close(at)

    def _find(self, names: Set[str], around: Set[str], outermost: bool = False) -> int | None:
        found = None
        if names.isdisjoint(self.tags):
            return None
        for i in range(len(self.tags) - 1, -1, -1):
            if self.tags[i] in names:
                found = i
                if not outermost:
                    break
            elif self.tags[i] in around:
                break
        return found

    def _close(self, at: int | None) -> None:
        if at is not None:
            del self.tags[at:], self.homes[at:]
            if self.dropped is not None and at <= self.dropped:
                self.dropped = None


def lines_of(page: str) -> list[tuple[str, int, int]]:
    """Text lines of a page, how many of their characters are links, and their article or content container (0: none).

    ("", 0, 0) stands where a part was removed. A headline is text even if it is a link.
    """
    lines: list[tuple[str, int, int]] = []
    text: list[str] = []
    linked: list[str] = []
    in_link = False
    around = OpenElements()
    at = home = 0
    pattern = _TAG

    def close_line() -> None:
        if text:
            line = _SPACE.sub(" ", html.unescape("".join(text))).strip()
            if line:
                lines.append((line, len(_SPACE.sub(" ", html.unescape("".join(linked))).strip()), home))
            text.clear()
            linked.clear()

    while at < len(page):
        m, pattern = _next_tag(page, at, pattern)
        piece = page[at:m.start() if m else None]
        if piece and around.dropped is None:
            text.append(piece)
            home = around.homes[-1] if around.homes else 0
            if in_link and "h1" not in around.tags:
                linked.append(piece)
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        closing, tag = bool(m[1]), m[2].lower()
        if not closing and tag in (_RAW if around.dropped is None else _CODE):
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            if tag == "title":
                close_line()
            continue
        opens = not closing and tag not in _VOID and not m[3].endswith("/")
        if closing:
            around.end(tag)
        else:
            around.start(tag)
        inside_article = "article" in around.tags or bool(around.homes and around.homes[-1])
        if opens:
            around.add(tag, m.end() if tag == "article" else -m.end() if _is_content(tag, m[3]) else 0)
        if around.dropped is not None:
            continue
        if opens and _is_dropped(tag, m[3], inside_article):
            close_line()
            lines += [("", 0, 0)] * GAP
            around.dropped = len(around.tags) - 1
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            text.append(" ")
        elif tag in _BLOCK:
            close_line()
    close_line()
    return lines


def menus(lines: list[tuple[str, int, int]]) -> np.ndarray:
    """For each line, whether it lies in a window of text lines that are links throughout.

    Fewer such lines in a row are no menu: a headline or a source may be a link.
    """
    found = np.zeros(len(lines), bool)
    if len(lines) >= WINDOW:
        # A removed part counts as text here, so that windows end at it.
        plain = np.array([max(0, len(t) - linked) if t else 1 for t, linked, _ in lines], np.int64)
        links = np.flatnonzero(np.convolve(plain, np.ones(WINDOW, np.int64), "valid") == 0)
        for i in range(WINDOW):
            found[links + i] = True
    return found


def stretches(sizes: np.ndarray) -> list[tuple[int, int]]:
    """First and past-the-end line of every stretch between a surge and a dive of the windows' sums."""
    if not len(sizes):
        return []
    sums = np.convolve(sizes, np.ones(WINDOW, np.int64))[WINDOW - 1:]  # of each line and those after it
    rises = (sizes > 0) & (np.concatenate([[0], np.convolve(sizes, np.ones(WINDOW, np.int64))])[:len(sizes)] == 0)
    starts = np.flatnonzero(rises)
    dives = np.flatnonzero((sizes > 0) & (np.concatenate([sums[1:], [0]]) == 0)) + 1
    return list(zip(starts.tolist(), dives.tolist()))


def main_text(page: str) -> str:
    """The article's blocks, joined by empty lines."""
    lines = lines_of(page)
    menu = menus(lines)
    found = stretches(np.where(menu, 0, np.array([len(t) for t, _, _ in lines], np.int64)))
    plain = [sum(len(t) - linked for t, linked, _ in lines[a:b]) for a, b in found]
    full = [sum(len(t) for t, _, _ in lines[a:b]) for a, b in found]
    most = max(plain, default=0)
    if not most:
        return ""
    weights: Counter[int] = Counter()
    first, end = found[plain.index(most)]
    for t, linked, home in lines[first:end]:
        weights[home] += len(t) - linked
    main = weights.most_common(1)[0][0]
    # Lists of links inside the article's container are part of it.
    kept = menu & np.array([main != 0 and home == main for _, _, home in lines])
    for (a, b), n, f in zip(found, plain, full):
        if main and any(t and home == main for t, _, home in lines[a:b]) or n and n >= ALSO * most and 2 * n >= f:
            kept[a:b] = True
    return "\n\n".join(lines[i][0] for i in np.flatnonzero(kept) if lines[i][0])


def extract(pages: DataFrame, html_column: str = "html", column: str = "text") -> DataFrame:
    """All columns of `pages` but the markup, and the main text of each page in a new column."""
    others = [c for c in pages.columns if c != html_column]
    chosen = pages.select(*(pages[f"`{c}`"] for c in [*others, html_column])).toDF(
        *(f"c{i}" for i in range(len(others))), "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "html"):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(map(main_text, texts_of(batch, "html")),
                                                                          pa.string())],
                                             names=[*batch.schema.names[:-1], "text"])

    kinds = chosen.drop("html").schema
    schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in kinds) + "text string"
    return chosen.mapInArrow(run, schema).toDF(*others, column)
