"""Extract table rows from a captured page's HTML. This is the only step that needs an element tree.

No cleaning or validation happens here: the raw text is returned to Spark, where
:mod:`matside.operators.extract` applies the rules as column expressions.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import islice
from xml.etree.ElementTree import Element, TreeBuilder

# position, heading, cell texts, link text, link href
PageRow = tuple[int, str | None, list[str] | None, str | None, str | None]

# Sentinel position for a row that represents the whole page.
WHOLE_PAGE = -1

# CSS classes that identify the roster table and a profile's season heading.
ROSTER_TABLE_CLASSES = ("table", "table-sm", "table-hover", "table-striped")
SEASON_BLOCK_CLASSES = ("row", "mt-1")

# A bout row has exactly this many cells. For roster rows, only the first two cells are used.
BOUT_CELLS = 9

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# HTML lets a page omit the end tag of a cell or row before the next one in the same table.
_IMPLIED_ENDS = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
_SELF_CLOSING = frozenset(("/", " /", '"/', "'/"))
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | script(?=[\s/>]).*?(?:</script\s*>|\Z)
           | style(?=[\s/>]).*?(?:</style\s*>|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^=>]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+) (?:>|\Z)
           | [!?][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CLASS_NAME = re.compile(r"\S+", re.ASCII)


def _parse_html(html: str) -> Element:
    """Parse HTML into an element tree, skipping comments and scripts. Attributes are parsed lazily."""
    builder = TreeBuilder()
    open_tags = [""]
    open_counts = defaultdict(int)

    def close_element(name: str) -> None:
        """Close an element and any unclosed descendants."""
        while (closed_tag := builder.end(open_tags.pop()).tag) != name:
            open_counts[closed_tag] -= 1
        open_counts[name] -= 1

    builder.start("", {})
    tokens = _MARKUP.split(html)
    for tag, attributes, text in zip(tokens[1::3], tokens[2::3], tokens[3::3]):
        if tag and (tag := tag.lower()) not in _VOID_TAGS:
            name = tag.lstrip("/")
            if name == tag:
                tags_to_close = _IMPLIED_ENDS.get(name)
                if tags_to_close and sum(open_counts[t] for t in tags_to_close) >= max(
                    open_counts["table"], 1
                ):
                    close_element(
                        next(t for t in reversed(open_tags) if t in tags_to_close)
                    )
                builder.start(name, {"raw": attributes})
                open_tags.append(name)
                open_counts[name] += 1
            if open_counts[name] and (name != tag or attributes[-2:] in _SELF_CLOSING):
                close_element(name)
        if text:
            builder.data(unescape(text))
    for name in reversed(open_tags):
        builder.end(name)
    return builder.close()


def _get_attribute(element: Element, attribute_name: str) -> str | None:
    for name, *values in _ATTRIBUTE.findall(element.get("raw")):
        if name.lower() == attribute_name:
            return unescape("".join(values))
    return None


def _has_classes(element: Element, *classes: str) -> bool:
    return set(classes) <= set(
        _CLASS_NAME.findall(_get_attribute(element, "class") or "")
    )


def _get_text(element: Element) -> str:
    return "".join(element.itertext())


def _extract_rankings_rows(page: Element) -> Iterator[PageRow]:
    links = dict.fromkeys(link for cell in page.iter("td") for link in cell.iter("a"))
    hrefs = (_get_attribute(link, "href") or "" for link in links)
    team_hrefs = (
        href for href in hrefs if href.startswith("/team/") and "/profile" in href
    )
    return (
        (position, None, None, None, href) for position, href in enumerate(team_hrefs)
    )


def _extract_roster_rows(page: Element) -> Iterator[PageRow]:
    panes = (div for div in page.iter("div") if _get_attribute(div, "id") == "roster")
    tables = (table for pane in panes for table in pane.iter("table"))
    body = next(
        (
            table.find(".//tbody")
            for table in tables
            if _has_classes(table, *ROSTER_TABLE_CLASSES)
        ),
        None,
    )
    if body is None:
        yield WHOLE_PAGE, None, None, None, None
        return
    for position, row in enumerate(body.iter("tr")):
        cells = list(islice(row.iter("td"), 2))
        links = (
            (_get_text(link), _get_attribute(link, "href"))
            for cell in cells[1:]
            for link in cell.iter("a")
        )
        text, href = next((link for link in links if link[1] is not None), (None, None))
        yield position, None, [_get_text(cell) for cell in cells], text, href


def _find_season_tables(page: Element) -> Iterator[tuple[str, Element]]:
    layout_rows = dict.fromkeys(
        div for div in page.iter("div") if _has_classes(div, "row")
    )
    next_sibling = {}
    for parent in page.iterfind(".//div/.."):
        siblings = [child for child in parent if child in layout_rows]
        next_sibling.update(zip(siblings, siblings[1:]))
    for block in layout_rows:
        if block in next_sibling and _has_classes(block, *SEASON_BLOCK_CLASSES):
            heading = block.find(".//h2")
            table = next(
                (
                    table
                    for table in next_sibling[block].iter("table")
                    if _has_classes(table, "table")
                ),
                None,
            )
            if heading is not None and table is not None:
                yield _get_text(heading), table


def _extract_profile_rows(page: Element) -> Iterator[PageRow]:
    position = 0
    for heading, table in _find_season_tables(page):
        for row in table.iter("tr"):
            cells = list(islice(row.iter("td"), BOUT_CELLS + 1))
            if (
                len(cells) == BOUT_CELLS
                and (link := next(cells[1].iter("a"), None)) is not None
            ):
                yield position, heading, [_get_text(cell) for cell in cells], _get_text(
                    link
                ), _get_attribute(link, "href")
                position += 1


_ROW_FINDERS = {
    "rankings": _extract_rankings_rows,
    "roster": _extract_roster_rows,
    "profile": _extract_profile_rows,
}


def page_rows(kind: str, html: str | None) -> list[PageRow]:
    """Return a page's team links, roster rows or bout rows, or one ``WHOLE_PAGE`` row if the page is unusable."""
    if not html:
        return [(WHOLE_PAGE, None, None, None, None)]
    return list(_ROW_FINDERS[kind](_parse_html(html)))
