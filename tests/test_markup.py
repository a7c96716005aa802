"""Test row extraction from a single HTML page. All pages, including the malformed ones, are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matside.sources.markup import WHOLE_PAGE, page_rows
from tests.samples import (
    make_bout_row,
    make_profile_page,
    make_roster_page,
    make_roster_row,
)

HEADING = '<div class="row mt-1"><h2>{}</h2></div>'
TABLE = f'<div class="row"><table class="table">{make_bout_row()}</table></div>'
FRAGMENTS = [
    *"<>/\"'=& ",
    "<td>",
    "</td>",
    "</div>",
    "<a href",
    "<!--",
    "<script>",
    HEADING,
    TABLE,
]


def extract_headings(html):
    return [heading for _, heading, *_ in page_rows("profile", html)]


def test_extracts_team_links_only_from_table_cells():
    html = """<a href="/team/5/outside/profile"></a><script>"<td><a href='/team/0/script/profile'>"</script>
              <table><tr><TD><b><A title="a > b" HREF=/team/7/a&amp;m/profile>x</A></b></TD>
              <td><a href='/team/6/hill/schedule'></a><a></a><!-- <a href="/team/9/comment/profile"> --></td>
              </tr></table>"""
    assert [row[-1] for row in page_rows("rankings", html)] == ["/team/7/a&m/profile"]


def test_heading_applies_only_to_next_sibling_row():
    assert extract_headings(
        HEADING.format("2025") + HEADING.format("2024") + "<hr><div></div>" + TABLE
    ) == ["2024"]
    assert extract_headings(f"<section>{HEADING.format('2024')}</section>{TABLE}") == []
    assert (
        extract_headings(HEADING.format("2024") + '<div class="row"></div>' + TABLE)
        == []
    )


def test_css_classes_match_as_whole_tokens():
    assert (
        extract_headings(HEADING.format("2024").replace("mt-1", "mt-10") + TABLE) == []
    )
    assert extract_headings(
        HEADING.format("2024").replace("row mt-1", "mt-1\n wide row") + TABLE
    ) == ["2024"]


def test_cell_text_concatenates_all_descendants():
    html = make_profile_page(
        1, {2024: [make_bout_row(score="6<br>-<span/><i>1 &lt; 2 < 3</i><!-- x -->")]}
    )["html"]
    assert page_rows("profile", html)[0][2][8] == "6-1 < 2 < 3"


def test_omitted_end_tags_do_not_affect_parsed_rows():
    html = make_profile_page(1, {2024: [make_bout_row(), make_bout_row(score="3-2")]})[
        "html"
    ]
    assert page_rows(
        "profile", html.replace("</td>", "").replace("</tr>", "")
    ) == page_rows("profile", html)


@pytest.mark.parametrize(
    "damage", [("tbody", "thead"), ('id="roster"', 'id="recruits"'), ("table-sm", "")]
)
def test_flags_roster_page_with_missing_table(damage):
    html = make_roster_page(2024, "7/lake", make_roster_row(1, "Ash, Ann"))["html"]
    assert [row[0] for row in page_rows("roster", html)] == [0, 1]
    assert [row[0] for row in page_rows("roster", html.replace(*damage))] == [
        WHOLE_PAGE
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_does_not_raise(fragments):
    for kind in ("rankings", "roster", "profile"):
        page_rows(kind, "".join(fragments))


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<script ", "<p>", "<p></b>"]
)
def test_parses_unclosed_markup_in_linear_time(piece):
    start_time = time.process_time()
    page_rows("profile", piece * 100_000)
    assert time.process_time() - start_time < 10
