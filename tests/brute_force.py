"""Naive pure-Python reference implementations of what SQL cannot express: parsing and iterative algorithms."""

import csv
import io
import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from urllib.parse import urlsplit

from matside.schemas import CSV_HEADER, MATCH_COLUMNS
from tests.compare import Row

ID = "[0-9]{1,18}"
YEAR = "[0-9]{4}"


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def has(self, tag, *classes):
        return self.tag == tag and set(classes) <= set(
            (self.attributes.get("class") or "").split()
        )

    def all(self, tag, *classes):
        found = []
        for child in self.children:
            if isinstance(child, Node):
                found += [child] * child.has(tag, *classes) + child.all(tag, *classes)
        return found

    def raw_text(self):
        return "".join(
            child if isinstance(child, str) else child.raw_text()
            for child in self.children
        )

    def text(self):
        return self.raw_text().strip()


class Document(HTMLParser):
    """A DOM tree built with the standard library's HTML parser, which the code under test does not use."""

    def __init__(self, html):
        super().__init__()
        self.root = self.current = Node("", [], None)
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs, self.current)
        self.current.children.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta", "wbr"):
            self.current = node

    def handle_endtag(self, tag):
        if self.current.tag == tag:
            self.current = self.current.parent

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(data)


def _parse_wrestler_link(href):
    segments = (href or "").strip("/").split("/")
    identifier, slug, *_ = [*segments[3 if "season" in segments else 1 :], None, None]
    return int(identifier) if re.fullmatch(ID, identifier or "") else None, slug


def _normalize_name(name):
    last, comma, first = name.partition(",")
    return f"{first.strip()} {last.strip()}" if comma else name


class Crawl:
    """The teams, rosters, bouts and rejected records parsed from a list of crawled pages."""

    def __init__(self, pages: list[Row]):
        self.teams = set()
        self.roster_pages = set()
        self.profiles = set()
        self.rosters = []
        self.cells = []
        self.bouts = []
        self.rejects = []
        for page in pages:
            url = page["url"]
            path = urlsplit(page["url"]).path
            roster_match = re.fullmatch(
                f"/season/({YEAR})/team/({ID})/([^/]+)/profile", path
            )
            profile_match = re.fullmatch(f"/wrestler/({ID})/[^/]+/profile", path)
            if not (roster_match or profile_match or path == "/d1/rankings/dual"):
                continue
            if not page["html"]:
                self._reject(url, -1, "empty_page")
            elif roster_match:
                self._read_roster(
                    url,
                    Document(page["html"]).root,
                    int(roster_match[1]),
                    int(roster_match[2]),
                    roster_match[3],
                )
            elif profile_match:
                self._read_profile(
                    url, Document(page["html"]).root, int(profile_match[1])
                )
            else:
                self._read_rankings(url, Document(page["html"]).root)

    def _reject(self, url, position, reason):
        self.rejects.append({"url": url, "position": position, "reason": reason})

    def _read_rankings(self, url, page):
        cell_links = {link for cell in page.all("td") for link in cell.all("a")}
        hrefs = [
            link.attributes.get("href") or ""
            for link in page.all("a")
            if link in cell_links
        ]
        for position, href in enumerate(
            href for href in hrefs if re.match("/team(/.*)?/profile", href)
        ):
            parts = href.split("/")
            if re.fullmatch(ID, parts[2]):
                self.teams.add((int(parts[2]), parts[3]))
            else:
                self._reject(url, position, "bad_team_id")

    def _read_roster(self, url, page, season, team_id, team_slug):
        self.roster_pages.add((team_id, season))
        panes = [div for div in page.all("div") if div.attributes.get("id") == "roster"]
        classes = ("table", "table-sm", "table-hover", "table-striped")
        tables = [table for pane in panes for table in pane.all("table", *classes)]
        if not tables or not tables[0].all("tbody"):
            self._reject(url, -1, "no_roster_table")
            return
        for position, row in list(enumerate(tables[0].all("tbody")[0].all("tr")))[1:]:
            cells = row.all("td")
            links = [
                link
                for cell in cells[1:2]
                for link in cell.all("a")
                if "href" in link.attributes
            ]
            if len(cells) == 1:
                self._reject(url, position, "short_row")
            if not links:
                continue
            wrestler_id, slug = _parse_wrestler_link(links[0].attributes["href"])
            name = links[0].text()
            if wrestler_id is None or slug is None:
                self._reject(url, position, "bad_wrestler_link")
                continue
            if ranked_name_match := re.fullmatch(r"#\d+\s([^,]+,.+)", name, re.DOTALL):
                name = _normalize_name(ranked_name_match[1])
            team = {"season": season, "team_id": team_id, "team_slug": team_slug}
            wrestler = {
                "wrestler_id": wrestler_id,
                "wrestler": name,
                "wrestler_slug": slug,
            }
            self.rosters.append({"url": url, "position": position, **team, **wrestler})

    def _read_profile(self, url, page, wrestler_id):
        self.profiles.add(wrestler_id)
        rows = []
        for block in page.all("div", "row", "mt-1"):
            siblings = block.parent.children[block.parent.children.index(block) + 1 :]
            next_blocks = [
                node
                for node in siblings
                if isinstance(node, Node) and node.has("div", "row")
            ]
            if block.all("h2") and next_blocks and next_blocks[0].all("table", "table"):
                table = next_blocks[0].all("table", "table")[0]
                rows += [
                    (block.all("h2")[0].text(), row.all("td"))
                    for row in table.all("tr")
                ]
        bouts = [
            (heading, cells)
            for heading, cells in rows
            if len(cells) == 9 and cells[1].all("a")
        ]
        for position, (heading, cells) in enumerate(bouts):
            link = cells[1].all("a")[0]
            texts = [cell.text() for cell in cells]
            source_fields = {
                "url": url,
                "position": position,
                "wrestler_id": wrestler_id,
            }
            href = link.attributes.get("href")
            raw_fields = {
                "heading": heading,
                "cells": texts,
                "link_text": link.text(),
                "link_href": href,
            }
            self.cells.append(source_fields | raw_fields)
            season = heading.split(" ")[0]
            opponent_id = _parse_wrestler_link(href)[0]
            if not re.fullmatch(YEAR, season):
                self._reject(url, position, "bad_season")
            elif opponent_id is None:
                self._reject(url, position, "bad_opponent_link")
            else:
                opponent = {
                    "opponent": _normalize_name(re.sub(r"\A#\d+\s*", "", link.text())),
                    "opponent_id": opponent_id,
                    "opponent_school": re.sub(
                        r"\([^)\n]*\)|#\d+\s*", "", texts[2]
                    ).strip(),
                }
                self.bouts.append(
                    source_fields
                    | {"season": int(season)}
                    | dict(zip(MATCH_COLUMNS[1:7], texts[3:]))
                    | opponent
                )

    def team_seasons(
        self, former_teams: list[Row], team_activity: list[Row]
    ) -> list[Row]:
        active_seasons = {
            row["team_slug"]: range(row["first_season"], row["last_season"] + 1)
            for row in team_activity
        }
        return [
            {"team_id": team_id, "team_slug": slug, "season": season}
            for team_id, slug in self.teams
            | {(row["team_id"], row["team_slug"]) for row in former_teams}
            for season in range(2014, 2027)
            if slug not in active_seasons or season in active_seasons[slug]
        ]

    def entries(
        self, filter_rows: list[Row], join_keys: tuple[str, ...] = ("team_id", "season")
    ) -> list[Row]:
        allowed_keys = {tuple(row[key] for key in join_keys) for row in filter_rows}
        matched_entries = [
            entry
            for entry in self.rosters
            if tuple(entry[key] for key in join_keys) in allowed_keys
        ]
        return [
            {**entry, "wrestler_school": entry["team_slug"].replace("-", " ").title()}
            for entry in matched_entries
        ]

    def matches(self, entries: list[Row]) -> list[Row]:
        """Return the match rows for the given roster entries, numbered per wrestler in ``seq``."""
        entries_by_key = defaultdict(list)
        for entry in sorted(
            entries,
            key=lambda entry: (entry["team_id"], entry["url"], entry["position"]),
        ):
            entries_by_key[entry["wrestler_id"], entry["season"]].append(entry)
        rows, seen, next_seq = [], set(), Counter()
        for bout in sorted(
            self.bouts, key=lambda bout: (bout["url"], bout["position"])
        ):
            if (dedup_key := tuple(bout.get(name) for name in MATCH_COLUMNS)) in seen:
                continue
            seen.add(dedup_key)
            for entry in entries_by_key[bout["wrestler_id"], bout["season"]]:
                row = {name: (entry | bout)[name] for name in MATCH_COLUMNS}
                if "" not in row.values():
                    rows.append({**row, "seq": next_seq[row["wrestler_id"]]})
                    next_seq[row["wrestler_id"]] += 1
        return rows


def get_latest_good_captures(captures: list[Row]) -> dict[str, Row]:
    sorted_captures = sorted(
        captures, key=lambda capture: (capture["fetched_at"], capture["capture_id"])
    )
    return {
        capture["url"]: capture
        for capture in sorted_captures
        if capture["http_status"] == 200 and capture["html"]
    }


def upsert_pages(pages: list[Row], captures: list[Row]) -> list[Row]:
    pages_by_url = {page["url"]: page for page in pages}
    for url, capture in get_latest_good_captures(captures).items():
        if (
            url not in pages_by_url
            or not pages_by_url[url]["html"]
            or pages_by_url[url]["fetched_at"] < capture["fetched_at"]
        ):
            pages_by_url[url] = capture
    return list(pages_by_url.values())


def csv_records(content: str | None) -> list[list[str]]:
    buffer = io.StringIO((content or "").removeprefix(chr(0xFEFF)), newline="")
    return [record for record in csv.reader(buffer) if record]


def get_accepted_records(files: list[Row]) -> list[Row]:
    patterns = {"season": YEAR, "opponent_id": ID, "wrestler_id": ID}
    accepted = []
    for file in files:
        records = csv_records(file["content"])
        if records[:1] != [list(CSV_HEADER)]:
            continue
        rows = [
            dict(zip(MATCH_COLUMNS, record))
            for record in records[1:]
            if len(record) == 13
        ]
        valid_rows = [
            row
            for row in rows
            if all(
                re.fullmatch(pattern, row[name]) for name, pattern in patterns.items()
            )
        ]
        for record_no, row in enumerate(valid_rows):
            typed_row = {
                name: int(text) if name in patterns else text or None
                for name, text in row.items()
            }
            accepted.append(
                {"file_path": file["file_path"], "record_no": record_no, **typed_row}
            )
    return accepted


def _group_by_season(rows: list[Row]) -> list[tuple[int, list[Row]]]:
    rows_by_season = defaultdict(list)
    for row in rows:
        rows_by_season[row["season"]].append(row)
    return sorted(rows_by_season.items())


def _winner_loser_pairs(bouts: list[Row]) -> list[tuple[int, int]]:
    return [(bout["winner_id"], bout["loser_id"]) for bout in bouts]


def compute_elo_ratings(bouts: list[Row]) -> list[Row]:
    ratings, rows = defaultdict(lambda: 1500.0), []
    for season, season_bouts in _group_by_season(bouts):
        for month in sorted(
            {bout["match_date"].replace(day=1) for bout in season_bouts}
        ):
            residuals = defaultdict(list)
            for winner, loser in _winner_loser_pairs(
                [
                    bout
                    for bout in season_bouts
                    if bout["match_date"].replace(day=1) == month
                ]
            ):
                expected_score = 1 / (
                    1 + 10 ** ((ratings[loser] - ratings[winner]) / 400)
                )
                residuals[winner].append(1 - expected_score)
                residuals[loser].append(expected_score - 1)
            for wrestler, values in residuals.items():
                ratings[wrestler] += min(32, 320 / len(values)) * sum(values)
        bout_counts = Counter(
            wrestler for pair in _winner_loser_pairs(season_bouts) for wrestler in pair
        )
        rows += [
            {"wrestler_id": w, "season": season, "bouts": n, "rating": ratings[w]}
            for w, n in bout_counts.items()
        ]
    return rows


def schedule_adjusted_ratings(bouts: list[Row]) -> list[Row]:
    rows = []
    for season, season_bouts in _group_by_season(bouts):
        wins, losses = (Counter(ids) for ids in zip(*_winner_loser_pairs(season_bouts)))
        ratings = dict.fromkeys(wins + losses, 0.5)
        for _ in range(20):
            opponent_rating_sums = Counter()
            for winner, loser in _winner_loser_pairs(season_bouts):
                opponent_rating_sums[winner] += ratings[loser]
                opponent_rating_sums[loser] += ratings[winner]
            ratings = {
                w: (1 + (wins[w] - losses[w]) / 2 + opponent_rating_sums[w])
                / (2 + wins[w] + losses[w])
                for w in ratings
            }
        rows += [
            {
                "season": season,
                "wrestler_id": w,
                "wins": wins[w],
                "losses": losses[w],
                "rating": rating,
            }
            for w, rating in ratings.items()
        ]
    return rows


def win_graph_rank(bouts: list[Row]) -> list[Row]:
    rows = []
    for season, season_bouts in _group_by_season(bouts):
        wins, losses = (Counter(ids) for ids in zip(*_winner_loser_pairs(season_bouts)))
        num_wrestlers = len(wins + losses)
        scores = dict.fromkeys(wins + losses, 1 / num_wrestlers)
        for _ in range(20):
            contributions = dict.fromkeys(
                scores,
                sum(score for w, score in scores.items() if not losses[w])
                / num_wrestlers,
            )
            for winner, loser in _winner_loser_pairs(season_bouts):
                contributions[winner] += scores[loser] / losses[loser]
            scores = {
                w: 0.15 / num_wrestlers + 0.85 * contribution
                for w, contribution in contributions.items()
            }
        rows += [
            {"season": season, "wrestler_id": w, "score": score}
            for w, score in scores.items()
        ]
    return rows


def opponent_components(raw: list[Row]) -> list[Row]:
    rows = []
    for season, season_rows in _group_by_season(raw):
        edges = {(row["wrestler_id"], row["opponent_id"]) for row in season_rows}
        components = {wrestler: {wrestler} for wrestler, _ in edges}
        for src, dst in edges:
            if (dst, src) in edges and dst not in components[src]:
                merged = components[src] | components[dst]
                components.update(dict.fromkeys(merged, merged))
        rows += [
            {
                "season": season,
                "wrestler_id": w,
                "component_id": min(component),
                "component_size": len(component),
            }
            for w, component in components.items()
        ]
    return rows


def win_chains(raw: list[Row]) -> list[Row]:
    rows = []
    for season, season_rows in _group_by_season(raw):
        net_wins = Counter()
        for row in season_rows:
            net_wins[row["wrestler_id"]] += {"W": 1, "L": -1}.get(row["result"], 0)
        leader = min(net_wins, key=lambda wrestler: (-net_wins[wrestler], wrestler))
        win_edges = sorted(
            (row["wrestler_id"], row["opponent_id"])
            for row in season_rows
            if row["result"] == "W"
        )[::-1]
        frontier, visited, hops = {leader: None}, set(), 0
        while frontier:
            rows += [
                {
                    "season": season,
                    "wrestler_id": w,
                    "leader_id": leader,
                    "hops": hops,
                    "via_id": via_id,
                }
                for w, via_id in frontier.items()
            ]
            visited |= frontier.keys()
            frontier = {
                loser: winner
                for winner, loser in win_edges
                if winner in frontier and loser not in visited
            }
            hops += 1
    return rows
