"""DuckDB SQL for the final tables of :mod:`matside.queries.streams`, computed in one batch over the full log."""

from matside.queries.archive_sql import (
    BONUS,
    COLUMNS,
    DATED,
    IS_COMPLETE,
    LOST,
    MATCH_DATE,
    NEWEST_MESSAGES,
    UPSERT_MATCH_FEED,
    WON,
)

_MESSAGES = f"SELECT DISTINCT *, {MATCH_DATE} AS match_date FROM match_feed"

STREAM_INGEST_MATCHES = f"""
SELECT DISTINCT {COLUMNS}, match_date FROM ({_MESSAGES}) WHERE {IS_COMPLETE} AND match_date IS NOT NULL"""

STREAM_WRESTLER_FORM = f"""
SELECT wrestler_id, count(*) AS matches, max(match_date) AS last_match_date, avg({WON}) AS win_rate,
       avg({WON}) FILTER (ago <= 5) AS recent_win_rate,
       coalesce(min(ago) FILTER ({WON} = 0) - 1, count(*)) AS win_streak,
       coalesce(min(ago) FILTER ({LOST} = 0) - 1, count(*)) AS loss_streak
FROM (SELECT *, row_number() OVER (PARTITION BY wrestler_id
                                   ORDER BY match_date DESC, seq DESC NULLS FIRST, feed_id DESC) AS ago
      FROM (SELECT *, {MATCH_DATE} AS match_date FROM ({UPSERT_MATCH_FEED})) WHERE match_date IS NOT NULL)
GROUP BY 1"""

STREAM_WEEKLY_TEAM_RESULTS = f"""
SELECT date_trunc('week', match_date)::DATE AS week_start, wrestler_school, count(*) AS matches,
       sum({WON})::BIGINT AS wins, sum({LOST})::BIGINT AS losses, sum({WON} * {BONUS})::BIGINT AS bonus_wins
FROM (SELECT *, {MATCH_DATE} AS match_date FROM ({NEWEST_MESSAGES})) WHERE match_date IS NOT NULL GROUP BY 1, 2"""

STREAM_INGEST_COUNTS = f"""
SELECT scraped_at::DATE AS scrape_day, season, count(*) AS match_rows,
       count(*) FILTER (NOT ({IS_COMPLETE})) AS incomplete_rows, count(*) FILTER (match_date IS NULL) AS undated_rows
FROM ({_MESSAGES}) GROUP BY 1, 2"""

STREAM_MIRROR_PAIRS = f"""
WITH messages AS ({_MESSAGES})
SELECT l.feed_id AS low_feed_id, h.feed_id AS high_feed_id, l.match_date,
       l.wrestler_id AS low_id, h.wrestler_id AS high_id,
       coalesce(l.result = 'W' AND h.result = 'L' OR l.result = 'L' AND h.result = 'W'
                OR l.result = h.result AND l.result NOT IN ('W', 'L', ''), false) AS results_agree
FROM messages l
JOIN messages h ON h.match_date = l.match_date AND h.wrestler_id = l.opponent_id AND h.opponent_id = l.wrestler_id
WHERE l.wrestler_id < h.wrestler_id AND abs(epoch(l.scraped_at - h.scraped_at)) <= 48 * 3600"""

STREAM_STRONG_WIN_ALERTS = f"""
SELECT f.feed_id, f.match_date, f.wrestler_id, f.opponent_id, count(*) AS opponent_matches,
       sum(m.won) / count(*) AS opponent_win_rate, 5 * sum(m.won) >= 4 * count(*) AS is_major
FROM ({_MESSAGES}) f JOIN ({DATED}) m ON m.wrestler_id = f.opponent_id AND m.match_date < f.match_date
WHERE f.result = 'W' GROUP BY 1, 2, 3, 4 HAVING 5 * sum(m.won) >= 2 * count(*)"""

STREAM_CRAWL_SESSIONS = """
SELECT worker, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*) AS fetches,
       count(*) FILTER (http_status IS DISTINCT FROM 200 OR coalesce(html, '') = '') AS failures,
       min(fetched_at) FILTER (http_status = 401) AS first_sign_out
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY worker ORDER BY fetched_at) AS session
      FROM (SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY worker ORDER BY fetched_at) AS pause
            FROM page_recaptures))
GROUP BY worker, session"""
