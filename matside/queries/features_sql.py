"""DuckDB SQL for the queries in :mod:`matside.queries.features`.

Each row is joined to all earlier rows for the same wrestler. This does not scale, but it expresses the
feature definitions directly and shares no logic with the Spark implementation.
"""

from matside.queries.archive_sql import (
    BONUS,
    LOST,
    MATCH_DATE,
    PROJECT_MATCHES,
    UPSERT_MATCH_FEED,
    WON,
)
from matside.schemas import FEATURE_COLUMNS

_FEATURE_NAMES = ", ".join(FEATURE_COLUMNS)

# Defines the "features" CTE. Requires "bouts" (turn orders rows within a day) and "asked" (id is a unique key).
_FEATURE_CTES = f"""
m AS (
  SELECT wrestler_id, opponent_id, match_date, season, {WON} AS won, {LOST} AS lost, {BONUS} AS bonus,
         row_number() OVER (PARTITION BY wrestler_id ORDER BY match_date, turn) AS i
  FROM bouts WHERE match_date IS NOT NULL),
day_ends AS (
  SELECT wrestler_id, match_date, avg(won) OVER career AS rate, avg(won) OVER (career ROWS 4 PRECEDING) AS form
  FROM m WINDOW career AS (PARTITION BY wrestler_id ORDER BY i)
  QUALIFY i = max(i) OVER (PARTITION BY wrestler_id, match_date)),
judged AS (
  SELECT m.*, d.rate >= 0.4 AS strong
  FROM m ASOF LEFT JOIN day_ends d ON d.wrestler_id = m.opponent_id AND m.match_date > d.match_date),
earlier AS (
  SELECT a.id, a.match_date AS today, h.*, h.season = a.season AS this_season, h.opponent_id = a.opponent_id AS meeting,
         max(i) OVER (PARTITION BY a.id) AS n
  FROM asked a LEFT JOIN judged h ON h.wrestler_id = a.wrestler_id AND h.match_date < a.match_date
  WHERE a.match_date IS NOT NULL),
own AS (
  SELECT id,
         (count(i) - coalesce(max(i) FILTER (won = 0), 0))::DOUBLE AS win_streak,
         (count(i) - coalesce(max(i) FILTER (lost = 0), 0))::DOUBLE AS loss_streak,
         coalesce(avg(won) FILTER (i > n - 5), 0.5) AS recent_win_rate_5,
         coalesce(avg(won) FILTER (i > n - 10), 0.5) AS recent_win_rate_10,
         coalesce(avg(bonus) FILTER (i > n - 5), 0) AS recent_bonus_rate,
         coalesce(weighted_avg(won, exp((i - 1) / greatest(n - 1, 1))), 0.5) AS weighted_recent_performance,
         (max(today) - max(e.match_date))::DOUBLE AS days_since_last_match,
         (count(*) FILTER (this_season))::DOUBLE AS matches_this_season,
         coalesce(avg(won) FILTER (this_season), 0.5) AS season_win_rate,
         coalesce(avg(won), 0.5) AS career_win_rate,
         coalesce(avg(rate) FILTER (i > n - 5), 0.5) AS opponent_avg_win_rate,
         coalesce(avg(rate), 0.5) AS strength_of_schedule,
         coalesce(avg(won) FILTER (strong), 0.5) AS performance_vs_strong,
         (count(*) FILTER (meeting))::DOUBLE AS h2h_matches,
         coalesce(avg(won) FILTER (meeting), 0.5) AS h2h_win_rate,
         coalesce(arg_max(won::DOUBLE, i) FILTER (meeting), 0.5) AS h2h_last_result
  FROM earlier e ASOF LEFT JOIN day_ends d ON d.wrestler_id = e.opponent_id AND e.today > d.match_date GROUP BY id),
features AS (
  SELECT a.*, own.* EXCLUDE (id),
         if(a.match_date IS NULL, NULL, coalesce(d.form, 0.5)) AS opponent_recent_win_rate,
         recent_win_rate_5 - coalesce(d.form, 0.5) AS form_differential,
         recent_win_rate_5 - recent_win_rate_10 AS recent_momentum
  FROM asked a ASOF LEFT JOIN day_ends d ON d.wrestler_id = a.opponent_id AND a.match_date > d.match_date
  LEFT JOIN own ON own.id = a.id)"""

MATCH_FEATURES = f"""
WITH asked AS (SELECT *, seq AS id FROM ({PROJECT_MATCHES})), bouts AS (SELECT *, seq AS turn FROM asked), {_FEATURE_CTES}
SELECT * EXCLUDE (id) FROM features"""

_SELECT_ROW_KEYS = "SELECT seq, wrestler_id, match_date"

FEATURE_STREAKS = f"{_SELECT_ROW_KEYS}, win_streak, loss_streak FROM ({MATCH_FEATURES})"

FEATURE_RECENT_FORM = f"""
{_SELECT_ROW_KEYS}, recent_win_rate_5, recent_win_rate_10, recent_bonus_rate, recent_momentum FROM ({MATCH_FEATURES})"""

FEATURE_WEIGHTED_FORM = (
    f"{_SELECT_ROW_KEYS}, weighted_recent_performance FROM ({MATCH_FEATURES})"
)

FEATURE_SEASON_CAREER = f"""
{_SELECT_ROW_KEYS}, days_since_last_match, matches_this_season, season_win_rate, career_win_rate FROM ({MATCH_FEATURES})"""

FEATURE_SCHEDULE_STRENGTH = f"{_SELECT_ROW_KEYS}, opponent_avg_win_rate, strength_of_schedule FROM ({MATCH_FEATURES})"

FEATURE_PERFORMANCE_VS_STRONG = (
    f"{_SELECT_ROW_KEYS}, performance_vs_strong FROM ({MATCH_FEATURES})"
)

FEATURE_OPPONENT_FORM = f"{_SELECT_ROW_KEYS}, opponent_id, opponent_recent_win_rate, form_differential FROM ({MATCH_FEATURES})"

FEATURE_HEAD_TO_HEAD = f"{_SELECT_ROW_KEYS}, opponent_id, h2h_matches, h2h_win_rate, h2h_last_result FROM ({MATCH_FEATURES})"

PAIRING_FEATURES = f"""
WITH bouts AS (SELECT *, seq AS turn FROM ({PROJECT_MATCHES})),
asked AS (
  SELECT *, pairing_id AS id, bout_date AS match_date, year(bout_date + INTERVAL 5 MONTH) AS season FROM pairings),
{_FEATURE_CTES}
SELECT pairing_id, bout_date, wrestler_id, opponent_id, {_FEATURE_NAMES} FROM features"""

REFRESH_MATCH_FEATURES = f"""
WITH asked AS (
  SELECT *, {MATCH_DATE} AS match_date, row_number() OVER (ORDER BY seq NULLS LAST, feed_id) AS id
  FROM ({UPSERT_MATCH_FEED})),
bouts AS (SELECT *, id AS turn FROM asked), {_FEATURE_CTES}
SELECT seq, feed_id, wrestler_id, opponent_id, match_date, {_FEATURE_NAMES} FROM features"""

FEATURE_OUTCOME_CORRELATION = f"""
WITH examples AS (SELECT *, {WON} AS won FROM ({MATCH_FEATURES}) WHERE result IN ('W', 'L'))
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count({name}) AS n, avg({name}) FILTER (won = 1) AS mean_in_wins,
               avg({name}) FILTER (won = 0) AS mean_in_losses, stddev_samp({name}) AS std_dev,
               nullif(corr({name}, won), 'NaN'::DOUBLE) AS correlation
        FROM examples"""
    for name in FEATURE_COLUMNS
)
