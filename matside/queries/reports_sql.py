"""DuckDB SQL for the exact (non-approximate) queries in :mod:`matside.queries.reports`."""

from matside.queries.archive_sql import (
    BONUS,
    CLEAN_MATCHES,
    DEDUP_MATCHES,
    LOST,
    MATCH_DATE,
    PROJECT_MATCHES,
    WON,
)

_CLEAN_WITH_FLAGS = (
    f"SELECT *, {WON} AS won, {LOST} AS lost, {BONUS} AS bonus FROM ({CLEAN_MATCHES})"
)
_BOUTS = f"SELECT *, {WON} AS won, {LOST} AS lost, upper(coalesce(result_type, '')) AS ending FROM ({DEDUP_MATCHES})"
_RECORD_AGGREGATES = (
    "count(*) AS matches, sum(won)::BIGINT AS wins, sum(lost)::BIGINT AS losses"
)

WRESTLER_DIRECTORY = f"""
SELECT *, if(wrestler IS NULL, 0, count(*) OVER (PARTITION BY wrestler) - 1) AS namesakes
FROM (SELECT wrestler_id, last(wrestler ORDER BY season, seq) FILTER (wrestler <> '') AS wrestler,
             last(wrestler_school ORDER BY season, seq) AS wrestler_school, count(*) AS matches,
             count(DISTINCT season) AS seasons,
             min(match_date) AS first_match_date, max(match_date) AS latest_match_date
      FROM ({PROJECT_MATCHES}) GROUP BY 1)"""

SEASON_LEADERBOARD = f"""
SELECT *, row_number() OVER (PARTITION BY season, weight_class
                             ORDER BY win_rate DESC, wins DESC, wrestler_id)::INT AS place
FROM (SELECT season, weight_class, wrestler_id, count(*) AS matches, sum(won)::BIGINT AS wins,
             sum(won * bonus)::BIGINT AS bonus_wins, sum(won) / count(*) AS win_rate
      FROM ({_CLEAN_WITH_FLAGS}) GROUP BY 1, 2, 3 HAVING count(*) >= 10)
QUALIFY place <= 10"""

TEAM_SEASON_STANDINGS = f"""
WITH standings AS (
  SELECT *, rank() OVER (PARTITION BY season ORDER BY win_rate DESC) AS place
  FROM (SELECT season, wrestler_school, count(DISTINCT wrestler_id) AS wrestlers, {_RECORD_AGGREGATES},
               sum(won) / count(*) AS win_rate, avg(bonus) AS bonus_rate
        FROM ({_CLEAN_WITH_FLAGS}) GROUP BY 1, 2))
SELECT s.*, p.win_rate AS previous_win_rate, p.place AS previous_place
FROM standings s LEFT JOIN standings p ON p.wrestler_school = s.wrestler_school AND p.season = s.season - 1"""

RESULT_TRENDS = f"""
SELECT ['season_weight', 'season', 'weight', 'all'][grouping(season, weight_class) + 1] AS level, season, weight_class,
       count(*) AS wins, count(*) FILTER (result_type = 'FALL') AS falls,
       count(*) FILTER (result_type = 'TF5') AS tech_falls,
       count(*) FILTER (result_type = 'MD') AS majors, avg(bonus) AS bonus_share
FROM ({_CLEAN_WITH_FLAGS}) WHERE won = 1 GROUP BY CUBE (season, weight_class) HAVING count(*) > 0"""

ROSTER_TURNOVER = """
WITH spots AS (SELECT DISTINCT season, team_id, wrestler_id FROM roster_entries),
nearest AS (
  SELECT *, (SELECT max(season) FROM spots o WHERE o.wrestler_id = s.wrestler_id AND o.season < s.season) AS earlier,
            (SELECT min(season) FROM spots o WHERE o.wrestler_id = s.wrestler_id AND o.season > s.season) AS later
  FROM spots s)
SELECT n.team_id, n.season, count(*) AS wrestlers, count(e.season) AS returners,
       count(earlier) - count(e.season) AS transfers_in, count(*) - count(earlier) AS newcomers,
       count(later) - count(l.season) AS transfers_out, count(*) - count(later) AS final_season
FROM nearest n
LEFT JOIN spots e ON e.wrestler_id = n.wrestler_id AND e.team_id = n.team_id AND e.season = earlier
LEFT JOIN spots l ON l.wrestler_id = n.wrestler_id AND l.team_id = n.team_id AND l.season = later
GROUP BY 1, 2"""

WRESTLER_PROFILE_DOCUMENTS = f"""
WITH c AS (SELECT *, count(*) OVER (PARTITION BY wrestler_id, season, weight_class) AS at_weight FROM ({_CLEAN_WITH_FLAGS})),
careers AS (SELECT wrestler_id, last(wrestler ORDER BY season, seq) AS wrestler, {_RECORD_AGGREGATES} FROM c GROUP BY 1),
by_season AS (
  SELECT wrestler_id, season, last(wrestler_school ORDER BY seq) AS school,
         first(weight_class ORDER BY at_weight DESC, weight_class) AS weight_class, {_RECORD_AGGREGATES}
  FROM c GROUP BY 1, 2),
by_opponent AS (SELECT wrestler_id, opponent_id, {_RECORD_AGGREGATES} FROM c GROUP BY 1, 2)
FROM careers
JOIN (SELECT wrestler_id, list(struct_pack(season, school, weight_class, wins, losses) ORDER BY season) AS seasons
      FROM by_season GROUP BY 1) USING (wrestler_id)
JOIN (SELECT wrestler_id, list(struct_pack(opponent_id, matches, wins) ORDER BY matches DESC, opponent_id)[:3] AS rivals
      FROM by_opponent GROUP BY 1) USING (wrestler_id)"""

SCORE_MARGINS = f"""
WITH bouts AS (
  SELECT *, CASE WHEN regexp_full_match(score, '[0-9]{{1,3}}-[0-9]{{1,3}}')
                  AND len(list_distinct(try_cast(split(score, '-') AS INT[]))) = 2
                  AND ending NOT IN ('FALL', 'FOR', 'MFOR', 'DEF', 'INJ', 'DQ')
                 THEN list_sort(try_cast(split(score, '-') AS INT[])) END AS points,
         CASE WHEN won = 1 AND ending = 'FALL' AND regexp_full_match(score, '[0-9]{{1,2}}:[0-5][0-9]')
              THEN try_cast(split(score, ':') AS INT[]) END AS clock
  FROM ({_BOUTS}) WHERE won + lost = 1)
SELECT wrestler_id, season, count(points) AS scored_bouts, coalesce(sum(points[1 + won]), 0)::BIGINT AS points_for,
       coalesce(sum(points[1 + lost]), 0)::BIGINT AS points_against,
       avg(points[1 + won] - points[1 + lost]) AS mean_margin,
       count(clock) AS timed_falls, min(60 * clock[1] + clock[2]) AS fastest_fall_seconds
FROM bouts GROUP BY 1, 2"""

DUAL_MEET_SCORES = f"""
SELECT season, match_date, event, wrestler_school, count(*) AS bouts,
       sum(won * points)::BIGINT AS team_points, sum(lost * points)::BIGINT AS opponent_points
FROM (SELECT *, {MATCH_DATE} AS match_date,
             CASE WHEN ending IN ('FALL', 'FOR', 'MFOR', 'DEF', 'INJ', 'DQ') THEN 6 WHEN ending = 'TF5' THEN 5
                  WHEN ending IN ('TF4', 'MD') THEN 4 ELSE 3 END AS points
      FROM ({_BOUTS}))
WHERE won + lost = 1 AND event LIKE '% vs %' AND match_date IS NOT NULL GROUP BY 1, 2, 3, 4"""

WEIGHT_CLASS_MOVES = f"""
WITH weighed AS (
  SELECT * REPLACE (if(lower(trim(weight_class)) IN ('hwt', 'hvy', 'heavyweight'), '285',
                       trim(regexp_replace(lower(weight_class), 'lbs?[.]?|pounds', ''))) AS weight_class)
  FROM ({_BOUTS})),
main AS (
  SELECT wrestler_id, season, weight_class, count(*) AS matches, avg(won) AS win_rate
  FROM weighed WHERE regexp_full_match(weight_class, '[0-9]{{2,3}}') GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY wrestler_id, season ORDER BY count(*) DESC, weight_class) = 1)
SELECT m.*, p.season AS previous_season, p.weight_class AS previous_weight_class, p.win_rate AS previous_win_rate
FROM main m JOIN main p ON p.wrestler_id = m.wrestler_id AND p.season < m.season
QUALIFY p.season = max(p.season) OVER (PARTITION BY m.wrestler_id, m.season) AND p.weight_class <> m.weight_class"""
