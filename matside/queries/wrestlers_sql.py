"""DuckDB reference SQL for :mod:`matside.queries.wrestlers`, using plain joins against all earlier rows."""

from matside.queries.archive_sql import DATED

_CUTOFF = "DATE '2024-02-10'"

# Cumulative record per wrestler and match date, and an as-of join of each match to the opponent's prior record.
_RATED_CTES = f"""
m AS ({DATED}),
records AS (
  SELECT DISTINCT wrestler_id, match_date, count(*) OVER so_far AS n, (sum(won) OVER so_far)::BIGINT AS wins
  FROM m WINDOW so_far AS (PARTITION BY wrestler_id ORDER BY match_date)),
rated AS (
  SELECT m.*, r.n AS opponent_matches, r.wins / r.n AS opponent_win_rate
  FROM m ASOF LEFT JOIN records r ON r.wrestler_id = m.opponent_id AND m.match_date > r.match_date),
rates_at_cutoff AS (SELECT wrestler_id AS id, avg(won) AS rate FROM m WHERE match_date < {_CUTOFF} GROUP BY 1)"""

# Left join each dated pairing to the wrestler's earlier matches; ``ago`` is 1 for the most recent.
_PAIRING_HISTORY = f"""
SELECT pairing_id, p.wrestler_id, m.* EXCLUDE (wrestler_id),
       row_number() OVER (PARTITION BY pairing_id ORDER BY match_date DESC, seq DESC) AS ago
FROM pairings p LEFT JOIN ({DATED}) m ON m.wrestler_id = p.wrestler_id AND m.match_date < p.bout_date
WHERE bout_date IS NOT NULL"""

_STREAK_AGGREGATES = """
coalesce(min(ago) FILTER (won = 0) - 1, count(won)) AS win_streak,
coalesce(min(ago) FILTER (lost = 0) - 1, count(lost)) AS loss_streak"""

_RECENT_FORM_AGGREGATES = """
coalesce(avg(won) FILTER (ago <= 5), 0.5) AS recent_win_rate,
coalesce(avg(bonus) FILTER (ago <= 5), 0) AS recent_bonus_rate,
count(won) FILTER (ago <= 5) AS recent_match_count"""

_WEIGHTED_RATE_AGGREGATE = "coalesce(weighted_avg(won, exp((n - ago) / greatest(n - 1, 1))), 0.5) AS weighted_win_rate"

SELECT_WRESTLER = """
SELECT * FROM (
  SELECT *, wrestler_id IN (SELECT wrestler_id FROM pairings) AS by_id,
         coalesce(wrestler IN (SELECT wrestler FROM pairings WHERE wrestler <> ''), false) AS by_name
  FROM raw_matches)
WHERE by_id OR by_name"""

LATEST_MATCH_DATE = (
    f"SELECT wrestler_id, max(match_date) AS cutoff FROM ({DATED}) GROUP BY 1"
)

HISTORY_BEFORE = f"""
SELECT pairing_id, seq, row_number() OVER (PARTITION BY pairing_id ORDER BY ago DESC) AS history_no,
       wrestler_id, match_date, opponent_id, result, result_type
FROM ({_PAIRING_HISTORY}) WHERE seq IS NOT NULL"""

LAST_N_MATCHES = f"""
SELECT wrestler_id, row_number() OVER (PARTITION BY wrestler_id ORDER BY match_date DESC, seq DESC)::INT AS recency,
       seq, match_date, event, opponent_id, result, result_type, score
FROM ({DATED}) JOIN ({LATEST_MATCH_DATE}) USING (wrestler_id) WHERE match_date < cutoff QUALIFY recency <= 15"""

WIN_AND_BONUS_RATES = f"""
SELECT wrestler_id, count(*) FILTER (early) AS matches, count(*) FILTER (early AND won = 1) AS wins,
       coalesce(avg(won) FILTER (early), 0.5) AS win_rate, coalesce(avg(bonus) FILTER (early), 0) AS bonus_rate
FROM (SELECT *, match_date < {_CUTOFF} AS early FROM ({DATED})) GROUP BY 1"""

WEIGHTED_WIN_RATE = f"""
WITH m AS ({DATED}),
history AS (
  SELECT *, count(*) OVER (PARTITION BY wrestler_id) AS n, greatest(365 - ({_CUTOFF} - match_date), 0) AS weight,
         row_number() OVER (PARTITION BY wrestler_id ORDER BY match_date DESC, seq DESC) AS ago
  FROM m WHERE match_date < {_CUTOFF})
SELECT wrestler_id, {_WEIGHTED_RATE_AGGREGATE}, if(count(won) = 0, 0.5, sum(won * weight) / nullif(sum(weight), 0)) AS custom_win_rate
FROM (SELECT DISTINCT wrestler_id FROM m) LEFT JOIN history USING (wrestler_id) GROUP BY 1"""

STREAKS = f"SELECT pairing_id, wrestler_id, {_STREAK_AGGREGATES} FROM ({_PAIRING_HISTORY}) GROUP BY 1, 2"

RECENT_PERFORMANCE = f"SELECT pairing_id, wrestler_id, {_RECENT_FORM_AGGREGATES} FROM ({_PAIRING_HISTORY}) GROUP BY 1, 2"

RECENT_FORM_BY_WINDOW = f"""
SELECT pairing_id, wrestler_id, last_n, coalesce(avg(won) FILTER (ago <= last_n), 0.5) AS recent_win_rate,
       coalesce(avg(bonus) FILTER (ago <= last_n), 0) AS recent_bonus_rate,
       count(won) FILTER (ago <= last_n) AS recent_match_count
FROM (SELECT *, unnest([5, 15, 50]) AS last_n FROM ({_PAIRING_HISTORY})) GROUP BY 1, 2, 3"""

LONGEST_WIN_STREAKS = f"""
WITH ordered AS (
  SELECT *, sum(1 - won) OVER career AS run, lead(opponent_id) OVER career AS next_opponent
  FROM ({DATED}) WINDOW career AS (PARTITION BY wrestler_id ORDER BY match_date, seq))
SELECT wrestler_id, count(*) AS streak, min(match_date) AS start_date, max(match_date) AS end_date,
       last(next_opponent ORDER BY match_date, seq) AS ended_by
FROM ordered WHERE won = 1 GROUP BY wrestler_id, run
QUALIFY row_number() OVER (PARTITION BY wrestler_id ORDER BY count(*) DESC, run) = 1"""

OPPONENT_RATE_ASOF = f"""
WITH {_RATED_CTES} SELECT seq, wrestler_id, opponent_id, match_date, opponent_matches, opponent_win_rate FROM rated"""

STRONG_OPPONENT_MATCHES = f"""
WITH {_RATED_CTES}
SELECT seq, wrestler_id, opponent_id, match_date, result, opponent_win_rate FROM rated WHERE opponent_win_rate >= 0.4"""

OPPONENT_AVERAGE_STRENGTH = f"""
WITH {_RATED_CTES}, entries AS (SELECT wrestler_id, if(bout_date >= {_CUTOFF}, opponent_id, NULL) AS id FROM pairings)
SELECT wrestler_id, count(id) AS listed, count(rate) AS rated, coalesce(avg(rate), 0.5) AS average_strength
FROM entries LEFT JOIN rates_at_cutoff USING (id) GROUP BY 1"""

STRENGTH_OF_SCHEDULE = f"""
WITH {_RATED_CTES}
SELECT wrestler_id, coalesce(avg(rate), 0.5) AS strength_of_schedule, count(rate) AS rated_matches
FROM m LEFT JOIN rates_at_cutoff ON id = if(match_date < {_CUTOFF}, opponent_id, NULL) GROUP BY 1"""

PERFORMANCE_VS_STRONG = f"""
WITH {_RATED_CTES},
judged AS (
  SELECT *, match_date < {_CUTOFF} AND opponent_win_rate >= threshold_pct / 100 AS strong
  FROM (SELECT *, unnest([40, 80]) AS threshold_pct FROM rated))
SELECT wrestler_id, threshold_pct, count(*) FILTER (strong) AS strong_matches,
       coalesce(avg(won) FILTER (strong), 0.5) AS performance,
       if(count(*) FILTER (strong) > 0, 0, 0.5)::DOUBLE AS literal_performance
FROM judged GROUP BY 1, 2"""

WRESTLER_SNAPSHOT = f"""
WITH {_RATED_CTES}, cutoffs AS ({LATEST_MATCH_DATE}),
earlier AS (
  SELECT *, count(*) OVER (PARTITION BY wrestler_id) AS n,
         row_number() OVER (PARTITION BY wrestler_id ORDER BY match_date DESC, seq DESC) AS ago
  FROM rated JOIN cutoffs USING (wrestler_id) WHERE match_date < cutoff),
history AS (
  SELECT e.*, r.wins / r.n AS rate
  FROM earlier e ASOF LEFT JOIN records r ON r.wrestler_id = e.opponent_id AND e.cutoff > r.match_date)
SELECT wrestler_id, cutoff, count(won) AS history_matches, {_STREAK_AGGREGATES}, coalesce(avg(won), 0.5) AS win_rate,
       {_WEIGHTED_RATE_AGGREGATE}, coalesce(avg(bonus), 0) AS bonus_rate, {_RECENT_FORM_AGGREGATES},
       coalesce(avg(rate), 0.5) AS strength_of_schedule,
       coalesce(avg(won) FILTER (opponent_win_rate >= 0.8), 0.5) AS performance_vs_strong
FROM cutoffs LEFT JOIN history USING (wrestler_id, cutoff) GROUP BY 1, 2"""

SNAPSHOT_AT_CUTOFFS = f"""
WITH {_RATED_CTES},
cutoffs AS (
  SELECT p.wrestler_id, bout_date AS cutoff, coalesce(avg(r.wins / r.n), 0.5) AS planned
  FROM pairings p ASOF LEFT JOIN records r ON r.wrestler_id = p.opponent_id AND p.bout_date > r.match_date
  WHERE bout_date IS NOT NULL GROUP BY 1, 2),
earlier AS (
  SELECT *, count(*) OVER (PARTITION BY wrestler_id, cutoff) AS n,
         row_number() OVER (PARTITION BY wrestler_id, cutoff ORDER BY match_date DESC, seq DESC) AS ago
  FROM rated JOIN cutoffs USING (wrestler_id) WHERE match_date < cutoff),
history AS (
  SELECT e.* EXCLUDE (planned), r.wins / r.n AS rate
  FROM earlier e ASOF LEFT JOIN records r ON r.wrestler_id = e.opponent_id AND e.cutoff > r.match_date)
SELECT wrestler_id, cutoff, count(won) AS history_matches, {_STREAK_AGGREGATES}, coalesce(avg(won), 0.5) AS win_rate,
       {_WEIGHTED_RATE_AGGREGATE}, coalesce(avg(bonus), 0) AS bonus_rate, {_RECENT_FORM_AGGREGATES},
       coalesce(avg(rate), 0.5) AS strength_of_schedule,
       coalesce(avg(won) FILTER (opponent_win_rate >= 0.8), 0.5) AS performance_vs_strong,
       min(planned) AS planned_opponent_strength
FROM cutoffs LEFT JOIN history USING (wrestler_id, cutoff) GROUP BY 1, 2"""

DECIDED_BOUTS = f"""
SELECT match_date, if(won = 1, wrestler_id, opponent_id) AS winner_id,
       if(won = 1, opponent_id, wrestler_id) AS loser_id,
       season, first(result_type ORDER BY seq) AS result_type, count(*) AS reports, min(seq) AS first_seq,
       count(DISTINCT wrestler_id) = 2 AS both_sides
FROM ({DATED}) WHERE won + lost = 1 AND wrestler_id <> opponent_id GROUP BY 1, 2, 3, 4"""

HEAD_TO_HEAD_RECORDS = f"""
SELECT wrestler_id, opponent_id, count(*) AS meetings, sum(won)::BIGINT AS wins, sum(lost)::BIGINT AS losses,
       min(match_date) AS first_date, max(match_date) AS last_date, last(result ORDER BY match_date, seq) AS last_result
FROM ({DATED}) GROUP BY 1, 2"""

COMMON_OPPONENTS = f"""
WITH m AS ({DATED}), asked AS (FROM pairings WHERE bout_date IS NOT NULL AND opponent_id IS NOT NULL),
sides AS (
  SELECT *, 'wrestler' AS side, wrestler_id AS id FROM asked UNION ALL SELECT *, 'opponent', opponent_id FROM asked),
met AS (
  SELECT pairing_id, side, m.opponent_id AS common_id, count(*) AS matches, sum(won) AS wins
  FROM sides s JOIN m ON m.wrestler_id = s.id AND m.match_date < s.bout_date
  WHERE m.opponent_id NOT IN (s.wrestler_id, s.opponent_id) GROUP BY 1, 2, 3),
shared AS (
  SELECT pairing_id, a.matches AS a_matches, a.wins AS a_wins, b.matches AS b_matches, b.wins AS b_wins
  FROM met a JOIN met b USING (pairing_id, common_id) WHERE a.side = 'wrestler' AND b.side = 'opponent')
SELECT pairing_id, count(a_matches) AS common_opponents,
       coalesce(sum(a_matches), 0)::BIGINT AS wrestler_matches, coalesce(sum(a_wins), 0)::BIGINT AS wrestler_wins,
       coalesce(sum(b_matches), 0)::BIGINT AS opponent_matches, coalesce(sum(b_wins), 0)::BIGINT AS opponent_wins
FROM asked LEFT JOIN shared USING (pairing_id) GROUP BY 1"""

BIGGEST_UPSETS = f"""
WITH {_RATED_CTES},
upsets AS (
  SELECT b.*, w.wins / w.n AS winner_rate, l.wins / l.n AS loser_rate,
         (1000 * (l.wins * w.n - w.wins * l.n) // (w.n * l.n))::INT AS gap_points
  FROM ({DECIDED_BOUTS}) b
  ASOF JOIN records w ON w.wrestler_id = b.winner_id AND b.match_date > w.match_date
  ASOF JOIN records l ON l.wrestler_id = b.loser_id AND b.match_date > l.match_date
  WHERE least(w.n, l.n) >= 10 AND l.wins * w.n > w.wins * l.n)
SELECT season, row_number() OVER (PARTITION BY season ORDER BY gap_points DESC, first_seq)::INT AS place,
       match_date, winner_id, loser_id, winner_rate, loser_rate, gap_points
FROM upsets QUALIFY place <= 25"""
