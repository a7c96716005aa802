"""DuckDB SQL for the queries in :mod:`matside.queries.archive`, plus fragments shared by the other SQL modules."""

from matside.schemas import MATCH_SCHEMA, MATCH_COLUMNS, SCRAPED_COLUMNS

COLUMNS = ", ".join(MATCH_COLUMNS)
IS_COMPLETE = " AND ".join(
    f"coalesce({name}::VARCHAR, '') <> ''" for name in SCRAPED_COLUMNS
)
WON = "(result IS NOT DISTINCT FROM 'W')::INT"
LOST = "(result IS NOT DISTINCT FROM 'L')::INT"
BONUS = "coalesce(result_type IN ('FALL', 'TF5', 'MD'), false)::INT"

MATCH_DATE = """
CASE WHEN season BETWEEN 1000 AND 9999 AND regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}')
     THEN try_strptime(printf('%04d/', season - (try_cast(split(date_text, '/')[1] AS INT) >= 8)::INT) || date_text,
                       '%Y/%m/%d')::DATE END"""

PROJECT_MATCHES = (
    f"SELECT * EXCLUDE (date_text), {MATCH_DATE} AS match_date FROM raw_matches"
)

SORT_MATCHES = f"{PROJECT_MATCHES} ORDER BY match_date NULLS LAST, wrestler_id, seq"

DATED = f"""
SELECT *, {WON} AS won, {LOST} AS lost, {BONUS} AS bonus FROM ({PROJECT_MATCHES}) WHERE match_date IS NOT NULL"""

DROP_INCOMPLETE = f"SELECT * FROM raw_matches WHERE {IS_COMPLETE}"

DEDUP_MATCHES = f"SELECT * FROM raw_matches QUALIFY row_number() OVER (PARTITION BY {COLUMNS} ORDER BY seq) = 1"

CLEAN_MATCHES = f"SELECT * FROM ({DEDUP_MATCHES}) WHERE {IS_COMPLETE}"

PREPARE_MATCHES = f"""
SELECT *, (season - 1) || '/' || season AS season_label,
       row_number() OVER (ORDER BY match_date NULLS LAST, wrestler_id, seq) - 1 AS row_index
FROM ({PROJECT_MATCHES})"""

VALIDATE_MATCHES = f"""
SELECT seq, 'incomplete' AS rule, wrestler_id, season FROM raw_matches WHERE NOT ({IS_COMPLETE})
UNION ALL SELECT seq, 'bad_date', wrestler_id, season FROM raw_matches WHERE {MATCH_DATE} IS NULL
UNION ALL SELECT seq, 'season_out_of_range', wrestler_id, season FROM raw_matches WHERE season NOT BETWEEN 2014 AND 2026
UNION ALL SELECT seq, 'self_bout', wrestler_id, season FROM raw_matches WHERE wrestler_id = opponent_id
UNION ALL SELECT seq, 'repeat', wrestler_id, season FROM raw_matches ANTI JOIN ({DEDUP_MATCHES}) USING (seq)"""

COUNT_DUPLICATE_ROWS = f"""
SELECT count(*) AS total_rows, count(*) FILTER (copies > 1) AS duplicate_rows,
       count(*) FILTER (copy_no = 2) AS duplicate_groups
FROM (SELECT count(*) OVER twins AS copies, row_number() OVER twins AS copy_no
      FROM raw_matches WINDOW twins AS (PARTITION BY {COLUMNS}))"""

PROFILE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
               count({field.name}) AS non_null_count, count(*) FILTER ({field.name}::VARCHAR = '') AS empty_count
        FROM raw_matches"""
    for field in MATCH_SCHEMA
)

VALUE_COUNTS = """
SELECT column_name, value, count(*) AS frequency,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS place
FROM (SELECT 'result' AS column_name, result AS value FROM raw_matches
      UNION ALL SELECT 'result_type', result_type FROM raw_matches
      UNION ALL SELECT 'weight_class', weight_class FROM raw_matches)
WHERE value IS NOT NULL GROUP BY column_name, value"""

INGEST_COUNTS = r"""
SELECT CASE grouping(season, school) WHEN 0 THEN 'team_season' WHEN 1 THEN 'season' ELSE 'all' END AS level,
       season, school, count(*) FILTER (on_roster) AS roster_rows, count(*) FILTER (NOT on_roster) AS match_rows
FROM (SELECT season, true AS on_roster,
             array_to_string([upper(word[1]) || lower(word[2:])
                              FOR word IN regexp_extract_all(replace(team_slug, '-', ' '), '\pL+|\PL')], '') AS school
      FROM roster_entries
      UNION ALL SELECT season, false, wrestler_school FROM raw_matches)
GROUP BY ROLLUP (season, school)"""

RECONCILE_MIRROR_ROWS = f"""
WITH meetings AS (
  SELECT match_date, least(wrestler_id, opponent_id) AS low_id, greatest(wrestler_id, opponent_id) AS high_id,
         count(*) FILTER (is_low) AS low_rows, count(*) FILTER (NOT is_low) AS high_rows,
         count(*) FILTER (is_low AND won = 1) = count(*) FILTER (NOT is_low AND lost = 1)
           AND count(*) FILTER (is_low AND lost = 1) = count(*) FILTER (NOT is_low AND won = 1) AS agree
  FROM (SELECT *, wrestler_id < opponent_id AS is_low FROM ({DATED})) WHERE wrestler_id <> opponent_id GROUP BY 1, 2, 3)
SELECT * EXCLUDE (agree),
       CASE WHEN low_id NOT IN (SELECT wrestler_id FROM raw_matches)
              OR high_id NOT IN (SELECT wrestler_id FROM raw_matches) THEN 'unlisted'
            WHEN least(low_rows, high_rows) = 0 THEN 'one_sided'
            WHEN low_rows <> high_rows THEN 'count_differs'
            WHEN NOT agree THEN 'conflict' ELSE 'agree' END AS status
FROM meetings"""

SCHOOL_SPELLINGS = """
WITH known AS (
  SELECT wrestler_id, season, any_value(wrestler_school) AS school
  FROM raw_matches GROUP BY 1, 2 HAVING count(DISTINCT wrestler_school) = 1)
SELECT opponent_school AS spelling, school, count(*) AS mentions,
       row_number() OVER (PARTITION BY opponent_school ORDER BY count(*) DESC, school) = 1 AS is_best
FROM raw_matches m JOIN known k ON k.wrestler_id = m.opponent_id AND k.season = m.season
WHERE opponent_school <> '' GROUP BY opponent_school, school"""

NEWEST_MESSAGES = """
SELECT * FROM match_feed
QUALIFY row_number() OVER (PARTITION BY wrestler_id, season, date_text, event, opponent_id
                           ORDER BY scraped_at DESC, feed_id DESC) = 1"""

_SAME_BOUT = """
r.wrestler_id = f.wrestler_id AND r.season = f.season AND r.opponent_id = f.opponent_id
AND r.date_text IS NOT DISTINCT FROM f.date_text AND r.event IS NOT DISTINCT FROM f.event"""

UPSERT_MATCH_FEED = f"""
SELECT seq, NULL::BIGINT AS feed_id, 'kept' AS action, {COLUMNS}
FROM raw_matches r WHERE NOT EXISTS (FROM match_feed f WHERE {_SAME_BOUT})
UNION ALL
SELECT seq, feed_id, if(seq IS NULL, 'inserted', 'updated'), {COLUMNS}
FROM (SELECT *, (SELECT min(seq) FROM raw_matches r WHERE {_SAME_BOUT}) AS seq FROM ({NEWEST_MESSAGES}) f)"""

_OFFERS = {
    **{
        name: f"other.{name}"
        for name in ("event", "weight_class", "result_type", "score")
    },
    "opponent": "other.wrestler",
    "wrestler": "other.opponent",
    "opponent_school": "other.wrestler_school",
    "result": "CASE other.result WHEN 'W' THEN 'L' WHEN 'L' THEN 'W' END",
}
_FILLS = {
    name: f"coalesce(m.{name}, '') = '' AND {fill_expr} <> ''"
    for name, fill_expr in sorted(_OFFERS.items())
}

REPAIR_FROM_MIRROR_ROWS = f"""
WITH m AS (SELECT *, {MATCH_DATE} AS day FROM raw_matches),
sole AS (
  FROM (SELECT DISTINCT * EXCLUDE (seq) FROM m) WHERE wrestler_id <> opponent_id
  QUALIFY count(*) OVER (PARTITION BY day, wrestler_id, opponent_id) = 1)
SELECT m.* EXCLUDE (day)
           REPLACE ({", ".join(f"if({cond}, {_OFFERS[name]}, m.{name}) AS {name}" for name, cond in _FILLS.items())}),
       flatten([{", ".join(f"if({cond}, ['{name}'], [])" for name, cond in _FILLS.items())}]) AS filled
FROM m
LEFT JOIN sole own ON own.day = m.day AND own.wrestler_id = m.wrestler_id AND own.opponent_id = m.opponent_id
LEFT JOIN sole other
  ON other.day = own.day AND other.wrestler_id = own.opponent_id AND other.opponent_id = own.wrestler_id"""
