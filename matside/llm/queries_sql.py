"""DuckDB reference SQL for the exact queries in :mod:`matside.llm.queries`, comparing unhashed words and all pairs."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Connected components: label each id in "nodes" with the smallest id reachable through "links".
_COMPONENTS_CTE = """
reach(id, reached) AS (SELECT id, id FROM nodes UNION SELECT id, other FROM reach JOIN links ON reached = one),
components AS (SELECT id, min(reached) AS component_id FROM reach GROUP BY 1)"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
  FROM nodes WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v) AND len(list_filter(v, lambda x: x <> 0)) > 0),
links AS (
  SELECT a.id AS one, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
  WHERE a.id <> b.id AND list_cosine_similarity(a.v, b.v) >= 0.93),
{_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links, component_id, id = component_id AS kept
FROM components"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (SELECT doc_id AS id, {_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS w FROM documents),
nodes AS (
  SELECT id, if(len(w) < 2, w, list_distinct(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS s
  FROM texts),
shingles AS (SELECT id, len(s) AS size, unnest(s) AS shingle FROM nodes),
links AS (
  SELECT a.id AS one, b.id AS other FROM shingles a JOIN shingles b USING (shingle)
  GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
{_COMPONENTS_CTE}
SELECT id AS doc_id, len(s) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS w FROM documents),
words AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS place FROM texts),
windows AS (
  SELECT doc_id, place,
         string_agg(word, ' ')
           OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
  FROM words QUALIFY place + 20 <= n),
repeats AS (FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
  SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
  FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY 1)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""

URL_VERDICTS = f"""
WITH rules(decision, site, prefix) AS (
  VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
         ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
urls AS (
  SELECT page_id, {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, row_number() OVER () AS row_no
  FROM pages)
SELECT page_id, host, path, site || prefix AS rule, coalesce(decision, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(site || prefix) DESC) = 1"""
