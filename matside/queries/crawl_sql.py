"""DuckDB SQL for the queries in :mod:`matside.queries.crawl` that do not parse HTML."""

SCAN_PAGES = """
WITH paths AS (
  SELECT url, html, regexp_replace(split_part(split_part(url, '#', 1), '?', 1), '^[A-Za-z]+://[^/]*', '') AS path
  FROM site_pages),
kinds AS (
  SELECT *, split(path, '/') AS part,
         CASE WHEN path = '/d1/rankings/dual' THEN 'rankings'
              WHEN regexp_full_match(path, '/season/[0-9]{4}/team/[0-9]{1,18}/[^/]+/profile') THEN 'roster'
              WHEN regexp_full_match(path, '/wrestler/[0-9]{1,18}/[^/]+/profile') THEN 'profile'
              ELSE 'other' END AS kind
  FROM paths)
SELECT url, kind,
       CASE kind WHEN 'roster' THEN part[3] END::INT AS season,
       CASE kind WHEN 'roster' THEN part[5] END::BIGINT AS team_id,
       CASE kind WHEN 'profile' THEN part[3] END::BIGINT AS wrestler_id,
       CASE kind WHEN 'roster' THEN part[6] WHEN 'profile' THEN part[4] END AS slug,
       coalesce(html, '') <> '' AS has_html
FROM kinds"""

UPSERT_PAGE_STORE = """
WITH newest AS (
  SELECT * FROM page_recaptures WHERE http_status = 200 AND html <> ''
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1),
taken AS (
  SELECT n.url, n.fetched_at, n.capture_id, sha256(n.html) AS html_sha256,
         CASE WHEN s.url IS NULL THEN 'inserted' WHEN s.html = n.html THEN 'refreshed' ELSE 'changed' END AS change
  FROM newest n LEFT JOIN site_pages s ON s.url = n.url
  WHERE coalesce(s.html, '') = '' OR s.fetched_at < n.fetched_at)
SELECT * FROM taken
UNION ALL
SELECT url, fetched_at, NULL, sha256(html), 'kept' FROM site_pages WHERE url NOT IN (SELECT url FROM taken)"""
