"""DuckDB SQL for the CSV import queries. Assumes the files are correctly quoted."""

from matside.queries.wrestlers_sql import WRESTLER_SNAPSHOT
from matside.schemas import CSV_HEADER, MATCH_SCHEMA

_TYPED_FIELDS = ", ".join(
    f"fields[{index}]::{field.dataType.simpleString()} AS {field.name}"
    for index, field in enumerate(MATCH_SCHEMA, 1)
)
_UNQUOTED = """nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')"""

READ_MATCHES_CSV = rf"""
WITH files AS (
    SELECT file_path, regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '("[^"]*"|[^"\r\n])+') AS records
    FROM result_files
), records AS (
    SELECT file_path, generate_subscripts(records, 1) AS place, unnest(records) AS record FROM files
), parsed AS (
    SELECT file_path, place,
        [{_UNQUOTED} FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^",]*),', 1)] AS fields
    FROM records
)
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY place) - 1 AS record_no, {_TYPED_FIELDS}
FROM parsed
WHERE file_path IN (SELECT file_path FROM parsed WHERE place = 1 AND fields = {list(CSV_HEADER)})
    AND len(fields) = 13 AND regexp_full_match(fields[1], '[0-9]{{4}}')
    AND regexp_full_match(fields[9], '[0-9]{{1,18}}') AND regexp_full_match(fields[12], '[0-9]{{1,18}}')
"""

CSV_TO_SNAPSHOT = f"""
WITH raw_matches AS (
    SELECT row_number() OVER (ORDER BY file_path, record_no) AS seq, * EXCLUDE (file_path, record_no)
    FROM ({READ_MATCHES_CSV})
)
FROM ({WRESTLER_SNAPSHOT})
"""
