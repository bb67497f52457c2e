"""DuckDB SQL for the queries in ``review_files``."""

from gleanery.plans.reviews_sql import HALF_EVEN, VARIANTS, strip_sql
from gleanery.sources.review_csv import ALL_FIELDS, REVIEW_FIELDS

_FIELDS = ", ".join(
    f"nullif(fields[{n}], '') AS {name}" for n, name in enumerate(ALL_FIELDS, 1)
)

# DuckDB decodes invalid bytes as "?", so literal question marks are temporarily mapped to U+FFFF.
_TEXT = r"""translate(
    decode(replace(record_bytes::VARCHAR, '?', '\xEF\xBF\xBF')::BLOB, 'replace'),
    '?' || chr(65535), chr(65533) || '?')"""

_WITH = f"""
WITH records AS (
    SELECT file_name, record_no, row_number() OVER (ORDER BY file_name, record_no) AS seq,
        fields, len(fields)::INTEGER AS n_fields, {_FIELDS},
        record_no = 1 AND coalesce(contains(lower(fields[2]), 'app_id'), false) AS is_header
    FROM (
        SELECT *, list_transform(
            regexp_extract_all({_TEXT} || ',', '((?:"[^"]*")+|[^,]*),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields
        FROM review_csv)
), source AS (
    SELECT * FROM records WHERE NOT is_header
), {VARIANTS}"""

CSV_INGEST_TEXT = (
    f"{_WITH} SELECT file_name, record_no, {', '.join(ALL_FIELDS)} FROM source"
)

CSV_INGEST_TYPED = f"""{_WITH}
SELECT file_name, record_no, app_id, app_name, review_id, votes AS votes_helpful FROM typed
"""

CSV_REJECTED_RECORDS = f"""{_WITH}
SELECT file_name, record_no, reject_reason, n_fields FROM judged WHERE reject_reason IS NOT NULL
"""

INGEST_COUNTERS = f"""{_WITH}
SELECT file_name, count(*) AS processed, count(*) FILTER (records.is_header) AS headers,
    count(judged.seq) - count(reject_reason) AS emitted, count(reject_reason) AS rejected
FROM records LEFT JOIN judged USING (file_name, record_no) GROUP BY file_name
"""

REVIEW_TOP_GAMES = f"""{_WITH}
SELECT row_number() OVER (
        ORDER BY helpful_reviews_count DESC, app_id NULLS FIRST, app_name NULLS FIRST
    )::INTEGER AS place, app_id, app_name, helpful_reviews_count, helpful_percentage
FROM raw_stats QUALIFY place <= 20
"""

REVIEW_REPORT_FIRST_WINS = f"""{_WITH}
SELECT * EXCLUDE (first_seq),
    row_number() OVER (ORDER BY helpful_reviews_count DESC, first_seq) AS place,
    coalesce(app_name, '<NA>') || ' (ID: ' || coalesce(app_id, '<NA>') || ') - '
        || helpful_reviews_count || ' (' || helpful_percentage || '%)' AS report_line
FROM first_stats
"""

REVIEW_REPORT_ANY_WINS = f"""{_WITH}
SELECT *, row_number() OVER (
        ORDER BY helpful_reviews_count DESC, helpful_percentage DESC, app_name, app_id) AS place,
    app_name || ' (ID' || app_id || ') - ' || helpful_reviews_count
        || ' (' || rtrim(rtrim(printf('%.2f', helpful_percentage), '0'), '.') || '%)' AS report_line
FROM any_stats
"""

REVIEW_STATS_CSV_EXPORT = f"{_WITH} SELECT * FROM raw_stats"

_NAMED_FIELDS = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in REVIEW_FIELDS
)

REVIEW_STATS_BY_HEADER = f"""
WITH records AS ({_WITH} SELECT * FROM records), headers AS (
    SELECT file_name, list_transform(fields, lambda field: lower(field)) AS names
    FROM records WHERE record_no = 1
), source AS (
    SELECT seq, n_fields, {_NAMED_FIELDS} FROM records JOIN headers USING (file_name)
    WHERE record_no > 1 AND {sorted(REVIEW_FIELDS)}
        = list_sort(list_filter(names, lambda name: name IN {REVIEW_FIELDS}))
), {VARIANTS} SELECT * FROM raw_stats
"""

REVIEW_FLAGS_EXPORT = f"""{_WITH}
SELECT app_id, app_name, review_id, is_helpful::INTEGER AS is_helpful FROM flags
"""

FLAG_STATS_EXPORT = f"""
SELECT app_id, app_name, helpful AS helpful_reviews_count, {HALF_EVEN} AS helpful_percentage
FROM (
    SELECT fields[1] AS app_id, arg_max(fields[2], line_no) AS app_name,
        count(DISTINCT fields[3]) AS total,
        count(DISTINCT fields[3]) FILTER (regexp_full_match(fields[4], ' *[+]?0*1 *')) AS helpful
    FROM (SELECT line_no, string_split({strip_sql("line_text")}, chr(9)) AS fields FROM flag_lines)
    WHERE regexp_full_match(fields[4], ' *[+-]?[0-9]+ *')
    GROUP BY fields[1])
"""

MART_RAW = f"{_WITH} SELECT *, 'Spark' AS source, DATE '2025-12-14' AS calc_date FROM raw_stats"

MART_DEDUP = f"""{_WITH}
SELECT * EXCLUDE (total_reviews), 'Hadoop' AS source, DATE '2025-12-14' AS calc_date FROM any_stats
"""

MARTS_ALL = f"""{_WITH}
SELECT 'Spark' AS source, *, DATE '2025-12-14' AS calc_date FROM raw_stats
UNION ALL SELECT 'Hadoop', * REPLACE (NULL AS total_reviews), DATE '2025-12-14' FROM any_stats
"""
