"""DuckDB SQL for the queries in ``reviews``."""

WHITE_SPACE = r"[\t-\r\x{85}\pZ]"


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def clean_text_sql(text: str) -> str:
    return f"""translate({strip_sql(f"coalesce({text}, '')")}, chr(9) || chr(10) || chr(13), '  ')"""


def parse_integer_sql(text: str, data_type: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *')
        THEN try_cast(trim({text}) AS {data_type}) END"""


def number(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN coalesce(try_cast({text} AS DOUBLE), 'inf'::DOUBLE)
        WHEN regexp_full_match({text}, '(?i)[+-]?inf(inity)?') THEN 'inf'::DOUBLE
        ELSE 0 END"""


HALF_UP = "round((helpful / total * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"
HALF_EVEN = "printf('%.2f', helpful / total * 100)::DOUBLE"

# CTEs for the raw, first-wins and any-wins counts. They expect a ``source`` table with columns
# seq, app_id, app_name, review_id, votes_helpful and n_fields.
VARIANTS = f"""
raw_stats AS (
    SELECT app_id, app_name, total AS total_reviews, helpful AS helpful_reviews_count,
        {HALF_UP} AS helpful_percentage
    FROM (
        SELECT app_id, app_name, count(*) AS total,
            count(*) FILTER ({parse_integer_sql("votes_helpful", "INTEGER")} >= 3) AS helpful
        FROM source GROUP BY ALL)
), typed AS (
    SELECT *, {parse_integer_sql("votes_helpful", "BIGINT")} AS votes
    FROM source WHERE votes_helpful IS NULL OR votes IS NOT NULL
), first_stats AS (
    SELECT app_id, app_name, total AS total_reviews, helpful AS helpful_reviews_count,
        {HALF_EVEN} AS helpful_percentage, first_seq
    FROM (
        SELECT app_id, app_name, count(*) AS total, count(*) FILTER (votes >= 3) AS helpful,
            min(seq) AS first_seq
        FROM (
            SELECT * FROM typed WHERE review_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq) = 1)
        GROUP BY ALL)
), judged AS (
    SELECT *, votes >= 3 AS is_helpful, CASE
        WHEN n_fields < 10 THEN 'short_record'
        WHEN app_id = '' THEN 'blank_app_id'
        WHEN review_id = '' THEN 'blank_review_id'
        WHEN isinf(votes) THEN 'infinite_votes' END AS reject_reason
    FROM (
        SELECT *, {number("votes_helpful")} AS votes
        FROM (
            SELECT * REPLACE (
                {clean_text_sql("app_id")} AS app_id, {clean_text_sql("app_name")} AS app_name,
                {clean_text_sql("review_id")} AS review_id, {clean_text_sql("votes_helpful")} AS votes_helpful)
            FROM source))
), flags AS (
    SELECT * FROM judged WHERE reject_reason IS NULL
), any_stats AS (
    SELECT app_id, app_name, total AS total_reviews, helpful AS helpful_reviews_count,
        {HALF_EVEN} AS helpful_percentage
    FROM (
        SELECT app_id, arg_max(app_name, seq) AS app_name, count(DISTINCT review_id) AS total,
            count(DISTINCT review_id) FILTER (is_helpful) AS helpful
        FROM flags GROUP BY app_id)
)"""

_WITH = f"WITH source AS (SELECT *, 12 AS n_fields FROM reviews), {VARIANTS}"

REVIEW_STATS_RAW = f"{_WITH} SELECT * FROM raw_stats"

REVIEW_STATS_FIRST = f"{_WITH} SELECT * EXCLUDE (first_seq) FROM first_stats"

REVIEW_STATS_ANY = f"{_WITH} SELECT * FROM any_stats"

REVIEW_VARIANTS_COMPARE = f"""{_WITH}, counted(variant, app_id, total, helpful) AS (
    SELECT 'raw', app_id, total_reviews, helpful_reviews_count FROM raw_stats
    UNION ALL SELECT 'first', app_id, total_reviews, helpful_reviews_count FROM first_stats
    UNION ALL SELECT 'any', app_id, total_reviews, helpful_reviews_count FROM any_stats
)
SELECT app_id,
    sum(if(variant = 'raw', total, 0))::BIGINT AS raw_total,
    sum(if(variant = 'raw', helpful, 0))::BIGINT AS raw_helpful,
    sum(if(variant = 'first', total, 0))::BIGINT AS first_total,
    sum(if(variant = 'first', helpful, 0))::BIGINT AS first_helpful,
    sum(if(variant = 'any', total, 0))::BIGINT AS any_total,
    sum(if(variant = 'any', helpful, 0))::BIGINT AS any_helpful
FROM counted GROUP BY app_id
"""

REVIEW_COPY_CONFLICTS = f"""{_WITH}
SELECT review_id, count(*) AS n_copies, count(DISTINCT app_id) AS n_games,
    count(*) FILTER (is_helpful) AS n_helpful, min(seq) AS first_seq,
    arg_min(app_id, seq) AS first_app_id, arg_min(is_helpful, seq) AS first_is_helpful
FROM flags GROUP BY review_id HAVING n_games > 1 OR count(DISTINCT is_helpful) > 1
"""

VOTE_READINGS = f"""
SELECT votes_helpful, n_rows, strict_votes,
    CASE WHEN isfinite(value) THEN trunc(value) + 0.0 END AS lenient_votes,
    coalesce(strict_votes >= 3, false) <> coalesce(lenient_votes >= 3, false) AS disagree
FROM (
    SELECT votes_helpful, count(*) AS n_rows, {parse_integer_sql("votes_helpful", "INTEGER")} AS strict_votes,
        {number(strip_sql("votes_helpful"))} AS value
    FROM reviews GROUP BY votes_helpful)
"""

DEDUP_FIRST = """
SELECT review_id, seq, app_id, app_name, votes_helpful,
    count(*) OVER (PARTITION BY review_id) AS n_copies
FROM reviews WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq) = 1
"""

DEDUP_ANY = f"""{_WITH}
SELECT app_id, review_id, bool_or(is_helpful) AS is_helpful, count(*) AS n_copies
FROM flags GROUP BY ALL
"""

NEW_REVIEWS = """
SELECT seq, app_id, app_name, review_id, votes_helpful
FROM reviews batch
WHERE load_date = (SELECT max(load_date) FROM reviews) AND review_id IS NOT NULL
    AND NOT EXISTS (
        FROM reviews old WHERE old.review_id = batch.review_id AND old.load_date < batch.load_date)
"""

LAST_NAME_PER_APP = f"""{_WITH}
SELECT app_id, arg_max(app_name, seq) AS app_name, max(seq) AS last_seq,
    count(DISTINCT app_name) AS n_names
FROM flags GROUP BY app_id
"""

MART_BACKFILL = f"""{_WITH}
SELECT calc_date, app_id, app_name, helpful AS helpful_reviews_count,
    {HALF_EVEN} AS helpful_percentage, 'Hadoop' AS source
FROM (
    SELECT calc_date, app_id, arg_max(app_name, seq) AS app_name,
        count(DISTINCT review_id) AS total, count(DISTINCT review_id) FILTER (is_helpful) AS helpful
    FROM (SELECT DISTINCT load_date AS calc_date FROM reviews) JOIN flags ON load_date <= calc_date
    GROUP BY calc_date, app_id)
"""
