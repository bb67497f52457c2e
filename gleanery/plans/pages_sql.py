"""DuckDB SQL for the queries in ``pages``.

Parsing supports HTML 4 entities and assumes properly terminated markup with no nested noscript.
"""

from html.entities import name2codepoint

_TAG_REST = """(?:"[^"]*"|''[^'']*''|[^>"''])*>"""
_HIDDEN = "|".join(
    [
        "<!--.*?-->",
        *(rf"<{tag}\b.*?</{tag}\s*>" for tag in ("script", "style", "noscript")),
    ]
)
_MARKUP = f"(?is){_HIDDEN}|</?[a-z]{_TAG_REST}|<[!?][^>]*>"
_VALUE = r"""(?:"([^"]*)"|''([^'']*)''|([^\s>]*))"""
_HREF = rf"""(?is)^<a(?:\s(?:"[^"]*"|''[^'']*''|[^>"''])*?)??\shref\s*=\s*{_VALUE}.*"""
_ENTITIES = ", ".join(f"'&{name};': {code}" for name, code in name2codepoint.items())


def tokenize_sql(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '[a-z0-9а-я]+')"


def _decode_entities_sql(text: str) -> str:
    return f"""coalesce(array_to_string(list_transform(
        regexp_extract_all({text}, '&#?[0-9A-Za-z]+;|&|[^&]+'),
        lambda piece: coalesce(chr(CASE
            WHEN regexp_full_match(piece, '&#[0-9]+;') THEN piece[3:-2]::INTEGER
            WHEN regexp_full_match(piece, '(?i)&#x[0-9a-f]+;') THEN ('0x' || piece[4:-2])::INTEGER
            ELSE (MAP {{{_ENTITIES}}})[piece] END), piece)), ''), '')"""


# CTEs that extract ``texts`` and ``links`` from a ``chosen`` table with fetch_id, url and html.
_PARSED = rf"""
texts AS (
    SELECT fetch_id, url, {_decode_entities_sql(f"regexp_replace(html, '{_MARKUP}', '', 'g')")} AS content
    FROM chosen
), anchors AS (
    SELECT fetch_id, url, unnest(tags) AS tag, generate_subscripts(tags, 1) AS link_no
    FROM (
        SELECT fetch_id, url, list_filter(
            regexp_extract_all(html, '{_MARKUP}'),
            lambda tag: regexp_matches(tag, '{_HREF}')) AS tags
        FROM chosen)
), hrefs AS (
    SELECT fetch_id, link_no, url, href,
        regexp_extract(url, '^([a-zA-Z][a-zA-Z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(.*)',
            ['scheme', 'host', 'path', 'query', 'fragment']) AS base,
        regexp_extract(href, '^([a-zA-Z][a-zA-Z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(.*)',
            ['scheme', 'host', 'path', 'query', 'fragment']) AS link
    FROM (SELECT *, {_decode_entities_sql(rf"regexp_replace(tag, '{_HREF}', '\1\2\3')")} AS href FROM anchors)
), merged AS (
    SELECT *, link.scheme || link.host <> '' AS stands_alone, string_split(CASE
        WHEN stands_alone OR link.path[1] = '/' THEN link.path
        WHEN link.path = '' THEN base.path
        WHEN base.path = '' THEN '/' || link.path
        ELSE regexp_replace(base.path, '[^/]*$', '') || link.path END, '/') AS segments
    FROM hrefs
), links AS (
    SELECT fetch_id, link_no::INTEGER AS link_no, href, if(href = '', url,
        if(link.scheme = '', base.scheme, link.scheme) || if(stands_alone, link.host, base.host)
        || list_reduce(segments, lambda path, segment: CASE segment
            WHEN '.' THEN path
            WHEN '..' THEN regexp_replace(path, '/[^/]*$', '')
            ELSE path || '/' || segment END)
        || if(segments[-1] IN ('.', '..'), '/', '')
        || if(stands_alone OR link.path || link.query <> '', link.query, base.query)
        || link.fragment) AS to_url
    FROM merged
)"""

_ALL_PAGES = f"""
WITH chosen AS (
    SELECT DISTINCT fetch_id, url, html FROM page_fetches WHERE http_status < 400 AND html NOTNULL
), {_PARSED}"""

# CTEs for each document's latest successful fetch (``chosen``), ``page_counts`` and ``page_links``.
CURRENT_PAGES = f"""
chosen AS MATERIALIZED (
    SELECT doc_id, fetch_id, url, html FROM page_fetches JOIN registry USING (url)
    WHERE http_status < 400 AND html NOTNULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), {_PARSED}, page_counts AS (
    SELECT doc_id, fetch_id, word, count(*) AS tf, min(word_no) AS word_no
    FROM (
        SELECT doc_id, fetch_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
        FROM (SELECT fetch_id, {tokenize_sql("content")} AS words FROM texts)
        JOIN chosen USING (fetch_id))
    GROUP BY ALL
), page_links AS (
    SELECT doc_id AS from_doc_id, link_no, to_url FROM links JOIN chosen USING (fetch_id)
)"""

PAGE_SCAN = f"""
WITH {CURRENT_PAGES}
SELECT doc_id, url, fetch_id, length(html) AS html_chars,
    (SELECT count(DISTINCT fetch_id) FROM page_fetches WHERE url = registry.url) AS n_fetches
FROM registry LEFT JOIN chosen USING (doc_id, url)
"""

PAGE_TEXT = rf"""{_ALL_PAGES}
SELECT fetch_id, url, trim(regexp_replace(content, '[\t-\r\x{{85}}\pZ]+', ' ', 'g')) AS visible_text
FROM texts
"""

PAGE_LINKS = f"{_ALL_PAGES} SELECT * FROM links"

CRAWL_FRONTIER = """
SELECT to_url, count(*) AS n_links, count(DISTINCT from_doc_id) AS n_documents,
    min(link_id) AS first_link_id
FROM doc_links
WHERE from_doc_id IN (SELECT doc_id FROM registry) AND regexp_matches(to_url, '^https?://')
    AND to_url NOT IN (SELECT url FROM registry)
GROUP BY to_url
"""

DEAD_LINKS = """
WITH attempts AS (
    SELECT *, count(*) FILTER (is_good) OVER backwards AS successes_since,
        row_number() OVER backwards AS age
    FROM (
        SELECT DISTINCT url, fetch_id, fetched_at, http_status,
            coalesce(http_status < 400 AND html IS NOT NULL, false) AS is_good
        FROM page_fetches)
    WINDOW backwards AS (PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC)
), dead AS (
    SELECT url AS to_url, max(http_status) FILTER (age = 1) AS http_status,
        arg_min(fetch_id, age) FILTER (is_good) AS last_good_fetch_id,
        count(*) FILTER (successes_since = 0) AS n_failures
    FROM attempts GROUP BY url HAVING n_failures > 0
)
SELECT from_doc_id, to_url, url AS from_url, count(*) AS n_links, http_status, last_good_fetch_id,
    n_failures
FROM doc_links JOIN dead USING (to_url) JOIN registry ON doc_id = from_doc_id GROUP BY ALL
"""

TERM_FREQUENCY = f"""
SELECT doc_id, word, count(*) AS tf
FROM (SELECT doc_id, unnest({tokenize_sql("text")}) AS word FROM documents) GROUP BY ALL
"""
