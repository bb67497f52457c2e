"""DuckDB SQL for the queries in ``search``."""

from gleanery.plans.index_sql import REMOVED_IDS
from gleanery.plans.links_sql import rank_ctes
from gleanery.plans.pages_sql import CURRENT_PAGES, tokenize_sql

# CTEs that compute TAAT and DAAT hits from ``entries`` (doc_id, word, tf) and ``known`` (doc_id, url).
_HITS = f"""
terms AS (
    SELECT query_id, max_hits, word, count(*) AS repeats, min(term_no) AS term_no
    FROM (
        SELECT query_id, coalesce(max_hits, 10) AS max_hits, unnest(words) AS word,
            generate_subscripts(words, 1) AS term_no
        FROM (SELECT *, {tokenize_sql("query_text")} AS words FROM search_requests))
    GROUP BY ALL
), weighted AS (
    SELECT *, ln((SELECT count(*) FROM known) / count(*) OVER (PARTITION BY word)) AS idf
    FROM entries WHERE EXISTS (FROM known)
), taat AS (
    SELECT query_id, doc_id, row_number() OVER (
            PARTITION BY query_id
            ORDER BY round(sum(repeats * tf * idf), 9) DESC, min(term_no), doc_id
        )::INTEGER AS place,
        sum(repeats * tf * idf) AS score
    FROM terms JOIN weighted USING (word) GROUP BY query_id, max_hits, doc_id
    QUALIFY place <= max_hits
), daat AS (
    SELECT query_id, doc_id, row_number() OVER (
            PARTITION BY query_id ORDER BY round(sum(tf * idf), 9) DESC, doc_id)::INTEGER AS place,
        sum(tf * idf) AS score
    FROM terms JOIN weighted USING (word) GROUP BY query_id, max_hits, doc_id
    QUALIFY place <= max_hits
)"""

_STORED = f"""
WITH known AS (FROM registry), entries AS (FROM postings JOIN vocabulary USING (word_id)),
{_HITS}"""


def _with_urls(hits: str) -> str:
    return f"""SELECT {hits}.*, coalesce(url, '???') AS url
        FROM {hits} LEFT JOIN known USING (doc_id)"""


SEARCH_TAAT = f"{_STORED} {_with_urls('taat')}"

SEARCH_DAAT = f"{_STORED} {_with_urls('daat')}"

SEARCH_VARIANTS_COMPARE = f"""{_STORED}
SELECT query_id, doc_id, taat.place AS taat_place, daat.place AS daat_place
FROM taat FULL JOIN daat USING (query_id, doc_id)
"""

SEARCH_MATCH_COUNTS = f"""{_STORED}, matched AS (
    SELECT query_id, doc_id, count(*) AS n FROM terms JOIN entries USING (word) GROUP BY ALL
), sizes AS (
    SELECT query_id, count(word)::INTEGER AS n_terms,
        (count(word) FILTER (word NOT IN (SELECT word FROM entries)))::INTEGER AS n_unknown
    FROM search_requests LEFT JOIN terms USING (query_id) GROUP BY query_id
)
SELECT query_id, n_terms, n_unknown, count(n) AS n_any, count(*) FILTER (n = n_terms) AS n_all
FROM sizes LEFT JOIN matched USING (query_id) GROUP BY ALL
"""

SEARCH_EXPLAIN = f"""{_STORED}
SELECT query_id, doc_id, place, word, repeats, tf, idf, repeats * tf * idf AS contribution
FROM taat JOIN terms USING (query_id) JOIN weighted USING (doc_id, word)
"""

SEARCH_WITH_PAGERANK = f"""{_STORED}, {rank_ctes(20)}
SELECT daat.*, page_rank FROM daat LEFT JOIN ranks_20 USING (doc_id)
"""

SEARCH_AFTER_UNREGISTER = f"""
WITH {REMOVED_IDS}, known AS (
    FROM registry ANTI JOIN removed_documents USING (doc_id)
), entries AS (
    FROM postings JOIN vocabulary USING (word_id)
    ANTI JOIN removed_documents USING (doc_id) ANTI JOIN removed_words USING (word_id)
), {_HITS} {_with_urls("daat")}
"""

CRAWL_TO_SEARCH = f"""
WITH {CURRENT_PAGES}, known AS (FROM registry), entries AS (FROM page_counts), {_HITS}
{_with_urls("daat")}
"""
