"""DuckDB SQL for the queries in ``index``."""

from gleanery.plans.pages_sql import CURRENT_PAGES

INVERTED_INDEX = """
SELECT word, doc_id, tf, row_number() OVER (PARTITION BY word ORDER BY doc_id) AS list_place,
    count(*) OVER (PARTITION BY word) AS list_length
FROM postings JOIN vocabulary USING (word_id)
"""

INVERSE_DOC_FREQUENCY = """
SELECT word_id, word, count(*) AS df, ln((SELECT count(*) FROM registry) / count(*)) AS idf
FROM postings JOIN vocabulary USING (word_id)
WHERE EXISTS (FROM registry) GROUP BY word_id, word
"""

DOCUMENT_TOP_TERMS = f"""
SELECT doc_id, word, row_number() OVER (
        PARTITION BY doc_id ORDER BY round(tf * idf, 9) DESC, word_id)::INTEGER AS place,
    tf, tf * idf AS weight
FROM postings JOIN registry USING (doc_id) JOIN ({INVERSE_DOC_FREQUENCY}) USING (word_id)
QUALIFY place <= 10
"""

INDEX_INTEGRITY_AUDIT = """
SELECT 'posting_without_document' AS problem, doc_id AS subject_id, count(*) AS n_rows
FROM postings ANTI JOIN registry USING (doc_id) GROUP BY doc_id
UNION ALL
SELECT 'posting_without_word', word_id, count(*)
FROM postings ANTI JOIN vocabulary USING (word_id) GROUP BY word_id
UNION ALL
SELECT 'link_without_document', from_doc_id, count(*)
FROM doc_links ANTI JOIN registry ON from_doc_id = doc_id GROUP BY from_doc_id
UNION ALL
SELECT 'unindexed_document', doc_id, 1 FROM registry ANTI JOIN postings USING (doc_id)
UNION ALL
SELECT 'unused_word', word_id, 1 FROM vocabulary ANTI JOIN postings USING (word_id)
"""

INDEX_REPAIR = """
WITH judged AS (
    SELECT doc_id, word_id, tf, url IS NOT NULL AND word IS NOT NULL AS stays
    FROM postings LEFT JOIN registry USING (doc_id) LEFT JOIN vocabulary USING (word_id)
)
SELECT 'document' AS entry_kind, doc_id AS entry_id, count(*) FILTER (stays) AS n_postings,
    coalesce(sum(tf) FILTER (stays), 0)::BIGINT AS total_tf,
    count(*) FILTER (NOT stays) AS n_removed,
    (SELECT count(*) FROM doc_links WHERE from_doc_id = doc_id) AS n_links
FROM registry LEFT JOIN judged USING (doc_id) GROUP BY doc_id
UNION ALL
SELECT 'word', word_id, count(*) FILTER (stays), (sum(tf) FILTER (stays))::BIGINT,
    count(*) FILTER (NOT stays), NULL
FROM judged GROUP BY word_id HAVING bool_or(stays)
"""

INDEX_STORE = """
SELECT doc_id, url,
    (SELECT count(*) FROM postings JOIN vocabulary USING (word_id)
        WHERE postings.doc_id = registry.doc_id) AS n_words,
    (SELECT count(*) FROM doc_links WHERE from_doc_id = doc_id) AS n_links
FROM registry
"""

BUILD_INDEX = f"""
WITH {CURRENT_PAGES}, words AS (
    SELECT word, row_number() OVER (ORDER BY min((doc_id, word_no))) AS word_id
    FROM page_counts GROUP BY word
)
SELECT doc_id, word_id, word, tf FROM page_counts JOIN words USING (word)
"""

UPDATE_INDEX = f"""
WITH {CURRENT_PAGES}, counts AS (
    SELECT doc_id, tf FROM page_counts
    UNION ALL
    SELECT doc_id, tf
    FROM postings LEFT JOIN vocabulary USING (word_id) ANTI JOIN page_counts USING (doc_id, word)
), all_links AS (
    SELECT from_doc_id FROM doc_links UNION ALL SELECT from_doc_id FROM page_links
)
SELECT doc_id, doc_id IN (SELECT doc_id FROM chosen) AS refreshed,
    (SELECT count(*) FROM counts WHERE counts.doc_id = registry.doc_id) AS n_words,
    (SELECT coalesce(sum(tf), 0)::BIGINT FROM counts
        WHERE counts.doc_id = registry.doc_id) AS n_tokens,
    (SELECT count(*) FROM all_links WHERE from_doc_id = doc_id) AS n_links
FROM registry
"""

_OLD_AND_NEW = f"""
WITH {CURRENT_PAGES}, compared AS (
    SELECT doc_id, word, old.tf AS old_tf, page_counts.tf AS new_tf
    FROM (FROM postings JOIN vocabulary USING (word_id)) old
    FULL JOIN page_counts USING (doc_id, word)
)"""

REINDEX_PAGES = f"""{_OLD_AND_NEW}
SELECT * FROM compared SEMI JOIN chosen USING (doc_id) WHERE old_tf IS DISTINCT FROM new_tf
"""

UPSERT_POSTINGS = f"""{_OLD_AND_NEW}
SELECT doc_id, word, coalesce(new_tf, old_tf) AS tf,
    CASE WHEN new_tf ISNULL THEN 'kept' WHEN old_tf ISNULL THEN 'inserted'
        ELSE 'replaced' END AS outcome
FROM compared
"""

APPEND_LINKS = f"""
WITH {CURRENT_PAGES}
SELECT link_id, from_doc_id, to_url FROM doc_links
UNION ALL
SELECT (SELECT coalesce(max(link_id), 0) FROM doc_links)
    + row_number() OVER (ORDER BY from_doc_id, link_no), from_doc_id, to_url
FROM page_links
"""

REGISTER_WORDS = f"""
WITH {CURRENT_PAGES}
SELECT word_id, word, false AS is_new FROM vocabulary
UNION ALL
SELECT (SELECT coalesce(max(word_id), 0) FROM vocabulary)
    + row_number() OVER (ORDER BY min((doc_id, word_no))), word, true
FROM page_counts ANTI JOIN vocabulary USING (word) GROUP BY word
"""

REGISTER_DOCUMENTS = """
SELECT doc_id, url, false AS is_new FROM registry
UNION ALL
SELECT (SELECT coalesce(max(doc_id), 0) FROM registry)
    + row_number() OVER (ORDER BY min(request_id)), argument, true
FROM index_requests ANTI JOIN registry ON argument = url
WHERE request_kind = 'register_document' AND argument NOTNULL GROUP BY argument
"""

KNOWN_DOCUMENTS = """
SELECT DISTINCT argument AS url, doc_id NOTNULL AS is_known, doc_id
FROM index_requests LEFT JOIN registry ON argument = registry.url
WHERE request_kind IN ('register_document', 'unregister_document') AND argument NOTNULL
"""

# CTEs for the document and word IDs deleted by unregister requests.
REMOVED_IDS = """
removed_documents AS (
    SELECT doc_id FROM registry
    WHERE url IN (SELECT argument FROM index_requests WHERE request_kind = 'unregister_document')
), removed_words AS (
    SELECT word_id FROM vocabulary
    WHERE word IN (SELECT argument FROM index_requests WHERE request_kind = 'unregister_word')
)"""

UNREGISTER_DOCUMENTS = f"""
WITH {REMOVED_IDS}
SELECT doc_id, url,
    (SELECT count(*) FROM postings WHERE postings.doc_id = ids.doc_id) AS n_postings,
    (SELECT count(*) FROM doc_links WHERE from_doc_id = ids.doc_id) AS n_links
FROM (
    SELECT doc_id FROM registry UNION SELECT doc_id FROM postings
    UNION SELECT from_doc_id FROM doc_links EXCEPT FROM removed_documents) ids
LEFT JOIN registry USING (doc_id)
"""

UNREGISTER_WORDS = f"""
WITH {REMOVED_IDS}
SELECT word_id, word, count(tf) AS n_postings, coalesce(sum(tf), 0)::BIGINT AS total_tf
FROM (FROM vocabulary FULL JOIN postings USING (word_id)) ANTI JOIN removed_words USING (word_id)
GROUP BY word_id, word
"""
