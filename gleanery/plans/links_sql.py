"""DuckDB SQL for the queries in ``links``."""

from gleanery.plans.pages_sql import CURRENT_PAGES


def _edges_cte(links_table: str) -> str:
    return f"""edges AS MATERIALIZED (
    SELECT link.*, from_doc_id AS src, doc_id AS dst FROM {links_table} link JOIN registry ON to_url = url
    WHERE from_doc_id IN (SELECT doc_id FROM registry)
)"""


def rank_ctes(updates: int, links_table: str = "doc_links") -> str:
    """Build the CTEs ``ranks_0`` through ``ranks_<updates>``, each with doc_id and page_rank."""
    initial_ctes = f"""{_edges_cte(links_table)}, ranks_0 AS MATERIALIZED (
    SELECT doc_id, count(src) AS degree, count(*) OVER () AS n, 1 / n AS page_rank
    FROM registry LEFT JOIN edges ON doc_id = src GROUP BY doc_id
)"""
    iteration_ctes = (f"""ranks_{step + 1} AS MATERIALIZED (
    SELECT doc_id, degree, n, 0.15 / n + 0.85 * (mass / n + coalesce(inflow, 0)) AS page_rank,
        mass, previous
    FROM (
        SELECT doc_id, degree, n, page_rank AS previous,
            sum(if(degree = 0, page_rank, 0)) OVER () AS mass
        FROM ranks_{step})
    LEFT JOIN (
        SELECT dst, sum(page_rank / degree) AS inflow
        FROM edges JOIN ranks_{step} ON src = doc_id GROUP BY dst) ON dst = doc_id
)""" for step in range(updates))
    return ", ".join([initial_ctes, *iteration_ctes])


RESOLVE_EDGES = f"WITH {_edges_cte('doc_links')} SELECT link_id, src, dst FROM edges"

ADJACENCY_LISTS = f"""
WITH {_edges_cte("doc_links")}
SELECT doc_id, coalesce(list(dst ORDER BY link_id) FILTER (dst NOTNULL), []) AS neighbours,
    count(dst) AS out_degree, (SELECT count(*) FROM edges WHERE dst = doc_id) AS in_degree
FROM registry LEFT JOIN edges ON src = doc_id GROUP BY doc_id
"""

# Rank positions are omitted because nearly equal scores may sort in either order.
RANKS_AFTER_20_UPDATES = f"""
WITH {rank_ctes(20)} SELECT doc_id, url, page_rank FROM ranks_20 JOIN registry USING (doc_id)
"""

RANKS_AFTER_19_UPDATES = f"""
WITH {rank_ctes(19)} SELECT doc_id, url, page_rank FROM ranks_19 JOIN registry USING (doc_id)
"""

PAGERANK_TRACE = f"""
WITH {rank_ctes(20)}
SELECT update_no, max(mass) AS dangling_mass, sum(abs(page_rank - previous)) AS total_change,
    max(abs(page_rank - previous)) AS max_change, max(page_rank) AS top_rank
FROM ({" UNION ALL ".join(f"SELECT {n} AS update_no, * FROM ranks_{n}" for n in range(1, 21))})
GROUP BY update_no
"""

CRAWL_TO_PAGERANK = f"""
WITH {CURRENT_PAGES}, {rank_ctes(20, "page_links")}
SELECT doc_id, url, page_rank FROM ranks_20 JOIN registry USING (doc_id)
"""

PROPAGATE_MESSAGES = f"""
WITH RECURSIVE {_edges_cte("doc_links")}, active(superstep, doc_id, label) AS (
    SELECT 0, doc_id, doc_id FROM registry
    UNION ALL
    SELECT receiver.superstep + 1, receiver.doc_id, min(sender.label)
    FROM active sender JOIN edges ON sender.doc_id = src
    JOIN active receiver ON receiver.doc_id = dst
    WHERE receiver.superstep < 20 AND sender.label < receiver.label
    GROUP BY receiver.superstep, receiver.doc_id
)
SELECT doc_id, min(label) AS label, max(superstep) AS n_changes FROM active GROUP BY doc_id
"""

LINK_COMPONENTS = f"""
WITH RECURSIVE {_edges_cte("doc_links")}, both_ways AS MATERIALIZED (
    SELECT src, dst FROM edges UNION SELECT dst, src FROM edges
), labels(doc_id, label) USING KEY (doc_id) AS (
    SELECT doc_id, doc_id FROM registry
    UNION ALL
    SELECT dst, min(changed.label)
    FROM labels changed JOIN both_ways ON changed.doc_id = src
    JOIN recurring.labels known ON known.doc_id = dst
    WHERE changed.label < known.label GROUP BY dst
)
SELECT doc_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM labels
"""

LINK_DISTANCES = f"""
WITH RECURSIVE {_edges_cte("doc_links")}, hub AS MATERIALIZED (
    SELECT doc_id FROM registry LEFT JOIN edges ON dst = doc_id
    GROUP BY doc_id ORDER BY count(dst) DESC, doc_id LIMIT 1
), reached(doc_id, hops) USING KEY (doc_id) AS (
    SELECT doc_id, 0 FROM hub
    UNION ALL
    SELECT DISTINCT src, hops + 1 FROM reached JOIN edges ON dst = doc_id
    WHERE src NOT IN (SELECT doc_id FROM recurring.reached)
)
SELECT doc_id, (FROM hub) AS hub_id, hops FROM registry LEFT JOIN reached USING (doc_id)
"""
