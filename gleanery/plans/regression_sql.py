"""DuckDB SQL for the queries in ``regression`` that need no solver and no random numbers."""

_WITH = """
WITH cells AS (
    SELECT row_id, unnest(range(32)) AS j, unnest([1.0::DOUBLE] || x || [y]) AS v
    FROM regression_rows
    WHERE len(x) = 30 AND len(list_filter(x, lambda value: isfinite(value))) = 30 AND isfinite(y)
)"""

DESIGN_MATRIX_CELLS = f"""{_WITH}
SELECT if(cells.j < 31, 'X', 'y') AS matrix_name, row_id AS i, cells.j % 31 AS j, v FROM cells
"""

NORMAL_EQUATIONS = f"""{_WITH}
SELECT a.j::INTEGER AS i, b.j::INTEGER AS j, sum(a.v * b.v) AS v
FROM cells a JOIN cells b USING (row_id) WHERE a.j < 31 GROUP BY a.j, b.j
"""
