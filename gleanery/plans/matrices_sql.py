"""DuckDB SQL for the queries in ``matrices``."""

MATRIX_SHAPE = """
WITH shapes AS (
    SELECT matrix_name, max(i) + 1 AS n_rows, max(j) + 1 AS n_cols FROM matrix_cells GROUP BY ALL
)
SELECT a.matrix_name AS left_name, b.matrix_name AS right_name, a.n_rows AS left_rows,
    a.n_cols AS left_cols, b.n_rows AS right_rows, b.n_cols AS right_cols,
    a.n_cols = b.n_rows AS can_multiply
FROM shapes a, shapes b
"""

MATRIX_TRANSPOSE = (
    "SELECT matrix_name, cell.j AS i, cell.i AS j, v FROM matrix_cells cell"
)

MATRIX_TO_ROWS = """
SELECT matrix_name, i, list(coalesce(v, 0) ORDER BY j) AS row_values
FROM (
    SELECT matrix_name, i, unnest(range(width)) AS j
    FROM (
        SELECT DISTINCT matrix_name, i, max(j + 1) OVER (PARTITION BY matrix_name) AS width
        FROM matrix_cells WHERE matrix_name IN ('A', 'B')))
LEFT JOIN matrix_cells USING (matrix_name, i, j)
GROUP BY matrix_name, i
"""

MATRIX_MULTIPLY = """
WITH a AS (FROM matrix_cells WHERE matrix_name = 'A'),
    b AS (FROM matrix_cells WHERE matrix_name = 'B')
SELECT i, j, coalesce(v, 0) AS v
FROM (FROM (SELECT DISTINCT i FROM a), (SELECT DISTINCT j FROM b))
LEFT JOIN (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM a JOIN b ON a.j = b.i GROUP BY ALL)
    USING (i, j)
"""

SPARSE_MATRIX_MULTIPLY = """
SELECT a.i, b.j, sum(a.v * b.v) AS v FROM matrix_cells a JOIN matrix_cells b ON a.j = b.i
WHERE a.matrix_name = 'S' AND b.matrix_name = 'S' GROUP BY ALL
"""
