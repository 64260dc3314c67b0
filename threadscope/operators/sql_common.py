"""Shared DuckDB SQL fragments for the DuckDB queries that state expected results for the tests.

The fragments restate the typed-comments rules (numbers trimmed of spaces, tabs and line
breaks; UTC buckets by arithmetic on epoch seconds) so each of those queries reads the raw
`comments` view the same way the Spark jobs do.
"""

# CTE `c`: comments with integer t (created_utc), s (score) and UTC date, day and hour.
TYPED_COMMENTS_CTE = """
c AS (
  SELECT *,
         CAST(trim(created_utc, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS t,
         CAST(trim(score, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS s
  FROM comments),
cb AS (
  SELECT *,
         DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER) AS d,
         CAST(dayofmonth(DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER)) AS INTEGER) AS dom,
         CAST((((t % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS hod
  FROM c)
"""


def with_typed(statement: str, *ctes: str) -> str:
    """Prefix a final statement with the typed-comments CTEs (`c`, `cb`) and any others."""
    parts = [TYPED_COMMENTS_CTE.strip(), *(cte.strip() for cte in ctes)]
    return "WITH " + ",\n".join(parts) + "\n" + statement.strip()
