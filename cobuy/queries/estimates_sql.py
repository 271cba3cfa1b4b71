"""DuckDB reference query for support quantiles; other estimates have no unique expected result."""

from cobuy.queries.tables_sql import VISITS_CTE, build_mining_cte

APPROX_SUPPORT_QUANTILES_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, {build_mining_cte(1, 2)},
placed AS (
    SELECT k, support, row_number() OVER (PARTITION BY k ORDER BY support) AS place,
           count(*) OVER (PARTITION BY k) AS sets
    FROM frequent
)
SELECT k, permille, sets, support FROM placed, unnest([500, 900, 990, 999]) AS q(permille)
WHERE place = (sets * permille + 999) // 1000"""
