"""DuckDB reference queries for connected components, PageRank and basket coverage."""

from cobuy.queries.tables_sql import PAIRS_CTE, VISITS_CTE

COPURCHASE_COMPONENTS_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, {PAIRS_CTE},
strong AS (FROM pairs, total WHERE support >= 20 AND support * n >= 3 * own * other),
reached(item, origin) AS (
    SELECT item, item FROM strong
    UNION SELECT partner, origin FROM reached JOIN strong USING (item) WHERE origin < partner
)
SELECT item AS article_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size, links
FROM (SELECT item, min(origin) AS family_id FROM reached GROUP BY item)
JOIN (SELECT item, count(*) AS links FROM strong GROUP BY item) USING (item)"""

COPURCHASE_RANK_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, {PAIRS_CTE},
links AS MATERIALIZED (
    SELECT item, partner, support, (sum(support) OVER (PARTITION BY item))::BIGINT AS strength,
           count(DISTINCT item) OVER () AS n
    FROM pairs WHERE support >= 20
),
scores(step, item, score) AS (
    SELECT DISTINCT 0, item, 1 / n FROM links
    UNION ALL
    SELECT step + 1, partner, 0.15 / n + 0.85 * sum(score * support / strength)
    FROM scores JOIN links USING (item) WHERE step < 200 GROUP BY step, partner, n
)
SELECT DISTINCT item AS article_id, strength, score
FROM scores JOIN links USING (item) WHERE step = 200"""

COVERING_ASSORTMENT_SQL = f"""
WITH RECURSIVE {VISITS_CTE},
baskets AS MATERIALIZED (SELECT list(item) AS items FROM holdings GROUP BY basket),
picks(picked, gained) AS (
    SELECT []::BIGINT[], 0::BIGINT
    UNION ALL
    FROM (
        SELECT list_append(picked, item), count(*) AS n
        FROM (
            SELECT picked, unnest(items) AS item FROM picks, baskets
            WHERE len(picked) < 20 AND NOT list_has_any(items, picked)
        ) GROUP BY picked, item ORDER BY n DESC, item LIMIT 1
    )
)
SELECT len(picked)::INT AS rank, picked[-1] AS article_id, gained,
       (sum(gained) OVER (ORDER BY len(picked)))::BIGINT AS covered
FROM picks WHERE len(picked) > 0"""
