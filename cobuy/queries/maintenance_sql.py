"""DuckDB reference queries for the state of the stored tables after their last update."""

from cobuy.queries.tables_sql import ITEMSET_EXPR, VISITS_CTE, build_mining_cte

MERGE_LATE_PURCHASES_SQL = f"""
WITH {VISITS_CTE}
SELECT purchase_date, customer_id, string_agg(article_id, ',' ORDER BY article_id) AS items,
       count(DISTINCT date_trunc('quarter', received_at))::INT AS version,
       max(received_at) AS last_received
FROM bought GROUP BY ALL"""

UPDATE_ITEMSETS_INCREMENTALLY_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, {build_mining_cte(20, 3)},
earlier AS (
    SELECT basket, list(article_id) AS items FROM bought
    WHERE received_at < TIMESTAMP '2024-12-01' GROUP BY basket
)
SELECT len(itemset)::INT AS k, {ITEMSET_EXPR}, count(*) AS support,
       count(*) FILTER (list_has_all(items, held.itemset)) AS old_support
FROM held LEFT JOIN earlier USING (basket) GROUP BY held.itemset"""

RETRACT_DEPARTED_SHOPPERS_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, {build_mining_cte(20, 3)}
SELECT len(itemset)::INT AS k, {ITEMSET_EXPR}, count(*) AS support,
       count(*) FILTER (lower(trim(member_status, ' ')) IS DISTINCT FROM 'left') AS support_after,
       support_after >= 20 AS kept
FROM held JOIN visits USING (basket) LEFT JOIN shoppers USING (customer_id)
GROUP BY held.itemset"""

BACKFILL_DAILY_PAIR_COUNTS_SQL = f"""
WITH {VISITS_CTE},
days AS (
    SELECT purchase_date, max(received_at) >= TIMESTAMP '2024-12-01' AS backfilled
    FROM bought GROUP BY purchase_date
)
SELECT purchase_date, x.item || ',' || y.item AS itemset, count(*) AS support, backfilled
FROM holdings x JOIN holdings y USING (basket) JOIN visits USING (basket)
JOIN days USING (purchase_date)
WHERE x.item < y.item GROUP BY ALL"""
