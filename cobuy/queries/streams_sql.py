"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from cobuy.queries.tables_sql import (
    CHECKOUTS_CTE,
    ITEMSET_EXPR,
    SAVED_CANDIDATES_CTE,
    PURCHASE_LOG_CTE,
    VISITS_CTE,
    build_matches_cte,
    build_mining_cte,
)

STREAM_INGEST_PURCHASE_LOG_SQL = (
    f"WITH {PURCHASE_LOG_CTE} SELECT day, customer, item FROM logged"
)

STREAM_BASKETS_SQL = f"""
WITH {VISITS_CTE}
SELECT purchase_date, customer_id, string_agg(article_id, ',' ORDER BY article_id) AS items,
       max(received_at) AS last_received
FROM bought WHERE received_at::DATE - purchase_date <= 7 GROUP BY ALL"""

STREAM_SLIDING_ITEM_SUPPORT_SQL = f"""
WITH {VISITS_CTE}
SELECT date_trunc('week', purchase_date)::DATE - back AS window_start, item AS article_id,
       count(*) AS support
FROM holdings JOIN visits USING (basket), unnest([0, 7, 14, 21]) AS b(back)
GROUP BY ALL HAVING support >= 20"""

STREAM_FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {VISITS_CTE},
latest AS (
    FROM holdings JOIN visits USING (basket)
    WHERE purchase_date > (SELECT max(purchase_date) - 28 FROM visits)
), {build_mining_cte(10, 3, "latest")}
SELECT k, {ITEMSET_EXPR}, support FROM frequent"""

STREAM_PAIR_ALERTS_SQL = f"""
WITH {VISITS_CTE},
entries AS (SELECT basket, article_id AS item, min(received_at) AS entered FROM bought GROUP BY ALL)
SELECT x.item || ',' || y.item AS itemset, greatest(x.entered, y.entered) AS reached_at
FROM entries x JOIN entries y USING (basket) WHERE x.item < y.item
QUALIFY row_number() OVER (PARTITION BY x.item, y.item ORDER BY reached_at) = 20"""

STREAM_TRENDING_PAIRS_SQL = f"""
WITH {VISITS_CTE},
aged AS (SELECT basket, max(purchase_date) OVER () - purchase_date AS age FROM visits)
SELECT x.item || ',' || y.item AS itemset, sum(pow(0.5, age / 14)) AS score
FROM holdings x JOIN holdings y USING (basket) JOIN aged USING (basket)
WHERE x.item < y.item GROUP BY ALL HAVING score >= 5"""

STREAM_CANDIDATE_SUPPORT_SQL = f"""
WITH {CHECKOUTS_CTE}, {SAVED_CANDIDATES_CTE}, {build_matches_cte("listed WHERE k BETWEEN 3 AND 5")}
SELECT len(itemset)::INT AS k, {ITEMSET_EXPR}, count(*) AS support FROM matches GROUP BY ALL"""
