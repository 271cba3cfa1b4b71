"""DuckDB reference queries for baskets, support and frequent itemsets over the typed feeds."""

from cobuy.queries.tables_sql import (
    CHECKOUTS_CTE,
    ITEMSET_EXPR,
    SAVED_CANDIDATES_CTE,
    SAVED_ITEMSETS_CTE,
    VISITS_CTE,
    build_matches_cte,
    build_mining_cte,
)

BUILD_WEEKLY_BASKETS_SQL = f"""
WITH {VISITS_CTE}
SELECT date_trunc('week', purchase_date)::DATE AS week_start, customer_id,
       array_to_string(list_sort(list(DISTINCT article_id)), ',') AS items, count(*) AS units
FROM bought GROUP BY week_start, customer_id"""

BASKET_SUBSETS_SQL = f"""
WITH {CHECKOUTS_CTE}
SELECT basket_id, concat_ws(',', x.item, y.item, z.item) AS itemset
FROM receipts JOIN holdings x USING (basket) JOIN holdings y USING (basket)
JOIN holdings z USING (basket)
WHERE x.item < y.item AND y.item < z.item"""

ITEM_SUPPORT_SQL = f"""
WITH {CHECKOUTS_CTE}
SELECT item, count(*) AS occurrences, count(DISTINCT basket) AS support, support >= 100 AS frequent
FROM units GROUP BY item HAVING occurrences >= 100"""

FREQUENT_PAIRS_SQL = f"""
WITH {VISITS_CTE}
SELECT x.item || ',' || y.item AS itemset, count(*) AS support
FROM holdings x JOIN holdings y USING (basket)
WHERE x.item < y.item GROUP BY ALL HAVING support >= 2"""

TRIM_BASKETS_SQL = f"""
WITH {CHECKOUTS_CTE},
marked AS (SELECT *, count(*) OVER (PARTITION BY item) >= 20 AS stays FROM holdings)
SELECT basket_id, string_agg(item, ',' ORDER BY item) FILTER (stays) AS items,
       (count(*) FILTER (NOT stays))::INT AS removed
FROM marked JOIN receipts USING (basket)
GROUP BY basket, basket_id HAVING count(*) FILTER (stays) >= 2"""

JOIN_CANDIDATES_UNPRUNED_SQL = f"""
WITH {SAVED_ITEMSETS_CTE}, triples AS (SELECT DISTINCT itemset AS s FROM saved WHERE k = 3)
SELECT array_to_string(list_append(x.s, y.s[3]), ',') AS itemset,
       ([x.s[1], x.s[3], y.s[3]] NOT IN (FROM triples))::INT
           + ([x.s[2], x.s[3], y.s[3]] NOT IN (FROM triples))::INT AS missing_subsets
FROM triples x JOIN triples y ON x.s[1:2] = y.s[1:2] AND x.s[3] < y.s[3]"""

MATCH_BASKETS_TO_CANDIDATES_SQL = f"""
WITH {CHECKOUTS_CTE}, {SAVED_CANDIDATES_CTE}, {build_matches_cte("listed WHERE k BETWEEN 3 AND 5")}
SELECT basket_id, len(itemset)::INT AS k, {ITEMSET_EXPR} FROM matches JOIN receipts USING (basket)"""

MINE_ALL_LEVELS_SQL = f"""
WITH RECURSIVE {CHECKOUTS_CTE}, {build_mining_cte(20)} SELECT k, {ITEMSET_EXPR}, support FROM frequent"""

DENSE_BRAND_ITEMSETS_SQL = f"""
WITH RECURSIVE holdings AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY o_orderdate::DATE, o_custkey) AS basket,
           p_brand AS item
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
    WHERE o_orderdate IS NOT NULL AND o_custkey IS NOT NULL AND p_brand IS NOT NULL
), {build_mining_cte(15, 4)}
SELECT k, {ITEMSET_EXPR}, support FROM frequent"""

MINE_ACROSS_FEEDS_SQL = f"""
WITH RECURSIVE feeds AS (
    (WITH {VISITS_CTE} SELECT basket, item FROM holdings)
    UNION ALL
    (WITH {CHECKOUTS_CTE} SELECT -basket, item FROM holdings)
), {build_mining_cte(100, 3, "feeds")}
SELECT len(itemset)::INT AS k, {ITEMSET_EXPR}, count(*) AS support,
       count(*) FILTER (basket > 0) AS purchase_support,
       count(*) FILTER (basket < 0) AS checkout_support
FROM held GROUP BY held.itemset"""

BASKET_SIZE_PROFILE_SQL = f"""
WITH {VISITS_CTE},
sized AS (SELECT count(DISTINCT article_id) AS n, count(*) AS rows FROM bought GROUP BY basket)
SELECT n::INT AS size, count(*) AS baskets, sum(rows)::BIGINT AS units,
       sum(n * (n - 1) // 2)::BIGINT AS pairs, sum(n * (n - 1) * (n - 2) // 6)::BIGINT AS triples,
       sum(count(*)) OVER (ORDER BY n) / sum(count(*)) OVER () AS cumulative_share
FROM sized GROUP BY n"""

THRESHOLD_SWEEP_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, {build_mining_cte(10, 3)},
edges AS (SELECT itemset[1] AS a, itemset[2] AS b, support FROM frequent WHERE k = 2),
candidates AS (
    SELECT 1 AS k, 500 AS up_to FROM (SELECT DISTINCT item FROM holdings)
    UNION ALL
    SELECT 2, least(x.support, y.support) FROM frequent x JOIN frequent y ON x.itemset < y.itemset
    WHERE x.k = 1 AND y.k = 1
    UNION ALL
    SELECT 3, least(x.support, y.support, z.support)
    FROM edges x JOIN edges y ON y.a = x.b JOIN edges z ON z.a = x.a AND z.b = y.b
)
SELECT threshold, size AS k,
       (SELECT count(*) FROM candidates c WHERE c.k = size AND up_to >= threshold) AS candidates,
       (SELECT count(*) FROM frequent f WHERE f.k = size AND support >= threshold) AS frequent
FROM unnest([10, 20, 50, 100, 200, 500]) AS t(threshold), unnest([1, 2, 3]) AS s(size)"""
