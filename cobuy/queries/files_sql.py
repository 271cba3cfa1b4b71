"""DuckDB reference queries for the text-file jobs."""

from cobuy.queries.tables_sql import (
    CHECKOUTS_CTE,
    ITEMSET_EXPR,
    SAVED_CANDIDATES_CTE,
    PURCHASE_LOG_CTE,
    SAVED_ITEMSETS_CTE,
    parse_integer_sql,
    build_matches_cte,
    build_mining_cte,
)

# Assign a parse status to each basket line and explode the valid lines into (basket, item) rows.
BASKET_FILES_CTE = f"""
parsed AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, file_name, line, fields[1] AS basket_id,
           [{parse_integer_sql("f")} FOR f IN fields[2:]] AS items,
           CASE WHEN trim(line, ' ,') = '' THEN 'blank'
                WHEN list_count(items) < len(items) THEN 'bad_item'
                ELSE 'ok' END AS status
    FROM (SELECT *, [f FOR f IN string_split(line, ',') IF f <> ''] AS fields FROM basket_lines)
),
units AS (SELECT basket, unnest(items) AS item FROM parsed WHERE status = 'ok'),
holdings AS (SELECT DISTINCT basket, item FROM units)"""

# Support counts every occurrence for single items, and distinct baskets for larger itemsets.
RUN_LEVELS_SELECT = f"""
SELECT 1 AS k, item::VARCHAR AS itemset, count(*) AS support
FROM units GROUP BY item HAVING support >= 100
UNION ALL
SELECT k, {ITEMSET_EXPR}, support FROM frequent WHERE k > 1"""

_FREQUENT_MATCHES_SELECT = f"""
SELECT {ITEMSET_EXPR}, count(*) AS support FROM matches GROUP BY ALL HAVING support >= 100"""

PREPARE_BASKETS_SQL = f"""
WITH {PURCHASE_LOG_CTE}
SELECT day, customer, string_agg(item, ',' ORDER BY item) AS items FROM logged GROUP BY ALL"""

MINE_FREQUENT_ITEMSETS_SQL = (
    f"WITH RECURSIVE {BASKET_FILES_CTE}, {build_mining_cte(100, 3)} {RUN_LEVELS_SELECT}"
)

MINE_BY_SHARE_SQL = f"""
WITH RECURSIVE {BASKET_FILES_CTE},
needed AS (SELECT (count(*) + 4999) // 5000 AS threshold FROM parsed WHERE status = 'ok'),
{build_mining_cte("(FROM needed)", 3)}
SELECT * FROM (
    SELECT 1 AS k, item::VARCHAR AS itemset, count(*) AS support FROM units GROUP BY item
    UNION ALL
    SELECT k, {ITEMSET_EXPR}, support FROM frequent WHERE k > 1
) JOIN needed ON support >= threshold"""

PURCHASE_LOG_TO_ITEMSETS_SQL = f"""
WITH RECURSIVE {PURCHASE_LOG_CTE},
units AS (SELECT day || ',' || customer AS basket, item FROM logged),
holdings AS (SELECT DISTINCT * FROM units), {build_mining_cte(100, 3)}
{RUN_LEVELS_SELECT}"""

COUNT_FREQUENT_ITEMS_SQL = f"""
WITH {BASKET_FILES_CTE}
SELECT item, count(*) AS support FROM units GROUP BY item HAVING support >= 100"""

COUNT_PAIRS_OF_SAVED_ITEMS_SQL = f"""
WITH RECURSIVE {BASKET_FILES_CTE}, {SAVED_ITEMSETS_CTE},
allowed AS (SELECT * FROM holdings WHERE [item] IN (SELECT itemset FROM saved)),
{build_mining_cte(100, 2, "allowed")}
SELECT {ITEMSET_EXPR}, support FROM frequent WHERE k = 2"""

GENERATE_CANDIDATES_SQL = f"""
WITH {SAVED_ITEMSETS_CTE}, edges AS (SELECT DISTINCT itemset[1] AS a, itemset[2] AS b FROM saved WHERE k = 2)
SELECT concat_ws(',', x.a, x.b, y.b) AS itemset
FROM edges x JOIN edges y ON y.a = x.b JOIN edges z ON z.a = x.a AND z.b = y.b"""

COUNT_CANDIDATE_SUPPORT_SQL = f"""
WITH {BASKET_FILES_CTE}, {SAVED_CANDIDATES_CTE}, {build_matches_cte("listed WHERE k = 3")} {_FREQUENT_MATCHES_SELECT}"""

ADVANCE_ONE_LEVEL_SQL = f"""
WITH {BASKET_FILES_CTE}, {SAVED_ITEMSETS_CTE},
triples AS (SELECT DISTINCT itemset AS s FROM saved WHERE k = 3),
candidates AS (
    SELECT list_append(x.s, y.s[3]) AS itemset
    FROM triples x JOIN triples y ON x.s[2:3] = y.s[1:2]
    WHERE [x.s[1], x.s[2], y.s[3]] IN (FROM triples) AND [x.s[1], x.s[3], y.s[3]] IN (FROM triples)
), {build_matches_cte("candidates")} {_FREQUENT_MATCHES_SELECT}"""

LOAD_PURCHASE_LOG_SQL = f"""
WITH {PURCHASE_LOG_CTE}
SELECT file_name, line, status, if(status = 'ok', day, NULL) AS day,
       if(status = 'ok', customer, NULL) AS customer, if(status = 'ok', item, NULL) AS item
FROM log"""

LOAD_BASKET_FILES_SQL = f"""
WITH {BASKET_FILES_CTE}
SELECT file_name, line, status, if(status = 'ok', basket_id, NULL) AS basket_id,
       if(status = 'ok', coalesce(array_to_string(items, ','), ''), NULL) AS items
FROM parsed"""

EXPORT_BASKET_FILES_SQL = r"""
SELECT concat_ws(',', basket_id, nullif(array_to_string(list_sort(items), ','), '')) AS line
FROM checkouts
WHERE trim(basket_id, ' ') <> '' AND NOT regexp_matches(basket_id, '[,\r\n]')"""

IMPORT_SAVED_LEVELS_SQL = f"""
WITH {SAVED_ITEMSETS_CTE}, {SAVED_CANDIDATES_CTE}
SELECT kind, k, {ITEMSET_EXPR}, max(support) AS support, count(*) AS copies
FROM (SELECT 'frequent' AS kind, * FROM saved UNION ALL SELECT 'candidate', * FROM listed)
GROUP BY ALL"""

AUDIT_SAVED_ITEMSETS_SQL = f"""
WITH {SAVED_ITEMSETS_CTE},
best AS (
    SELECT k, itemset, max(support) AS support, count(DISTINCT support) > 1 AS conflicting
    FROM saved GROUP BY ALL
),
subsets AS (
    SELECT *, [item FOR item IN itemset IF item <> dropped] AS subset
    FROM (SELECT *, unnest(itemset) AS dropped FROM best)
)
SELECT s.k, array_to_string(s.itemset, ',') AS itemset, s.support,
       (count(*) FILTER (s.k > 1 AND b.support IS NULL))::INT AS missing_subsets,
       (count(*) FILTER (b.support < s.support))::INT AS weaker_subsets, s.conflicting
FROM subsets s LEFT JOIN best b ON b.itemset = s.subset
GROUP BY s.k, s.itemset, s.support, s.conflicting
HAVING s.conflicting OR missing_subsets > 0 OR weaker_subsets > 0"""

DIFF_MINING_RUNS_SQL = f"""
WITH RECURSIVE {CHECKOUTS_CTE}, {SAVED_ITEMSETS_CTE}, {build_mining_cte(1, 2)}
SELECT {ITEMSET_EXPR}, saved_support, coalesce(now, 0) AS support,
       CASE WHEN saved_support IS NULL THEN 'new' WHEN now >= 100 THEN 'kept' ELSE 'gone' END
           AS change
FROM (SELECT itemset, max(support) AS saved_support FROM saved WHERE k = 2 GROUP BY ALL)
FULL JOIN (SELECT itemset, support AS now FROM frequent WHERE k = 2) USING (itemset)
WHERE saved_support IS NOT NULL OR now >= 100"""
