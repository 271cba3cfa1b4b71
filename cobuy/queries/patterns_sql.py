"""DuckDB reference queries for condensed, ranked and constrained itemsets."""

from cobuy.queries.tables_sql import (
    CHECKOUTS_CTE,
    ITEMSET_EXPR,
    VISITS_CTE,
    build_matches_cte,
    build_mining_cte,
)

# Pair each frequent k-itemset with each of its (k-1)-subsets.
_SUBSETS_CTE = """
subsets AS (
    SELECT *, [item FOR item IN itemset IF item <> dropped] AS subset
    FROM (SELECT *, unnest(itemset) AS dropped FROM frequent)
)"""

CLOSED_ITEMSETS_SQL = f"""
WITH RECURSIVE {CHECKOUTS_CTE}, {build_mining_cte(20)}, {_SUBSETS_CTE}
SELECT k, {ITEMSET_EXPR}, support
FROM frequent f ANTI JOIN subsets s ON s.subset = f.itemset AND s.support = f.support"""

MAXIMAL_ITEMSETS_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, {build_mining_cte(20)}, {_SUBSETS_CTE}
SELECT k, {ITEMSET_EXPR}, support FROM frequent f ANTI JOIN subsets s ON s.subset = f.itemset"""

MINIMAL_GENERATORS_SQL = f"""
WITH RECURSIVE {CHECKOUTS_CTE}, {build_mining_cte(20)}, {_SUBSETS_CTE},
generators AS (
    FROM frequent ANTI JOIN (
        SELECT s.itemset FROM subsets s
        JOIN frequent f ON f.itemset = s.subset AND f.support = s.support
    ) USING (itemset)
    WHERE support < (SELECT count(*) FROM checkouts)
),
always AS (
    SELECT k, itemset, support, item
    FROM generators JOIN held USING (itemset) JOIN holdings USING (basket)
    WHERE item NOT IN itemset GROUP BY ALL HAVING count(*) = support
)
SELECT k, {ITEMSET_EXPR}, string_agg(item, ',' ORDER BY item) AS implies, support
FROM always GROUP BY ALL"""

NEGATIVE_BORDER_SQL = f"""
WITH RECURSIVE {CHECKOUTS_CTE}, {build_mining_cte(20)},
overlapping AS (
    SELECT list_append(x.itemset, y.itemset[-1]) AS joined, unnest(joined) AS dropped
    FROM frequent x JOIN frequent y ON x.itemset[2:] = y.itemset[:-2] WHERE x.k >= 2 AND y.k >= 2
),
border AS (
    SELECT joined AS itemset FROM overlapping
    JOIN frequent ON itemset = [item FOR item IN joined IF item <> dropped]
    GROUP BY joined HAVING count(*) = len(joined)
    EXCEPT SELECT itemset FROM frequent
), {build_matches_cte("border")}
SELECT len(itemset)::INT AS k, {ITEMSET_EXPR}, count(basket) AS support
FROM border LEFT JOIN matches USING (itemset) GROUP BY ALL"""

# Itemsets with support below 3 are excluded, so this query is only correct when the 100th itemset
# of each size has a support of at least 3.
TOP_ITEMSETS_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, {build_mining_cte(3, 4)}
SELECT k, (row_number() OVER (PARTITION BY k ORDER BY support DESC, f.itemset))::INT AS rank,
       {ITEMSET_EXPR}, support
FROM frequent f WHERE k > 1 QUALIFY rank <= 100"""

RARE_TIGHT_ITEMSETS_SQL = f"""
WITH RECURSIVE {CHECKOUTS_CTE}, {build_mining_cte(5, 4)}
SELECT m.k, array_to_string(m.itemset, ',') AS itemset, m.support,
       m.support / max(s.support) AS all_confidence
FROM (SELECT *, unnest(itemset) AS item FROM frequent WHERE k > 1) m
JOIN frequent s ON s.itemset = [m.item]
GROUP BY m.k, m.itemset, m.support HAVING m.support * 10 >= max(s.support) * 3"""

QUANTITY_ITEMSETS_SQL = f"""
WITH RECURSIVE {CHECKOUTS_CTE},
numbered AS (
    SELECT basket, [item, row_number() OVER (PARTITION BY basket, item)] AS item FROM units
), {build_mining_cte(20, 3, "numbered")},
patterns AS (
    SELECT k, [unit[1] FOR unit IN f.itemset] AS itemset,
           [unit[2] FOR unit IN f.itemset] AS quantities, support
    FROM frequent f
)
SELECT k, {ITEMSET_EXPR}, array_to_string(quantities, ',') AS quantities, support
FROM patterns p WHERE list_unique(p.itemset) = k AND list_max(p.quantities) > 1"""

HIGH_REVENUE_ITEMSETS_SQL = f"""
WITH {VISITS_CTE},
paid AS (
    SELECT basket, article_id AS item, sum(if(price > 0, price, 0)) AS amount
    FROM bought GROUP BY ALL
),
takings AS (
    SELECT 1 AS k, item::VARCHAR AS itemset, count(*) AS support, sum(amount) AS revenue
    FROM paid GROUP BY item
    UNION ALL
    SELECT 2, concat_ws(',', x.item, y.item), count(*), sum(x.amount + y.amount)
    FROM paid x JOIN paid y USING (basket) WHERE x.item < y.item GROUP BY x.item, y.item
    UNION ALL
    SELECT 3, concat_ws(',', x.item, y.item, z.item), count(*), sum(x.amount + y.amount + z.amount)
    FROM paid x JOIN paid y USING (basket) JOIN paid z USING (basket)
    WHERE x.item < y.item AND y.item < z.item GROUP BY x.item, y.item, z.item
)
SELECT k, itemset, support, revenue::DECIMAL(20, 2) AS revenue FROM takings WHERE revenue >= 2000"""

CONSTRAINED_ITEMSETS_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, {build_mining_cte(20)}
SELECT k, {ITEMSET_EXPR}, support, sum(list_price)::DECIMAL(20, 2) AS list_total
FROM (SELECT *, unnest(itemset) AS article_id FROM frequent) m JOIN articles USING (article_id)
WHERE category_id IS NOT NULL AND list_price > 0
GROUP BY k, m.itemset, support
HAVING count(*) = k AND count(DISTINCT category_id) >= 2 AND list_total <= 100"""

LABELLED_ITEMSET_REPORT_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, {build_mining_cte(100, 3)}
SELECT k, {ITEMSET_EXPR}, support,
       string_agg(coalesce(article_name, '?'), ' + ' ORDER BY article_id) AS names,
       if(count(list_price) = k, sum(list_price), NULL)::DECIMAL(20, 2) AS list_total,
       support / (SELECT count(*) FROM visits) AS basket_share
FROM (SELECT *, unnest(itemset) AS article_id FROM frequent WHERE k > 1) m
LEFT JOIN articles USING (article_id) GROUP BY k, m.itemset, support"""

STYLE_ITEMSETS_SQL = f"""
WITH RECURSIVE {VISITS_CTE},
styles AS (
    SELECT DISTINCT basket, style_id AS item FROM bought JOIN articles USING (article_id)
    WHERE style_id IS NOT NULL
), {build_mining_cte(20, 3, "styles")}
SELECT k, {ITEMSET_EXPR}, support FROM frequent"""

CROSS_LEVEL_ITEMSETS_SQL = f"""
WITH RECURSIVE {VISITS_CTE},
parents AS (
    SELECT * FROM (
        SELECT 'a' || article_id AS node, 'c' || category_id AS above FROM articles
        UNION ALL SELECT 'c' || category_id, 'c' || parent_id FROM categories
    ) WHERE above IN (SELECT 'c' || category_id FROM categories)
),
ancestry(node, above) AS (
    FROM parents UNION SELECT a.node, p.above FROM ancestry a JOIN parents p ON p.node = a.above
),
extended AS (
    SELECT basket, 'a' || item AS item FROM holdings
    UNION ALL SELECT DISTINCT basket, above FROM holdings JOIN ancestry ON node = 'a' || item
), {build_mining_cte(100, 3, "extended")},
members AS (SELECT *, unnest(itemset) AS node FROM frequent),
related AS (SELECT itemset FROM members JOIN ancestry USING (node) WHERE above IN itemset)
SELECT k,
       coalesce(string_agg(node[2:], ',' ORDER BY node[2:]::BIGINT) FILTER (node[1] = 'c'), '')
           AS category_ids,
       coalesce(string_agg(node[2:], ',' ORDER BY node[2:]::BIGINT) FILTER (node[1] = 'a'), '')
           AS article_ids,
       support
FROM members ANTI JOIN related USING (itemset) GROUP BY k, itemset, support"""
