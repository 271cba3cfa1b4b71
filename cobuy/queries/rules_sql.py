"""DuckDB reference queries for association rules, item affinities and recommendations."""

from cobuy.queries.tables_sql import (
    CHECKOUTS_CTE,
    PAIRS_CTE,
    VISITS_CTE,
    build_matches_cte,
    build_mining_cte,
)

_ANTECEDENT_EXPR = "array_to_string(antecedent, ',') AS antecedent"

# All rules with a single-item consequent, generated from the frequent itemsets.
_RULES_CTE = """
rules AS (
    SELECT r.itemset AS whole, a.itemset AS antecedent, consequent, r.support,
           r.support / a.support AS confidence
    FROM (SELECT *, unnest(itemset) AS consequent FROM frequent) r
    JOIN frequent a ON a.itemset = [item FOR item IN r.itemset IF item <> consequent]
)"""

_COMPANION_LISTS_SELECT = """
SELECT item AS article_id,
       (row_number() OVER (PARTITION BY item ORDER BY similarity DESC, partner))::INT AS rank,
       partner AS partner_id, support, similarity
FROM (SELECT *, support / (own + other - support) AS similarity FROM pairs WHERE support >= 5)
QUALIFY rank <= 12"""

ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, {build_mining_cte(20, 3)}, {_RULES_CTE},
splits AS (
    SELECT antecedent, [consequent] AS consequent, support FROM rules
    UNION SELECT [consequent], antecedent, support FROM rules
),
measured AS (
    SELECT s.*, s.support / a.support AS confidence, c.support / (SELECT count(*) FROM visits) AS p
    FROM splits s
    JOIN frequent a ON a.itemset = antecedent JOIN frequent c ON c.itemset = consequent
)
SELECT {_ANTECEDENT_EXPR}, array_to_string(consequent, ',') AS consequent, support, confidence,
       confidence / p AS lift, (1 - p) / nullif(1 - confidence, 0) AS conviction
FROM measured WHERE confidence >= 0.5"""

PRODUCTIVE_RULES_SQL = f"""
WITH RECURSIVE {CHECKOUTS_CTE}, {build_mining_cte(20, 4)}, {_RULES_CTE},
simpler AS (
    SELECT antecedent AS fewer, consequent, confidence AS rival FROM rules
    UNION ALL
    SELECT [], itemset[1], support / (SELECT count(*) FROM checkouts) FROM frequent WHERE k = 1
)
SELECT {_ANTECEDENT_EXPR}, consequent, support, confidence, max(rival) AS best_simpler
FROM rules r JOIN simpler USING (consequent)
WHERE len(fewer) < len(r.antecedent) AND list_has_all(r.antecedent, fewer)
GROUP BY r.antecedent, consequent, support, confidence HAVING confidence > best_simpler"""

SIGNIFICANT_PAIRS_SQL = f"""
WITH {VISITS_CTE}, {PAIRS_CTE},
cells AS (
    SELECT *, unnest([support, own - support, other - support, n - own - other + support]) AS seen,
           unnest([own * other, own * (n - other), (n - own) * other, (n - own) * (n - other)]) / n
               AS expected
    FROM pairs, total WHERE item < partner AND support >= 5 AND support * n > own * other
)
SELECT item || ',' || partner AS itemset, support, support * n / (own * other) AS lift,
       2 * sum(seen * ln(seen / expected)) AS g_statistic
FROM cells WHERE seen > 0 GROUP BY ALL HAVING g_statistic >= 10.83"""

AVOIDED_PAIRS_SQL = f"""
WITH {VISITS_CTE}, {PAIRS_CTE},
likely AS (
    SELECT x.item, y.item AS partner, x.support * y.support / n AS expected
    FROM singles x, singles y, total WHERE x.item < y.item AND x.support * y.support >= 20 * n
)
SELECT item || ',' || partner AS itemset, coalesce(p.support, 0) AS support, expected
FROM likely LEFT JOIN pairs p USING (item, partner) WHERE 2 * coalesce(p.support, 0) <= expected"""

VALIDATE_RULES_ON_LATER_BASKETS_SQL = f"""
WITH RECURSIVE {VISITS_CTE},
early AS (FROM holdings JOIN visits USING (basket) WHERE purchase_date < DATE '2024-10-01'),
{build_mining_cte(20, 3, "early")}, {_RULES_CTE}, {build_matches_cte("frequent")},
later AS (SELECT itemset, count(*) AS n FROM matches ANTI JOIN early USING (basket) GROUP BY ALL)
SELECT {_ANTECEDENT_EXPR}, consequent, support, confidence, coalesce(w.n, 0) AS later_support,
       later_support / a.n AS later_confidence
FROM rules LEFT JOIN later w ON w.itemset = whole LEFT JOIN later a ON a.itemset = antecedent
WHERE confidence >= 0.5"""

BOUGHT_TOGETHER_LISTS_SQL = f"WITH {VISITS_CTE}, {PAIRS_CTE} {_COMPANION_LISTS_SELECT}"

SUBSTITUTE_ARTICLES_SQL = f"""
WITH {VISITS_CTE}, {PAIRS_CTE},
leads AS (
    SELECT item AS companion, category_id, partner, (support / own)::DECIMAL(13, 12) AS confidence
    FROM pairs JOIN articles ON article_id = partner, total
    WHERE support >= 5 AND support * 50 >= own AND support * n > own * other
),
scored AS (
    SELECT x.partner AS item, y.partner, count(*) AS companions,
           sum(least(x.confidence, y.confidence))::DOUBLE AS score
    FROM leads x JOIN leads y USING (companion, category_id)
    WHERE x.partner <> y.partner GROUP BY ALL
)
SELECT item AS article_id,
       (row_number() OVER (PARTITION BY item ORDER BY score DESC, partner))::INT AS rank,
       partner AS substitute_id, companions, score
FROM scored ANTI JOIN (FROM pairs WHERE support >= 5) USING (item, partner) QUALIFY rank <= 5"""

BACKTEST_BOUGHT_TOGETHER_SQL = f"""
WITH dated AS (WITH {VISITS_CTE} FROM holdings JOIN visits USING (basket)),
holdings AS (FROM dated WHERE purchase_date < DATE '2024-10-01'), {PAIRS_CTE},
lists AS (SELECT article_id, list(partner_id ORDER BY rank) AS named FROM ({_COMPANION_LISTS_SELECT}) GROUP BY ALL),
later AS (
    SELECT list(item) AS items FROM dated WHERE purchase_date >= DATE '2024-10-01'
    GROUP BY basket HAVING count(*) > 1
),
trials AS (
    SELECT len(items) - 1 AS others, items, named
    FROM (SELECT items, unnest(items) AS article_id FROM later) LEFT JOIN lists USING (article_id)
),
scored AS (
    SELECT n::INT AS list_length, others, coalesce(len(list_intersect(named[:n], items)), 0) AS m
    FROM range(1, 13) AS r(n) LEFT JOIN trials ON true
)
SELECT list_length, count(others) AS trials, count(*) FILTER (m > 0) AS hits,
       avg(m / others) AS recall
FROM scored GROUP BY ALL"""

COMPLETE_BASKETS_BY_RULES_SQL = f"""
WITH RECURSIVE {CHECKOUTS_CTE}, {build_mining_cte(20, 3)}, {_RULES_CTE},
lacking AS (
    SELECT basket, consequent AS item FROM held JOIN rules ON antecedent = itemset
    WHERE confidence >= 0.5
    EXCEPT FROM holdings
)
SELECT basket_id, coalesce(h.text, '') AS items, coalesce(l.text, '') AS suggestions
FROM receipts
LEFT JOIN (SELECT basket, string_agg(item, ',' ORDER BY item) AS text FROM holdings GROUP BY ALL) h
    USING (basket)
LEFT JOIN (SELECT basket, string_agg(item, ',' ORDER BY item) AS text FROM lacking GROUP BY ALL) l
    USING (basket)"""

RECOMMEND_FROM_COPURCHASES_SQL = f"""
WITH {VISITS_CTE}, {PAIRS_CTE},
owned AS (SELECT DISTINCT customer_id, article_id FROM bought),
scored AS (
    SELECT customer_id, partner AS article_id, support / own AS score, item AS because_of
    FROM owned JOIN pairs ON item = owned.article_id WHERE support >= 20 AND support * 10 >= own
    QUALIFY row_number() OVER (PARTITION BY customer_id, partner ORDER BY score DESC, item) = 1
)
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, article_id))::INT AS rank,
       article_id, score, because_of
FROM scored ANTI JOIN owned USING (customer_id, article_id) QUALIFY rank <= 12"""
