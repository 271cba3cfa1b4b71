"""DuckDB reference queries for the segmentation, seasonality and customer journey analyses."""

from cobuy.queries.tables_sql import (
    ITEMSET_EXPR,
    VISITS_CTE,
    build_matches_cte,
    build_mining_cte,
)

ITEMSETS_BY_AGE_BAND_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, {build_mining_cte(20, 3)},
banded AS (
    SELECT *, count(*) OVER (PARTITION BY age_band) AS band_size, count(*) OVER () AS n
    FROM (
        SELECT basket, if(age >= 0, age // 10 * 10, -1) AS age_band
        FROM visits LEFT JOIN shoppers USING (customer_id)
    )
)
SELECT age_band, k, {ITEMSET_EXPR}, count(*) AS support,
       count(*) / band_size / (f.support / n) AS affinity
FROM held h JOIN banded USING (basket) JOIN frequent f USING (itemset)
GROUP BY age_band, k, h.itemset, band_size, f.support, n HAVING count(*) >= 20"""

CHANNEL_CONTRAST_ITEMSETS_SQL = f"""
WITH RECURSIVE {VISITS_CTE},
split AS (
    SELECT DISTINCT basket * 10 + channel AS basket, channel, article_id AS item
    FROM bought WHERE channel IN (1, 2)
), {build_mining_cte(20, 3, "split")},
sizes AS (SELECT channel, count(DISTINCT basket) AS n FROM split GROUP BY channel),
counted AS (
    SELECT channel, n, itemset, count(*) AS support FROM held JOIN sizes ON channel = basket % 10
    GROUP BY ALL
)
SELECT x.channel, len(x.itemset)::INT AS k, array_to_string(x.itemset, ',') AS itemset, x.support,
       coalesce(y.support, 0) AS other_support, (x.support / x.n) / (y.support / y.n) AS ratio
FROM counted x LEFT JOIN counted y ON x.itemset = y.itemset AND x.channel <> y.channel
WHERE x.support >= 20 AND coalesce(x.support * y.n >= 2 * y.support * x.n, true)"""

MONTHLY_ITEMSET_TRENDS_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, {build_mining_cte(10, 3)},
months AS (SELECT basket, date_trunc('month', purchase_date)::DATE AS month_start FROM visits),
counted AS (
    SELECT month_start, itemset, count(*) AS n FROM held JOIN months USING (basket) GROUP BY ALL
),
shifted AS (SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, itemset, n FROM counted)
SELECT month_start, len(itemset)::INT AS k, {ITEMSET_EXPR}, coalesce(c.n, 0) AS support,
       coalesce(s.n, 0) AS previous_support,
       CASE WHEN previous_support < 10 THEN 'entered' WHEN support < 10 THEN 'left'
            ELSE 'stayed' END AS trend
FROM counted c FULL JOIN shifted s USING (month_start, itemset)
WHERE greatest(c.n, s.n) >= 10 AND month_start IN (SELECT month_start FROM months)"""

PAIR_SELLING_SEASONS_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, {build_mining_cte(3, 2)},
active AS (
    SELECT itemset, date_trunc('week', purchase_date)::DATE AS week, count(*) AS n
    FROM held JOIN visits USING (basket) WHERE len(itemset) = 2 GROUP BY ALL HAVING n >= 3
),
seasons(itemset, first_week, week, n) AS (
    SELECT itemset, week, week, n
    FROM active a ANTI JOIN active b ON a.itemset = b.itemset AND a.week = b.week + 7
    UNION ALL
    SELECT s.itemset, first_week, a.week, a.n
    FROM seasons s JOIN active a ON a.itemset = s.itemset AND a.week = s.week + 7
)
SELECT {ITEMSET_EXPR}, first_week, count(*)::INT AS weeks, sum(n)::BIGINT AS support,
       first(week ORDER BY n DESC, week) AS peak_week
FROM seasons GROUP BY ALL HAVING weeks >= 2"""

CUSTOMER_HISTORY_ITEMSETS_SQL = f"""
WITH RECURSIVE {VISITS_CTE},
owned AS (SELECT DISTINCT customer_id AS basket, article_id AS item FROM bought),
{build_mining_cte(20, 3, "owned")}, {build_matches_cte("frequent")}
SELECT k, {ITEMSET_EXPR}, support AS customers, count(DISTINCT customer_id) AS same_day_customers
FROM frequent LEFT JOIN matches USING (itemset) LEFT JOIN visits USING (basket) GROUP BY ALL"""

REPEAT_PURCHASE_ITEMSETS_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, {build_mining_cte(20, 3)},
gaps AS (
    SELECT itemset, customer_id, purchase_date - lag(purchase_date) OVER w AS gap
    FROM held JOIN visits USING (basket)
    WINDOW w AS (PARTITION BY itemset, customer_id ORDER BY purchase_date)
)
SELECT len(itemset)::INT AS k, {ITEMSET_EXPR}, count(*) AS support,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (gap > 0) AS repeat_customers, avg(gap) AS mean_gap_days
FROM gaps GROUP BY ALL"""

SHOPPING_TRIP_ITEMSETS_SQL = f"""
WITH RECURSIVE {VISITS_CTE},
starts AS (
    FROM visits QUALIFY coalesce(
        purchase_date - lag(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date), 4
    ) > 3
),
trips AS (
    SELECT DISTINCT s.basket, article_id AS item FROM bought b
    ASOF JOIN starts s ON b.customer_id = s.customer_id AND b.purchase_date >= s.purchase_date
), {build_mining_cte(20, 3, "trips")}
SELECT k, {ITEMSET_EXPR}, support FROM frequent"""

SEQUENTIAL_PATTERNS_SQL = f"""
WITH RECURSIVE {VISITS_CTE},
elements AS (
    SELECT customer_id, purchase_date, element, size FROM visits JOIN (
        SELECT basket, item::VARCHAR AS element, 1 AS size FROM holdings
        UNION ALL
        SELECT basket, x.item || ',' || y.item, 2 FROM holdings x JOIN holdings y USING (basket)
        WHERE x.item < y.item
    ) USING (basket)
    QUALIFY count(DISTINCT customer_id) OVER (PARTITION BY element) >= 20
),
followed(customer_id, pattern, size, reached) AS (
    SELECT customer_id, element, size, min(purchase_date) FROM elements GROUP BY ALL
    UNION ALL
    FROM (
        SELECT f.customer_id, pattern || '>' || element AS longer, f.size + e.size,
               min(purchase_date)
        FROM followed f JOIN elements e ON e.customer_id = f.customer_id
        WHERE purchase_date > reached AND f.size + e.size <= 3 AND f.size < 3 GROUP BY ALL
    ) QUALIFY count(*) OVER (PARTITION BY longer) >= 20
)
SELECT pattern, count(*) AS customers FROM followed WHERE pattern LIKE '%>%' GROUP BY ALL"""

NEXT_VISIT_RULES_SQL = f"""
WITH {VISITS_CTE},
steps AS (
    SELECT basket, lead(basket) OVER w AS next, lead(purchase_date) OVER w - purchase_date AS gap
    FROM visits WINDOW w AS (PARTITION BY customer_id ORDER BY purchase_date)
    QUALIFY next IS NOT NULL
),
starts AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS n FROM steps JOIN holdings USING (basket)
)
SELECT s.item AS from_article, h.item AS to_article, count(*) AS support,
       count(*) / n AS confidence, avg(gap) AS mean_gap_days
FROM starts s JOIN holdings h ON h.basket = s.next
GROUP BY s.item, h.item, n HAVING support >= 20"""

PROMOTION_LIFT_ITEMSETS_SQL = f"""
WITH RECURSIVE {VISITS_CTE}, {build_mining_cte(20, 3)},
traffic AS (SELECT purchase_date, count(*) AS baskets FROM visits GROUP BY ALL),
promoted AS (
    SELECT DISTINCT itemset, purchase_date, baskets
    FROM (SELECT itemset, unnest(itemset) AS article_id FROM frequent WHERE k > 1)
    JOIN promotions USING (article_id)
    JOIN traffic ON purchase_date BETWEEN first_day AND coalesce(last_day, purchase_date)
    WHERE discount > 0
),
compared AS (
    SELECT itemset, count(baskets) AS promoted_support, count(*) - count(baskets) AS regular_support
    FROM held JOIN visits USING (basket) LEFT JOIN promoted USING (itemset, purchase_date)
    GROUP BY ALL
),
shares AS (
    SELECT *, promoted_support / n AS on_offer,
           regular_support / nullif((SELECT count(*) FROM visits) - n, 0) AS otherwise
    FROM compared
    JOIN (SELECT itemset, sum(baskets) AS n FROM promoted GROUP BY ALL) USING (itemset)
)
SELECT len(itemset)::INT AS k, {ITEMSET_EXPR}, promoted_support, regular_support,
       on_offer / nullif(otherwise, 0) AS lift
FROM shares WHERE on_offer > otherwise"""

LOOKALIKE_SHOPPERS_SQL = f"""
WITH {VISITS_CTE},
owned AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS width
    FROM (SELECT DISTINCT customer_id, article_id FROM bought)
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared,
       shared / (a.width + b.width - shared) AS similarity
FROM owned a JOIN owned b ON a.article_id = b.article_id AND a.customer_id < b.customer_id
GROUP BY a.customer_id, b.customer_id, a.width, b.width
HAVING shared >= 5 AND similarity >= 0.5"""
