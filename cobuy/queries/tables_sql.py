"""Common table expressions shared by the DuckDB reference queries.

Itemsets are counted by recursively extending each basket's itemsets in ascending item order. This
is independent of the item ordering and pruning used by the Spark operators.
"""

# Purchases with non-null keys, and daily customer baskets as distinct (basket, item) rows.
VISITS_CTE = """
bought AS (
    SELECT *, dense_rank() OVER (ORDER BY purchase_date, customer_id) AS basket
    FROM purchases
    WHERE purchase_date IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL
),
visits AS (SELECT DISTINCT basket, purchase_date, customer_id FROM bought),
holdings AS (SELECT DISTINCT basket, article_id AS item FROM bought)"""

# Treat each checkout row as a separate basket.
CHECKOUTS_CTE = """
receipts AS MATERIALIZED (SELECT row_number() OVER () AS basket, * FROM checkouts),
units AS (SELECT basket, item FROM receipts, unnest(items) AS u(item) WHERE item IS NOT NULL),
holdings AS (SELECT DISTINCT basket, item FROM units)"""

# Support of each item and ordered pair in `holdings`, plus the total basket count.
PAIRS_CTE = """
singles AS (SELECT item, count(*) AS support FROM holdings GROUP BY item),
total AS (SELECT count(DISTINCT basket) AS n FROM holdings),
pairs AS (
    SELECT x.item, y.item AS partner, count(*) AS support, s.support AS own, t.support AS other
    FROM holdings x
    JOIN holdings y ON x.basket = y.basket AND x.item <> y.item
    JOIN singles s ON s.item = x.item
    JOIN singles t ON t.item = y.item
    GROUP BY ALL
)"""

ITEMSET_EXPR = "array_to_string(itemset, ',') AS itemset"


def parse_integer_sql(field: str) -> str:
    """Build a SQL expression that parses a text field as a 64-bit integer, or null if invalid."""
    is_integer = f"regexp_full_match({field}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(trim({field}) AS BIGINT) END"


def build_mining_cte(
    min_count: int | str, max_size: int = 1000, source: str = "holdings"
) -> str:
    """Build the CTEs `held` (frequent itemsets per basket) and `frequent` (their support)."""
    return f"""
held(basket, itemset) AS (
    SELECT basket, [item] FROM {source} QUALIFY count(*) OVER (PARTITION BY item) >= {min_count}
    UNION ALL
    SELECT * FROM (
        SELECT h.basket, list_append(h.itemset, x.item) AS longer
        FROM held h JOIN {source} x ON x.basket = h.basket AND x.item > h.itemset[-1]
        WHERE len(h.itemset) < {max_size}
    ) QUALIFY count(*) OVER (PARTITION BY longer) >= {min_count}
),
frequent AS (SELECT len(itemset)::INT AS k, itemset, count(*) AS support FROM held GROUP BY ALL)"""


def build_matches_cte(itemset_source: str) -> str:
    """Build the `matches` CTE, joining itemsets to the baskets in `holdings` that contain them."""
    return f"""
matches AS (
    SELECT basket, itemset
    FROM (SELECT DISTINCT itemset, unnest(itemset) AS item FROM {itemset_source}) JOIN holdings USING (item)
    GROUP BY ALL HAVING count(*) = len(itemset)
)"""


def _build_level_cte(
    cte_name: str, table_name: str, folder_prefix: str, num_extra_fields: int
) -> str:
    return f"""
{cte_name} AS (
    SELECT k, list_sort(numbers[:k]) AS itemset, numbers[k + 1] AS support
    FROM (
        SELECT TRY_CAST(folder[2:] AS INT) AS k,
               [{parse_integer_sql("f")} FOR f IN string_split(line, ',') IF f <> ''] AS numbers
        FROM {table_name}
        WHERE regexp_full_match(folder, '{folder_prefix}[1-9][0-9]*') AND starts_with(file_name, 'part')
    )
    WHERE len(numbers) = k + {num_extra_fields} AND list_count(numbers) = len(numbers)
      AND list_unique(numbers[:k]) = k
)"""


# Valid itemsets parsed from the saved K (frequent) and C (candidate) folders.
SAVED_ITEMSETS_CTE = _build_level_cte("saved", "itemset_lines", "K", 1)
SAVED_CANDIDATES_CTE = _build_level_cte("listed", "candidate_lines", "C", 0)

# `log` tags each export line with its parse status; `logged` keeps the valid purchases.
PURCHASE_LOG_CTE = f"""
log AS (
    SELECT file_name, line, f[1] AS day, f[2] AS customer, {parse_integer_sql("f[3]")} AS item,
           CASE WHEN trim(line, ' ') = '' THEN 'blank'
                WHEN len(f) < 3 THEN 'short'
                WHEN f[3] = 'article_id' THEN 'header'
                WHEN f[1] = '' OR f[2] = '' THEN 'empty_key'
                WHEN item IS NULL THEN 'bad_item'
                ELSE 'ok' END AS status
    FROM (SELECT *, string_split(line, ',') AS f FROM purchase_log)
),
logged AS (SELECT day, customer, item FROM log WHERE status = 'ok')"""
