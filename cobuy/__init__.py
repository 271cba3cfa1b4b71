"""Market basket analysis on Spark: frequent itemset mining and association rules.

The core operators, readers and writers are exported here. See the subpackages for the full API.
"""

from cobuy.operators.baskets import basket_subsets, build_baskets, trim_baskets
from cobuy.operators.candidates import generate_candidates, join_candidates
from cobuy.operators.growth import mine
from cobuy.operators.matching import count_support, match_itemsets
from cobuy.operators.mining import frequent_items, frequent_itemsets, frequent_pairs
from cobuy.operators.rules import association_rules
from cobuy.plans.staging import staging_scope
from cobuy.session import build_session
from cobuy.sources.basket_files import read_baskets, write_baskets
from cobuy.sources.level_files import (
    read_candidates,
    read_itemsets,
    write_candidates,
    write_itemsets,
)
from cobuy.sources.purchase_log import read_purchases

__all__ = [
    "association_rules",
    "basket_subsets",
    "build_baskets",
    "build_session",
    "count_support",
    "frequent_items",
    "frequent_itemsets",
    "frequent_pairs",
    "generate_candidates",
    "join_candidates",
    "match_itemsets",
    "mine",
    "read_baskets",
    "read_candidates",
    "read_itemsets",
    "read_purchases",
    "staging_scope",
    "trim_baskets",
    "write_baskets",
    "write_candidates",
    "write_itemsets",
]
