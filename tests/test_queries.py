"""Tests comparing each analysis that has reference SQL with DuckDB on the sample tables."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from cobuy.queries.listing import Analysis, get_all_analyses
from tests.support import assert_matches_sql

ANALYSES = get_all_analyses()

# The smallest scale factor is sufficient for analyses that return millions of rows.
SCALE_FACTORS = {"basket_subsets": "sf0.001", "backfill_daily_pair_counts": "sf0.001"}


def get_reference_sql(analysis: Analysis) -> str | None:
    module_name = f"{analysis.__module__}_sql"
    constant_name = f"{analysis.__name__.upper()}_SQL"
    return find_spec(module_name) and getattr(
        import_module(module_name), constant_name, None
    )


@pytest.mark.parametrize(
    "name", [name for name in ANALYSES if get_reference_sql(ANALYSES[name])]
)
def test_analysis_matches_reference_sql(spark, data_root, name):
    data_dir = str(data_root / SCALE_FACTORS.get(name, "sf0.01"))
    analysis = ANALYSES[name]
    assert (
        assert_matches_sql(
            analysis(spark, data_dir), data_dir, get_reference_sql(analysis)
        )
        > 0
    )
