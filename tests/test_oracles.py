"""Every query whose answer SQL can state is compared with its expected-result SQL."""

from __future__ import annotations

import pytest

from tablewise.plans import (
    wine,
    wine_sql,
)
from tests.compare import assert_same


def test_alcohol_slope_matches_closed_form(spark, sf001):
    assert_same(wine.wine_alcohol_slope(spark, sf001), sf001, wine_sql.WINE_ALCOHOL_SLOPE_SQL, digits=9)
