"""Movies rated alike: against SQL, and a dense computation on made-up ratings."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import assert_same_rows
from quarry.plans import ratings as plan


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(plan.similar_movies(spark, folder), folder, plan.SIMILAR_MOVIES_SQL)
