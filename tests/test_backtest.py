"""The replayed retraining: accuracy against the plain share, and blindness to what came later."""

import math
from datetime import date, datetime

import pytest

from tests import rows as build
from zipfolio.operators.backtest import known_before, newest_measures


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def key(r):
    return (str(r.listed_on), r.zip9_code, r.person_count, r.homebuyers)


def test_what_was_known_at_a_date_is_one_row_for_each_area(spark):
    def row(limit, received, period="201904"):
        return dict(zip5="00001", zip9_code=1, bankcard_limit=limit, received_at=received, source_file=f"zip9_coded_{period}_pv.csv")

    known = newest_measures(build.snapshots(spark, [
        row(1, datetime(2019, 5, 5)), row(2, datetime(2019, 6, 5), "201905"),
        row(3, datetime(2019, 7, 5)),  # a late restatement of an older period replaces nothing
        row(4, datetime(2019, 8, 5), "201905")], delivery=True)).cache()
    at = {m: [r.measures[0] for r in known_before(known, date(2019, m, 1)).collect()] for m in range(5, 10)}
    assert at == {5: [], 6: [1.0], 7: [2.0], 8: [2.0], 9: [4.0]}
    known.unpersist()
