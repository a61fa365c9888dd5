"""Tests for the nightly job's handling of bad files, failures and reruns."""

from datetime import UTC, date, datetime
from math import log, sqrt
from pathlib import Path

import pytest

from tests.builders import make_call_put_pair, corrupt_file, write_parquet
from tests.support import stopped_at, values
from volmill import schemas
from volmill.plans import curve_build, nightly

FIRST = date(2024, 1, 30)
SECOND = date(2024, 1, 31)


def deliver(warehouse, name, quotes):
    path = Path(warehouse.path("inbox", "quotes", f"{name}.parquet"))
    return Path(write_parquet(path, quotes, schemas.DELIVERED_QUOTES))


@pytest.mark.parametrize("has_run_before", [True, False])
def test_late_arriving_quote_file_is_processed(warehouse, has_run_before):
    deliver(warehouse, "first", make_call_put_pair(c_date=FIRST))
    other_day = deliver(warehouse, "other day", make_call_put_pair())
    other_underlying = deliver(
        warehouse,
        "other underlying",
        make_call_put_pair(c_date=FIRST, stocks_id=2, symbol="bbb"),
    )
    if has_run_before:
        nightly.nightly_update(warehouse, FIRST)
        corrupt_file(other_day)
        corrupt_file(other_underlying)
    received_at = datetime(2024, 1, 29, tzinfo=UTC)
    deliver(
        warehouse,
        "late",
        make_call_put_pair(
            c_date=FIRST, price_strike=102.0, iv=0.5, received_at=received_at
        ),
    )
    assert values(nightly.nightly_update(warehouse, SECOND), "ticker", "iv") == [
        ("AAA", 0.5),
        ("BBB", 0.25),
    ]


def test_replacing_a_file_deletes_its_stale_curves(warehouse):
    deliver(
        warehouse, "quotes", make_call_put_pair() + make_call_put_pair(c_date=FIRST)
    )
    assert values(nightly.nightly_update(warehouse, FIRST), "c_date") == [FIRST]
    deliver(warehouse, "quotes", make_call_put_pair(iv=0.5))
    with stopped_at(curve_build, "update_curves", after=True):
        nightly.nightly_update(warehouse, SECOND)
    assert values(nightly.nightly_update(warehouse, SECOND), "c_date", "iv") == [
        (date(2024, 1, 2), 0.5)
    ]
