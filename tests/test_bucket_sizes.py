"""Tests that the bucket count for minute closes scales with the size of the input bars."""

from unittest import mock

from tests.builders import bar, write_parquet
from tests.support import assert_same_rows
from volmill import schemas
from volmill.operators import gathering
from volmill.queries.realized import realized_vol_all_profiles
from volmill.sources.minute_closes import MinuteCloses


def test_bucket_count_scales_with_input_size_without_changing_results(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "minute_bars.parquet"
    bars = [
        bar(f"2025-01-06T10:0{minute}", 1.0 + minute, ticker)
        for ticker in "ABC"
        for minute in range(6)
    ]
    write_parquet(path, bars, schemas.DELIVERED_BARS)
    baseline = realized_vol_all_profiles(spark, str(tmp_path)).toArrow()
    monkeypatch.setattr(gathering, "TASK_BYTES", path.stat().st_size / 11.5)
    with mock.patch.object(
        MinuteCloses, "land", autospec=True, side_effect=MinuteCloses.land
    ) as land_spy:
        assert_same_rows(realized_vol_all_profiles(spark, str(tmp_path)), baseline)
    assert land_spy.call_args.args[0].n_buckets == 12
