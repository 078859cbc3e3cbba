"""Tests for fuzzy matching of names traded without an ISIN to known instruments."""

from ledgerlake.instruments import queries
from ledgerlake.schema import BUY
from tests.support import get_query_plan, collect_rows, staged, write_snapshot


def test_fuzzy_matches_names_without_broadcast_join(spark, tmp_path):
    trades = staged(
        *(
            {"transaction_type": BUY, "instrument_name": name}
            for name in (" olja", "OLA", "KAFFE")
        )
    )
    known_instruments = [{"instrument_id": 1, "isin": "X", "instrument_name": "OLJA"}]
    snapshot_dir = write_snapshot(
        tmp_path, stg_transactions=trades, dim_instrument=known_instruments
    )
    result_df = queries.resolve_missing_isin(spark, snapshot_dir)
    matches = {
        row["instrument_name"]: (row["name_distance"], row["isin"])
        for row in collect_rows(result_df)
    }
    assert matches == {" olja": (0, "X"), "OLA": (1, "X"), "KAFFE": (None, None)}
    assert "BroadcastExchange" not in get_query_plan(result_df)
