"""Jobs compared with DuckDB statements of the same rules, over the same tables."""

import math
import os

import duckdb
import pytest
from candlewick.plans import bar_tables as bt

TABLES = ("file_bars", "vendor_bars", "trades", "signal_requests", "model_runs")


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def rows_of(df_rows, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in df_rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trade_bars_match_duckdb(spark, data_root, scale):
    from candlewick.sources.trades import RESAMPLE_TRADES_SQL

    folder = os.path.join(data_root, scale)
    got = bt.resample_trades_to_bars_table(spark, folder)
    cols = got.columns
    want = duck(folder).execute(RESAMPLE_TRADES_SQL).fetchdf()
    want_rows = [dict(zip(want.columns, r)) for r in want.itertuples(index=False)]
    for r in want_rows:
        r["date"] = r["date"].to_pydatetime()
    assert rows_of(got.collect(), cols) == rows_of(want_rows, cols)


from candlewick.operators import indicators as ind
from candlewick.plans import feature_tables as ft

INDICATOR_CASES = [
    ("returns", ft.returns_table, ind.RETURNS_SQL),
    ("volatility", ft.volatility_table, ind.VOLATILITY_SQL),
    ("sma", ft.sma_table, ind.SMA_SQL),
    ("drawdown", ft.drawdown_table, ind.DRAWDOWN_SQL),
    ("range_pct", ft.range_pct_table, ind.RANGE_PCT_SQL),
    ("momentum", ft.momentum_table, ind.MOMENTUM_SQL),
    ("volume_ratio", ft.volume_ratio_table, ind.VOLUME_RATIO_SQL),
    ("stochastic_k", ft.stochastic_k_table, ind.STOCHASTIC_K_SQL),
    ("direction_label", ft.direction_label_table, ind.DIRECTION_LABEL_SQL),
    ("sequence_bars", bt.sequence_bars_table, ind.SEQUENCE_BARS_SQL),
    ("price_to_sma", ft.price_to_sma_table, ind.PRICE_TO_SMA_SQL),
    ("sma_slope", ft.sma_slope_table, ind.SMA_SLOPE_SQL),
    ("rsi", ft.rsi_table, ind.RSI_SQL),
    ("bollinger_position", ft.bollinger_position_table, ind.BOLLINGER_POSITION_SQL),
    ("atr", ft.atr_table, ind.ATR_SQL),
    ("obv_change", ft.obv_change_table, ind.OBV_CHANGE_SQL),
    ("core_features", ft.core_features_table, ind.CORE_FEATURES_SQL),
    ("adjusted_core_features", ft.adjusted_core_features_table, ind.ADJUSTED_CORE_FEATURES_SQL),
    ("drop_incomplete", ft.drop_incomplete_table, ind.DROP_INCOMPLETE_SQL),
    ("core_matrix", ft.core_matrix_table, ind.CORE_MATRIX_SQL),
    ("latest_features", ft.latest_features_table, ind.LATEST_FEATURES_SQL),
    ("compact_features", ft.compact_features_table, ind.COMPACT_FEATURES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trade_bar_features_match_duckdb(spark, data_root, scale):
    from candlewick.sources.trades import TRADE_BAR_FEATURES_SQL

    folder = os.path.join(data_root, scale)
    got = {(r["ticker"], r["date"]): r.asDict() for r in bt.trade_bar_features_table(spark, folder).collect()}
    want = duck(folder).execute(TRADE_BAR_FEATURES_SQL).fetchdf()
    assert len(got) == len(want)
    for rec in want.to_dict("records"):
        row = got[(rec["ticker"], rec["date"].to_pydatetime())]
        for col, v in rec.items():
            if col not in ("ticker", "date"):
                assert row[col] == pytest.approx(float(v), rel=1e-9, abs=1e-12), (col, row[col], v)


@pytest.mark.parametrize("name,job,sql", INDICATOR_CASES, ids=[c[0] for c in INDICATOR_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_indicators_match_duckdb(spark, data_root, scale, name, job, sql):
    folder = os.path.join(data_root, scale)
    got = {(r["ticker"], r["date"]): r.asDict() for r in job(spark, folder).collect()}
    want_df = duck(folder).execute(sql).fetchdf()
    assert len(got) == len(want_df)
    for rec in want_df.to_dict("records"):
        key = (rec["ticker"], rec["date"].to_pydatetime())
        row = got[key]
        for col, v in rec.items():
            if col in ("ticker", "date"):
                continue
            g = row[col]
            if v is None or (isinstance(v, float) and math.isnan(v)):
                assert g is None, (key, col, g, v)
            else:
                assert g == pytest.approx(float(v), rel=1e-9, abs=1e-12), (key, col, g, v)


def test_rejected_model_runs_match_duckdb(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = sorted((r["run_id"], r["model_name"], list(r["unknown_features"]))
                 for r in ft.rejected_model_runs(spark, folder).collect())
    want = sorted((r[0], r[1], list(r[2])) for r in duck(folder).execute(ft.REJECTED_MODEL_RUNS_SQL).fetchall())
    assert got == want and got
