import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.functions.dates import date_format_kind, parse_match_date
from touchline.functions.names import normalize_team
from touchline.functions.ratings import outcome_probabilities
from touchline.functions.staking import draw_no_bet


def _one(spark, rows, schema, *cols):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


def test_dates_all_layouts(spark):
    raws = ["01/12/25", "01/12/2025", "2025-12-01", "1/2/2025", "31/02/2025", "junk", "14/08/99", "TBC", "00/01/2020",
            "29/02/2024", "29/02/2023", "2025-13-01", "01/01/68", "01/01/69", None, " 01/12/25"]
    got = _one(spark, [(r,) for r in raws], "raw string", parse_match_date(F.col("raw")).alias("d"),
               date_format_kind(F.col("raw")).alias("k"))
    d = [r["d"] for r in got]
    assert d[0] == d[1] == d[2] == dt.date(2025, 12, 1)
    assert d[3] == dt.date(2025, 2, 1)
    assert d[4] is None and d[5] is None and d[7] is None and d[8] is None
    assert d[6] == dt.date(1999, 8, 14)
    assert d[9] == dt.date(2024, 2, 29) and d[10] is None and d[11] is None
    assert d[12] == dt.date(2068, 1, 1) and d[13] == dt.date(1969, 1, 1)
    assert d[14] is None and d[15] is None
    assert [r["k"] for r in got][:3] == ["short_year", "long_year", "iso"]


def test_team_names(spark):
    # Made-up names with edge white space, other case and an inner double space.
    raws = [" Alpha Utd\t", "alpha utd", "Beta  Utd\n", "Utd Gamma", None, " \t"]
    got = [r[0] for r in _one(spark, [(r,) for r in raws], "n string", normalize_team(F.col("n")))]
    assert got == ["Alpha United", "alpha utd", "Beta  United", "United Gamma", None, ""]


@pytest.mark.parametrize(
    "home,away,expected",
    [(1500, 1500, (0.456934, 0.234303, 0.308764)), (1500, 1555, (0.380059, 0.239883, 0.380059)),
     (1700, 1500, (0.726830, 0.149399, 0.123771))],
)
def test_outcome_probabilities(spark, home, away, expected):
    df = spark.createDataFrame([(float(home), float(away))], "h double, a double")
    ph, pd_, pa = outcome_probabilities(F.col("h"), F.col("a"))
    r = df.select(ph, pd_, pa).first()
    assert [round(x, 6) for x in r] == list(expected)
    assert abs(sum(r) - 1) < 1e-12


STAKE_TABLE = [
    # p, odds, rating, model, low_risk, best_market, favourite (bankroll 100; None = no bet)
    (0.8, 1.40, 7.5, 7.5, 3.75, 3.75, 3.75),
    (0.5, 2.20, 2.083333, 2.083333, 1.041667, 1.041667, 1.041667),
    (0.5, 2.08, 0.925926, None, 0.462963, 0.462963, 0.462963),
    (0.5, 2.02, 0.245098, None, None, None, 0.2),
    (0.5, 2.00, None, None, None, None, None),
    (0.5, 1.00, None, None, None, None, None),
]


def test_draw_no_bet(spark):
    df = spark.createDataFrame([(0.5, 0.2, 0.3)], "h double, d double, a double")
    a, b = draw_no_bet(F.col("h"), F.col("a"))
    r = df.select(a, b).first()
    assert abs(r[0] - 0.625) < 1e-12 and abs(r[0] + r[1] - 1) < 1e-12
