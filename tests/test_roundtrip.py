import json

from touchline.sources import fixture_list, team_json
from touchline.sources.feed import FIXTURE_COLUMNS


def test_team_json_round_trip(spark, scratch):
    # Made-up names, including accents in composed and decomposed form and a quote.
    ratings = spark.createDataFrame(
        [("L1", "Café FC", 1510.25), ("L1", "Café FC", 1489.75), ("L1", 'Big "Q"', 1500.0), ("L2", "X", 1500.0)],
        "league string, team string, elo double",
    )
    form = spark.createDataFrame([("L1", "Café FC", 1.2, 4.5, 0.11, 0.5)],
                                 "league string, team string, goals double, corners double, eff double, btts double")
    rj, fj = team_json.ratings_json(ratings), team_json.form_json(form)
    by = {r["league"]: r for r in rj.collect()}
    assert by["L1"]["teams"] == 3 and len(json.loads(by["L1"]["ratings_json"])) == 3
    team_json.write_league_documents(rj, "ratings_json", f"{scratch}/ratings")
    back = team_json.read_league_documents(spark, f"{scratch}/ratings", "ratings_json")
    loaded = team_json.load_team_json(back, fj)
    got = sorted((r["league"], r["team"], r["elo"], r["goals"]) for r in loaded.collect())
    assert got == sorted([("L1", "Café FC", 1510.25, 1.2), ("L1", "Café FC", 1489.75, None),
                          ("L1", 'Big "Q"', 1500.0, None), ("L2", "X", 1500.0, None)])


def test_fixture_list_round_trip(spark, scratch):
    import datetime as dt

    rows = [(3, "L1", dt.datetime(2026, 3, 16, 15), "A", "B", "NS", dt.datetime(2026, 3, 1)),
            (1, "L1", dt.datetime(2026, 3, 16, 15), "C", "D", "NS", dt.datetime(2026, 3, 1)),
            (2, "L1", dt.datetime(2026, 3, 15, 12), "E", "F", "NS", dt.datetime(2026, 3, 1))]
    schema = "fixture_id bigint, league string, kickoff timestamp_ntz, home string, away string, status string, fetched_at timestamp_ntz"
    docs = fixture_list.fixture_list_documents(spark.createDataFrame(rows, schema).select(*FIXTURE_COLUMNS))
    doc = docs.first()
    items = json.loads(doc["fixtures_json"])
    assert [i["id"] for i in items] == [2, 1, 3] and items[0]["timestamp"] == 1773576000
    team_json.write_league_documents(docs, "fixtures_json", f"{scratch}/fixtures")
    back = fixture_list.read_fixture_list(spark, f"{scratch}/fixtures").collect()
    assert sorted(r["id"] for r in back) == [1, 2, 3]
