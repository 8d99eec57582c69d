import datetime as dt
import json
from touchline.sources import feed, schedule


def _body(items, errors=None):
    # Made-up feed responses for the test.
    return json.dumps({"errors": errors if errors is not None else [], "response": items})


def _item(fid, ts, home, away, status="NS"):
    return {"fixture": {"id": fid, "timestamp": ts, "status": {"short": status}},
            "teams": {"home": {"name": home}, "away": {"name": away}}}


T0 = dt.datetime(2026, 3, 10, 8)


def test_schedule_latest_copy_and_tbc(spark):
    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 10)
    f = "schedules/l1-2025.csv"
    rows = [
        (f, t1, 2, 1, 30, "15/03/2026 15:00", "Ground", "A", "B", None),
        (f, t2, 2, 1, 30, "16/03/2026 19:45", "Ground", "A", "B", None),
        (f, t2, 2, 1, 30, "16/03/2026 19:45", "Ground", "A", "B", None),
        (f, t2, 3, 2, 30, "TBC", "Ground", "C", "D", None),
        (f, t2, 4, 3, 30, "18/03/2026 00:00", "Ground", "E", "F", None),
        (f, t2, 5, 4, 30, "18/03/2026 00:01", "Ground", "G", "H", None),
    ]
    sch = "schedule_file string, fetched_at timestamp_ntz, line_no int, match_number int, round_number int, " \
          "date_raw string, location string, home_team string, away_team string, result_raw string"
    got = schedule.schedule_fixtures(spark.createDataFrame(rows, sch)).orderBy("match_number").collect()
    assert [(r["match_number"], r["kickoff"]) for r in got] == [(1, dt.datetime(2026, 3, 16, 19, 45)),
                                                                (3, dt.datetime(2026, 3, 18))]


def test_text_after_a_document_makes_the_body_invalid(spark):
    item = '{"fixture":{"id":1,"timestamp":1},"teams":{"home":{"name":"a"},"away":{"name":"b"}}}'
    good = '{"response":[' + item + "]}"
    bodies = [good, good + " xyz", good + good, good + "," + good, good[:-3], "{}", ""]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "payload_id long, body string")
    rows = rows.selectExpr("*", "timestamp_ntz'2026-01-01' fetched_at", "'L' request_league", "200 http_status")
    found = {r["payload_id"]: r["reason"] for r in feed.feed_payload_errors(rows).collect()}
    assert found == {1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "empty", 6: "bad_json"}
