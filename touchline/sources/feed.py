"""Landed responses of the fixtures feed: quarantine, flattening and the current fixture list.

A body is first tested as a whole, then the few fields used are read from it with
a fixed schema; bodies of several kB never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.order import from_epoch_seconds, ntz_literal

# The clock that separates played from open fixtures.
OPEN_FROM = dt.datetime(2026, 3, 15, 0, 0, 0)

RESPONSE_TYPE = (
    "array<struct<fixture:struct<id:bigint,timestamp:bigint,status:struct<short:string>>,"
    "teams:struct<home:struct<name:string>,away:struct<name:string>>>>"
)
# The parts of a body used, as text, since either may be of any type; ``malformed`` is set if the body isn't JSON.
DOCUMENT_TYPE = "struct<errors:string,response:string,malformed:string>"
STRICT = {"columnNameOfCorruptRecord": "malformed", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
FIXTURE_COLUMNS = ("fixture_id", "league", "kickoff", "home", "away", "status", "fetched_at")


def is_json(text: Column) -> Column:
    """Whether the text is one whole JSON value; repeated keys are allowed, as the standard does.

    The text is set between two keys that cannot occur in it, since they hold
    its own hash. Only if it is one whole value does the object have just these keys.
    """
    mark = F.md5(text)
    wrapped = F.concat(F.lit('{"'), mark, F.lit('":'), text, F.lit(',"end '), mark, F.lit('":0}'))
    return F.coalesce(F.json_object_keys(wrapped) == F.array(mark, F.concat(F.lit("end "), mark)), F.lit(False))


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads with ``valid`` (the body is JSON), ``errors`` (as text) and ``response`` (null unless an array).

    Of a repeated key the last value counts.
    """
    body = F.col("body")
    is_object = body.rlike(r"^\s*\{")
    parts = payloads.withColumn("doc", F.from_json(F.when(is_object, body), DOCUMENT_TYPE, STRICT))
    strict = F.when(is_object, F.col("doc.malformed").isNull()).otherwise(F.try_parse_json(body).isNotNull())
    items = F.when(F.col("doc.response").startswith("["), F.from_json("doc.response", RESPONSE_TYPE))
    valid = F.coalesce(is_json(body) & strict, F.lit(False))
    return parts.select("*", valid.alias("valid"), F.col("doc.errors").alias("errors"), F.when(valid, items).alias("response")).drop("doc")


def feed_payload_errors(payloads: DataFrame) -> DataFrame:
    """Payloads that yield no fixtures: 'no_body', 'bad_json', 'error' or 'empty', in that order."""
    p = parsed_payloads(payloads)
    errors = F.col("errors")
    reason = (
        F.when(F.col("body").isNull(), F.lit("no_body"))
        .when(~F.col("valid"), F.lit("bad_json"))
        .when(errors.rlike(r"^[\[{]") & ~errors.isin("[]", "{}"), F.lit("error"))
        .when(F.coalesce(F.size("response"), F.lit(0)) <= 0, F.lit("empty"))
    )
    return p.select(
        "payload_id", "fetched_at", "request_league", "http_status", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def fixture_sightings(payloads: DataFrame) -> DataFrame:
    """One row per response item of every readable payload: a sighting of a fixture."""
    p = parsed_payloads(payloads).select(
        "payload_id", "fetched_at", "request_league", F.explode("response").alias("item")
    )
    p = p.withColumn("_kickoff_s", F.col("item.fixture.timestamp"))
    return p.select(
        F.col("item.fixture.id").alias("fixture_id"),
        F.col("request_league").alias("league"),
        from_epoch_seconds("_kickoff_s").alias("kickoff"),
        F.col("item.teams.home.name").alias("home"),
        F.col("item.teams.away.name").alias("away"),
        F.col("item.fixture.status.short").alias("status"),
        "fetched_at",
        "payload_id",
    )


def current_fixtures(sightings: DataFrame) -> DataFrame:
    """One row per fixture from its sighting with the latest fetched_at, ties to the greatest payload.

    Order of landing does not matter: a payload that lands late with an older
    fetch time never wins over a newer one.
    """
    values = F.struct(*[F.col(c) for c in FIXTURE_COLUMNS if c != "fixture_id"])
    best = sightings.groupBy("fixture_id").agg(
        F.max_by(values, F.struct("fetched_at", "payload_id")).alias("f")
    )
    return best.select("fixture_id", *[F.col(f"f.{c}").alias(c) for c in FIXTURE_COLUMNS if c != "fixture_id"])


def feed_fixtures(payloads: DataFrame) -> DataFrame:
    """The current fixture list flattened from landed feed payloads."""
    return current_fixtures(fixture_sightings(payloads))


def open_fixtures(fixtures: DataFrame, as_of: dt.datetime = OPEN_FROM) -> DataFrame:
    """Fixtures kicking off at or after the clock."""
    return fixtures.where(F.col("kickoff") >= ntz_literal(as_of))


def past_fixtures(fixtures: DataFrame, as_of: dt.datetime = OPEN_FROM) -> DataFrame:
    """Fixtures that kicked off before the clock."""
    return fixtures.where(F.col("kickoff") < ntz_literal(as_of))


def upcoming_fixtures(
    fixtures: DataFrame, as_of: dt.datetime = OPEN_FROM, days: int = 3
) -> DataFrame:
    """Fixtures with as_of <= kickoff <= as_of + days, both ends inclusive, any status."""
    start = ntz_literal(as_of)
    end = ntz_literal(as_of + dt.timedelta(days=days))
    return fixtures.where(F.col("kickoff").between(start, end)).select(
        "fixture_id", "league", "kickoff", "home", "away", "status"
    )


def next_fixtures(fixtures: DataFrame, as_of: dt.datetime = OPEN_FROM, k: int = 12) -> DataFrame:
    """Per league, the k earliest fixtures at or after the clock, ties by fixture id."""
    from pyspark.sql import Window

    w = Window.partitionBy("league").orderBy("kickoff", "fixture_id")
    return (
        open_fixtures(fixtures, as_of)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("league", "rank", "fixture_id", "kickoff", "home", "away")
    )
