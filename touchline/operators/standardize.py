"""From landed season-file rows to one clean table of matches.

Landed files may be landed again (weekly copies of the running season, or
the same copy twice). Only the latest copy of each file counts, and within it
a repeated line counts once. Dates are parsed row by row, names are
standardized, unusable rows are quarantined, and repeats of a match across
files collapse to one row chosen deterministically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import parse_match_date
from touchline.functions.names import edge_trimmed, normalize_team
from touchline.functions.staking import null_nan
from touchline.operators.order import MATCH_KEY

STAT_COLUMNS = (
    "home_goals",
    "away_goals",
    "result",
    "home_shots",
    "away_shots",
    "home_sot",
    "away_sot",
    "home_corners",
    "away_corners",
)
ODDS_COLUMNS = ("odds_home", "odds_draw", "odds_away")
MATCH_COLUMNS = (
    "league",
    "season",
    "match_id",
    "match_date",
    "home_team",
    "away_team",
    *STAT_COLUMNS,
    *ODDS_COLUMNS,
)


def latest_copy_rows(raw: DataFrame) -> DataFrame:
    """Rows of the copy with the greatest fetched_at of each source_file, repeats kept.

    The per-file maximum is a small aggregate (one row per file), sent to every
    executor. Left to adaptive execution, the join would shuffle all rows before
    it learns how small that aggregate is.
    """
    newest = raw.groupBy("source_file").agg(F.max("fetched_at").alias("fetched_at"))
    return raw.join(F.broadcast(newest), ["source_file", "fetched_at"], "left_semi")


def first_of_each_line(rows: DataFrame) -> DataFrame:
    """One row per (source_file, fetched_at, line_no); such rows are whole copies.

    A row number over the line's group is cheaper than an aggregate carrying
    every column, and each group holds only the repeats of one line.
    """
    line = Window.partitionBy("source_file", "fetched_at", "line_no").orderBy("line_no")
    return rows.withColumn("_copy", F.row_number().over(line)).where(F.col("_copy") == 1).drop("_copy")


def latest_copies(raw: DataFrame) -> DataFrame:
    """The latest copy of each source_file with every line once."""
    return first_of_each_line(latest_copy_rows(raw))


def parsed_rows(rows: DataFrame) -> DataFrame:
    """Parse dates, standardize names and null NaN odds, keeping the lineage columns."""
    return rows.select(
        "league",
        "season",
        "source_file",
        "line_no",
        "fetched_at",
        parse_match_date(F.col("date_raw")).alias("match_date"),
        normalize_team(F.col("home_team")).alias("home_team"),
        normalize_team(F.col("away_team")).alias("away_team"),
        *STAT_COLUMNS,
        *[null_nan(F.col(c)).alias(c) for c in ODDS_COLUMNS],
    )


def usable_flag():
    """1 for a row with a date and two non-empty team names, else 0."""
    ok = (
        F.col("match_date").isNotNull()
        & F.col("home_team").isNotNull()
        & (F.col("home_team") != "")
        & F.col("away_team").isNotNull()
        & (F.col("away_team") != "")
    )
    return F.coalesce(ok, F.lit(False)).cast("int")


def usable(df: DataFrame) -> DataFrame:
    """Rows with a date and two non-empty team names."""
    return df.where(usable_flag() == 1)


def cleaned_rows(latest: DataFrame) -> DataFrame:
    """Latest-copy rows with parsed dates and standardized names; unusable rows removed."""
    return usable(parsed_rows(latest))


def match_id(*cols: str):
    """A stable BIGINT id from the natural key: 56 bits of its MD5, then its place among keys that share them.

    Reruns reproduce it, and any engine with MD5 can recompute it. The place is
    0 for nearly every row; it keeps the id unique where hashes collide.
    """
    key = F.concat_ws("\x1f", *[F.col(c).cast("string") for c in cols])
    head = F.conv(F.substring(F.md5(key), 1, 14), 16, 10).cast("bigint")
    place = F.row_number().over(Window.partitionBy(head).orderBy(*cols)) - 1
    return head * 64 + place


def standardize_matches(latest: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (league, match_date, home_team, away_team).

    Among repeats the row from the latest-landed copy wins, then the smallest
    source_file, then the smallest line_no.
    """
    return pick_matches(parsed_rows(latest), partitions)


def pick_matches(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Matches chosen among parsed rows, for callers that change names in between; see :func:`standardize_matches`.

    Rows are dealt by league and home team, which brings repeats together and
    lets a join on the home team follow without another shuffle. Columns that a
    job doesn't use are never shuffled. ``partitions`` deals them more finely than
    the session's shuffles.
    """
    repeats = Window.partitionBy("league", "home_team", "match_date", "away_team").orderBy(
        F.desc_nulls_first("fetched_at"), "source_file", "line_no"
    )
    # Tested together with the place, usability stays above the shuffle and the date is parsed once.
    place = F.when(usable_flag() == 1, F.row_number().over(repeats))
    by = ("league", "home_team")
    dealt = rows.repartition(partitions, *by) if partitions else rows.repartition(*by)
    best = dealt.withColumn("_place", place).where(F.col("_place") == 1)
    return best.select(
        "league",
        "season",
        match_id(*MATCH_KEY).alias("match_id"),
        "match_date",
        "home_team",
        "away_team",
        *STAT_COLUMNS,
        *ODDS_COLUMNS,
    )


def rejected_match_rows(latest: DataFrame) -> DataFrame:
    """Latest-copy rows that cannot become matches, with reason 'bad_date' or 'no_team'."""
    parsed = parse_match_date(F.col("date_raw"))
    home = edge_trimmed(F.col("home_team"))
    away = edge_trimmed(F.col("away_team"))
    no_team = home.isNull() | (home == "") | away.isNull() | (away == "")
    reason = F.when(parsed.isNull(), F.lit("bad_date")).when(no_team, F.lit("no_team"))
    return (
        latest.select("source_file", "line_no", "date_raw", "home_team", "away_team", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def normalize_team_names(raw: DataFrame) -> DataFrame:
    """Every raw team name per league with its standardized form and number of uses."""
    sides = raw.select(
        "league",
        F.explode(F.array(F.col("home_team"), F.col("away_team"))).alias("raw_name"),
    ).where(F.col("raw_name").isNotNull())
    counted = sides.groupBy("league", "raw_name").agg(F.count(F.lit(1)).alias("uses"))
    return counted.select(
        "league", "raw_name", normalize_team(F.col("raw_name")).alias("team"), "uses"
    )


def duplicate_matches(latest: DataFrame) -> DataFrame:
    """Matches found more than once among the latest copies, and whether the copies disagree."""
    rows = parsed_rows(latest)
    outcome = F.struct("home_goals", "away_goals", "result")
    grouped = rows.groupBy(*MATCH_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.min(outcome).alias("lo"),
        F.max(outcome).alias("hi"),
        F.min(usable_flag()).alias("_usable"),
    )
    return grouped.where((F.col("copies") > 1) & (F.col("_usable") == 1)).select(
        *MATCH_KEY,
        "copies",
        "files",
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("differing"),
    )


def season_coverage(latest: DataFrame) -> DataFrame:
    """Per league and season, the share of rows that carry stats, odds and a referee."""

    def share(c):
        return F.avg(F.when(c.isNotNull(), 1.0).otherwise(0.0))

    return latest.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("rows"),
        share(F.col("home_shots")).alias("shots_share"),
        share(F.col("home_sot")).alias("sot_share"),
        share(F.col("home_corners")).alias("corners_share"),
        share(null_nan(F.col("odds_home"))).alias("odds_home_share"),
        share(null_nan(F.col("odds_draw"))).alias("odds_draw_share"),
        share(F.col("referee")).alias("referee_share"),
    )


def result_corrections(raw: DataFrame) -> DataFrame:
    """Matches whose score or result changed between landed copies of the same file."""
    rows = first_of_each_line(
        raw.where(F.col("date_raw").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    )
    outcome = F.struct("home_goals", "away_goals", "result")
    match = ("source_file", "date_raw", "home_team", "away_team")
    # A copy that lists a match twice counts with its last line.
    rows = rows.groupBy(*match, "fetched_at").agg(F.max_by(outcome, "line_no").alias("o")).select(*match, "fetched_at", "o.*")
    seen = F.struct("fetched_at", "home_goals", "away_goals", "result")
    grouped = rows.groupBy(*match).agg(
        F.min(outcome).alias("lo"),
        F.max(outcome).alias("hi"),
        F.min_by(seen, F.col("fetched_at")).alias("first"),
        F.max_by(seen, F.col("fetched_at")).alias("last"),
    )
    return grouped.where(~F.col("lo").eqNullSafe(F.col("hi"))).select(
        "source_file",
        "date_raw",
        "home_team",
        "away_team",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("first.home_goals").alias("first_home_goals"),
        F.col("first.away_goals").alias("first_away_goals"),
        F.col("first.result").alias("first_result"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("last.home_goals").alias("last_home_goals"),
        F.col("last.away_goals").alias("last_away_goals"),
        F.col("last.result").alias("last_result"),
    )


def parse_match_dates(raw: DataFrame) -> DataFrame:
    """Each distinct raw date once, with its parsed date and layout (null when unparsed)."""
    from touchline.functions.dates import date_format_kind

    distinct = raw.select("date_raw").where(F.col("date_raw").isNotNull()).distinct()
    parsed = parse_match_date(F.col("date_raw"))
    return distinct.select(
        "date_raw",
        parsed.alias("match_date"),
        F.when(parsed.isNotNull(), date_format_kind(F.col("date_raw"))).alias("format"),
    )
