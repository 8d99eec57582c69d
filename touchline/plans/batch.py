"""Batch jobs over the landed tables: cleaning, ratings, form, fixtures, prices and pricing.

Every function here takes ``(spark, data_dir)``, reads the landed tables in
``data_dir`` and returns a lazy DataFrame; nothing is collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.ratings import outcome_probabilities
from touchline.operators import (
    aliases, arbitrage, backtest, elo, features, fixture_merge, fixtures, goals, market_benchmark as benchmark, outlook,
    previews, quotes, rating_search, rolling, settlement, similar, spellings, standardize, strategies, teams,
)
from touchline.operators.order import MATCH_KEY
from touchline.operators.rolling import MARKET_FORM
from touchline.plans import inputs
from touchline.session import ensure_checkpoint_dir, scratch_path
from touchline.sources import feed, fixture_list, schedule, team_json
from touchline.sources.season_store import write_partitioned
from touchline.sources.tables import FEED_PAYLOADS, QUOTES, SCHEDULE_ROWS, TEAM_ALIASES, read_table


# ---- season files and matches -------------------------------------------------


def replace_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season store: for every landed file only its latest copy, each line once."""
    return inputs.season_rows(spark, data_dir)


def standardize_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per league, date and pair of teams."""
    return inputs.matches(spark, data_dir).select(*standardize.MATCH_COLUMNS)


def rejected_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-copy rows that cannot become matches, with the reason, stored as the quarantine table."""
    return inputs.stored(standardize.rejected_match_rows(inputs.season_rows(spark, data_dir)), "rejected_match_rows")


def normalize_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw team name with its standardized form and number of uses, all copies counted."""
    return standardize.normalize_team_names(inputs.raw_results(spark, data_dir))


def duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches occurring more than once among the latest copies."""
    return standardize.duplicate_matches(inputs.season_rows(spark, data_dir))


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete stats, odds and referee columns are per league and season."""
    return standardize.season_coverage(inputs.season_rows(spark, data_dir))


def result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches whose score or result changed between landed copies of one file."""
    return standardize.result_corrections(inputs.raw_results(spark, data_dir))


def parse_match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date once, parsed, with its layout."""
    return standardize.parse_match_dates(inputs.raw_results(spark, data_dir))


def match_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each league's matches numbered in replay order."""
    return teams.match_sequence(inputs.matches(spark, data_dir))


def team_match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team and match from that team's point of view."""
    return teams.team_match_log(inputs.matches(spark, data_dir))


def match_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result, goals, both-score and corners labels of every match."""
    return features.match_labels(inputs.matches(spark, data_dir))


def team_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team of every league with its match counts and date range."""
    return teams.team_universe(inputs.matches(spark, data_dir))


def league_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league: matches, teams, seasons and dates."""
    return teams.league_summary(inputs.matches(spark, data_dir))


def approx_league_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league: exact matches, approximate team count and approximate median goal total."""
    return teams.approx_league_summary(inputs.matches(spark, data_dir))


# ---- ratings ------------------------------------------------------------------


def replay_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both teams' Elo ratings before every match."""
    return elo.rating_history(inputs.history(spark, data_dir))


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's rating after its league's last match."""
    return inputs.ratings(spark, data_dir)


def rating_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-rated teams of each league."""
    return elo.rating_leaderboard(inputs.ratings(spark, data_dir))


def rating_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's rating at the end of each season it played."""
    return elo.rating_trajectory(inputs.history(spark, data_dir, carry=("season",)))


def ratings_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each league's current ratings as one JSON object keyed by team."""
    return team_json.ratings_json(inputs.ratings(spark, data_dir))


def historical_value_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past home wins priced too generously, with quarter Kelly stakes and their outcome."""
    return backtest.historical_value_bets(inputs.rated_matches(spark, data_dir))


def backtest_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating-only backtest totalled by league and season."""
    return backtest.backtest_profit(historical_value_bets(spark, data_dir))


def rating_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating probabilities against outcomes in ten bands."""
    return backtest.rating_calibration(inputs.rated_matches(spark, data_dir))


# ---- rolling form and training tables ------------------------------------------


def rolling_shots_on_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean shots on target over each side's previous five venue matches."""
    return rolling.rolling(inputs.matches(spark, data_dir), "sot_avg", rolling.shots_on_target_avg, 5)


def rolling_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean goals over each side's previous ten venue matches."""
    return rolling.rolling(inputs.matches(spark, data_dir), "goals_avg", rolling.goals_avg, 10)


def rolling_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean corners over each side's previous ten venue matches."""
    return rolling.rolling(inputs.matches(spark, data_dir), "corners_avg", rolling.corners_avg, 10)


def rolling_shot_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals per shot, as a ratio of ten-match venue means."""
    return rolling.rolling(inputs.matches(spark, data_dir), "shot_eff", rolling.shot_efficiency, 10)


def rolling_btts_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the previous ten venue matches in which both sides scored."""
    return rolling.rolling(inputs.matches(spark, data_dir), "btts_rate", rolling.btts_rate, 10)


def basic_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-feature training table with the 1X2 label, stored for training."""
    return inputs.stored(inputs.basic_features(spark, data_dir), "basic_features")


def market_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-feature training table with four market labels."""
    return inputs.market_features(spark, data_dir)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows of the basic table, split by time per league."""
    # The split reads the table twice, so its keys are stored.
    rows = inputs.stored(inputs.basic_features(spark, data_dir).select(*MATCH_KEY), "basic_keys")
    return features.chronological_split(rows).select(*MATCH_KEY, "split")


def team_form_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's latest form from its last complete feature row."""
    return inputs.team_form(spark, data_dir)


def venue_form_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's latest form at home and away, from its own side."""
    return teams.venue_form_snapshot(inputs.market_features(spark, data_dir))


def form_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each league's form snapshot as one JSON object keyed by team."""
    return team_json.form_json(inputs.team_form(spark, data_dir))


def load_team_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported ratings and form objects read back into rows."""
    rated = inputs.stored_rated_matches(spark, data_dir, MARKET_FORM)
    form = teams.team_form_snapshot(features.market_feature_matrix(rated))
    return team_json.load_team_json(team_json.ratings_json(elo.current_ratings(rated)), team_json.form_json(form))


# ---- fixtures, prices and pricing ------------------------------------------------


def feed_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per fixture from landed feed payloads, stored as the fixture list."""
    return inputs.stored(inputs.fixture_list(spark, data_dir), "fixtures")


def feed_payload_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed payloads that yield no fixtures, with the reason."""
    return feed.feed_payload_errors(read_table(spark, data_dir, FEED_PAYLOADS))


def next_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each league's next twelve fixtures."""
    return feed.next_fixtures(inputs.fixture_list(spark, data_dir))


def upcoming_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed fixtures kicking off within three days of the clock."""
    return feed.upcoming_fixtures(inputs.fixture_list(spark, data_dir))


def schedule_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule fixtures kicking off within three days of the clock, stored as a fixture list."""
    return inputs.stored(schedule.schedule_fixtures(read_table(spark, data_dir, SCHEDULE_ROWS)), "schedule_fixtures")


def fixture_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each league's open fixtures as a JSON list document, one file per league."""
    documents = inputs.stored(fixture_list.fixture_list_documents(inputs.open_fixtures(spark, data_dir)), "fixture_documents")
    team_json.write_league_documents(documents, "fixtures_json", scratch_path(spark, "fixture_lists"))
    return documents


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current valid pre-kickoff price of every fixture and market."""
    return inputs.prices(spark, data_dir)


def validate_fixture_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether both teams of every open fixture are rated; those that are not are stored as rejected."""
    checked = fixtures.validate_fixture_teams(inputs.open_fixtures(spark, data_dir), inputs.ratings(spark, data_dir))
    checked = inputs.stored(checked, "validated_fixtures")
    inputs.stored(checked.where("NOT known"), "rejected_fixtures")
    return checked


def resolve_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open fixtures' feed names mapped to result-file names."""
    return fixtures.resolve_team_aliases(
        inputs.open_fixtures(spark, data_dir),
        read_table(spark, data_dir, TEAM_ALIASES),
        inputs.ratings(spark, data_dir),
    )


def fixture_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both current ratings of every open fixture, 1500 when missing."""
    return fixtures.fixture_ratings(inputs.open_fixtures(spark, data_dir), inputs.ratings(spark, data_dir))


def fixture_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both teams' latest form for every open fixture, defaults when missing."""
    return fixtures.fixture_form(inputs.open_fixtures(spark, data_dir), inputs.team_form(spark, data_dir))


def rating_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home, draw and away probabilities of open fixtures from current ratings."""
    return inputs.rating_probabilities(spark, data_dir)


def derived_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double chance, draw-no-bet and confidence from rating probabilities."""
    return fixtures.derived_markets(inputs.rating_probabilities(spark, data_dir))


def rating_value_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home wins of open fixtures priced from current ratings, quarter Kelly where generous."""
    rated = fixtures.with_ratings(
        inputs.open_fixtures(spark, data_dir).select(*fixtures.FIXTURE_ID_COLUMNS), inputs.ratings(spark, data_dir)
    )
    known = F.col("_home_found") & F.col("_away_found")
    p_home = outcome_probabilities(F.col("home_elo"), F.col("away_elo"))[0]
    picks = rated.select(
        *fixtures.FIXTURE_ID_COLUMNS,
        F.lit("W1").alias("market"),
        F.when(known, p_home).alias("p"),
        known.alias("known"),
    )
    return strategies.price_picks(picks, inputs.open_prices(spark, data_dir), "rating")


def preset_stakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five staking presets on rating probabilities and current prices."""
    return strategies.preset_stakes(inputs.rating_probabilities(spark, data_dir), inputs.open_prices(spark, data_dir))


def best_market_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest of four markets per fixture from stand-in side-market probabilities."""
    probs = inputs.rating_probabilities(spark, data_dir)
    fid = F.col("fixture_id")
    p_goals = (F.lit(30) + F.pmod(fid, F.lit(50))) / F.lit(100.0)
    p_corners = (F.lit(30) + F.pmod(F.expr("fixture_id div 7"), F.lit(50))) / F.lit(100.0)
    pick = strategies.pick_largest(
        [("W1", F.col("p_home")), ("W2", F.col("p_away")), ("O2.5", p_goals), ("C9.5", p_corners)]
    )
    return probs.select("fixture_id", pick.alias("pick")).select(
        "fixture_id", F.col("pick.market").alias("market"), F.col("pick.p").alias("p")
    )


def low_risk_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """A double chance above 75% per fixture from rating probabilities."""
    probs = inputs.rating_probabilities(spark, data_dir)
    market, p = strategies.double_chance_pick(
        F.col("p_home") + F.col("p_draw"), F.col("p_away") + F.col("p_draw")
    )
    return probs.select("fixture_id", market.alias("market"), p.alias("p"))


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season standings of every league: record, goals, points and position."""
    return teams.league_table(inputs.matches(spark, data_dir))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home, draw and away shares and mean goal difference per league and season."""
    return teams.home_advantage(inputs.matches(spark, data_dir))


def rating_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each league's independent rating pools with their team and match counts.

    Pools come from the standardized matches themselves, so every pool listed
    holds at least one match.
    """
    from touchline.operators.elo import rating_pools as pools_of

    m = inputs.matches(spark, data_dir)
    return teams.pool_summary(m, pools_of(m))


# ---- strategy studies and name matching --------------------------------------------


def elo_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each K factor and home advantage would have forecast every league."""
    return rating_search.search_rating_settings(inputs.matches(spark, data_dir), inputs.rating_pools(spark, data_dir))


def bankroll_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating-only strategy's balance and worst fall, day by day within each season."""
    return backtest.bankroll_history(historical_value_bets(spark, data_dir))


def season_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected final points and chances to finish first or last, for every scheduled season."""
    rows = inputs.schedule_rows(spark, data_dir).select("schedule_file", "line_no", "league", "home", "away", "result_raw")
    return outlook.season_outlook(aliases.with_teams(rows, inputs.team_names(spark, data_dir, rows)))


def suggest_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely result-file teams for every feed or schedule name that the alias registry doesn't know."""
    names = inputs.team_names(spark, data_dir, inputs.fixture_list(spark, data_dir), inputs.schedule_rows(spark, data_dir))
    return aliases.suggest_teams(names.where("team is null"), team_universe(spark, data_dir))


def closing_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open fixtures' prices at staking time against their closing prices."""
    return quotes.closing_line_value(
        read_table(spark, data_dir, QUOTES), inputs.open_fixtures(spark, data_dir), inputs.rating_probabilities(spark, data_dir)
    )


def settle_quoted_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past fixtures linked to their matches, with the outcome of every quoted market."""
    past = feed.past_fixtures(inputs.fixture_list(spark, data_dir))
    return settlement.settle_markets(
        past, inputs.prices(spark, data_dir), inputs.matches(spark, data_dir), inputs.team_names(spark, data_dir, past)
    )


def merge_fixture_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One list of coming fixtures from feed and schedules, stored below the checkpoint folder and read back."""
    listed = inputs.open_fixtures(spark, data_dir)
    scheduled = schedule.with_kickoff(inputs.schedule_rows(spark, data_dir))
    merged = fixture_merge.merge_fixtures(listed, scheduled, inputs.team_names(spark, data_dir, listed, scheduled))
    return inputs.stored(merged, "merged_fixtures")


def arbitrage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which the best prices across bookmakers guaranteed a profit on a fixture."""
    return arbitrage.arbitrage_windows(read_table(spark, data_dir, QUOTES), inputs.fixture_list(spark, data_dir))


def market_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating forecasts against the bookmaker's own, per league and season."""
    ensure_checkpoint_dir(spark)
    return benchmark.market_benchmark(benchmark.scored_matches(inputs.rated_matches(spark, data_dir)).checkpoint())


def match_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past meetings, latest results and days of rest of both teams of every open fixture."""
    played = inputs.stored_matches(spark, data_dir, "home_goals", "away_goals", "result")
    return previews.match_previews(inputs.with_played_teams(spark, data_dir, inputs.open_fixtures(spark, data_dir), played), played)


def similar_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happened in the fifty past matches that looked most like each open fixture."""
    rated = inputs.stored_rated_matches(spark, data_dir, MARKET_FORM)
    rows = features.market_feature_matrix(rated)
    listed = fixtures.fixture_features(inputs.open_fixtures(spark, data_dir), elo.current_ratings(rated), teams.team_form_snapshot(rows))
    return similar.similar_matches(listed, rows)


def expected_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected goals, results and goal markets of every open fixture from all past scores."""
    played = inputs.stored_matches(spark, data_dir, "home_goals", "away_goals", "result")
    listed = inputs.with_played_teams(spark, data_dir, inputs.open_fixtures(spark, data_dir), played)
    return goals.expected_goals(listed, goals.team_strengths(played, feed.OPEN_FROM))


def merge_team_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings that split a team's history, with its rating before and after they count as one.

    Stores the matches table under the merged names below the checkpoint folder.
    """
    rated = inputs.stored(inputs.history(spark, data_dir, carry=("home_goals", "away_goals", "result")), "rated_matches")
    names = inputs.stored(spellings.team_spellings(teams.team_universe(rated)), "team_spellings")
    rows = standardize.parsed_rows(standardize.latest_copy_rows(inputs.raw_results(spark, data_dir)))
    path = scratch_path(spark, "merged_matches")
    partitions = inputs.match_partitions(spark, data_dir)
    table = standardize.pick_matches(spellings.under_one_name(rows, names), partitions).select(*standardize.MATCH_COLUMNS)
    write_partitioned(table, path, "league")
    split = spark.read.schema(table.schema).parquet(path).join(names.where("split_league").select("league").distinct(), "league", "left_semi")
    merged = elo.current_ratings(elo.replay_elo(split, partitions=partitions, pools=elo.rating_pools(split)))
    return spellings.merged_ratings(names, elo.current_ratings(rated), merged)
