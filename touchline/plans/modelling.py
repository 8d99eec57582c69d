"""Jobs that train, evaluate and apply the forests.

The training jobs always fit and then save their forests with Spark ML
persistence below the shared checkpoint folder, under a digest of the data
folder and its table metadata; the Spark driver also keeps the fitted models
(models, not data) for the rest of the application. Scoring jobs use those
models, load saved ones fitted on unchanged tables, or fit when there are
none. Training tables are stored while several passes read them.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.staking import draw_no_bet
from touchline.operators import backtest, elo, features, fixtures, models, strategies, teams
from touchline.operators.order import MATCH_KEY
from touchline.operators.rolling import BASIC_FORM, MARKET_FORM
from touchline.plans import inputs
from touchline.session import checkpoint_root, ensure_checkpoint_dir
from touchline.sources.model_store import load_models, save_models
from touchline.sources.tables import MATCH_RESULTS

_FITTED: dict[str, dict[str, PipelineModel]] = {}

# Shots-on-target means assumed when the basic forest prices a fixture:
# home and away for the value strategy, and for the low-risk strategy.
VALUE_SOT = (4.5, 4.2)
LOW_RISK_SOT = (4.0, 4.0)


def _table_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Path, size and modification time of the result table, from file-system metadata only."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{MATCH_RESULTS}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts, files = [], fs.listFiles(path, True)
    while files.hasNext():
        status = files.next()
        parts.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return "|".join(sorted(parts))


def model_path(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Where the models fitted on this folder's current tables are kept.

    The folder name digests the data folder and its result table's file
    metadata, so changed inputs never load models fitted on older data, and the
    forests' settings, so forests fitted under other ones are fitted again.
    """
    key = data_dir.rstrip("/") + "#" + _table_fingerprint(spark, data_dir) + f"#{models.MAX_DEPTH}#{models.FIT_ROWS}#{models.TREE_ROWS}"
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/touchline/models/{digest}/{kind}"


def _load_saved(spark: SparkSession, data_dir: str, kind: str, names) -> dict[str, PipelineModel] | None:
    """Models saved by an earlier run on the same tables, or None when there are none."""
    path = model_path(spark, data_dir, kind)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folders = [hadoop.Path(f"{path}/{name}") for name in names]
    if not all(f.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(f) for f in folders):
        return None
    return load_models(path, names)


def _fit_result_model(train: DataFrame) -> PipelineModel:
    return models.fit_forest(train, features.BASIC_FEATURES, "label_result", 3, models.RESULT_TREES)


def _fit_market_models(train: DataFrame) -> dict[str, PipelineModel]:
    return models.fit_forests(train, features.MARKET_FEATURES, models.MARKET_MODELS, models.MARKET_TREES)


def result_model(spark: SparkSession, data_dir: str, rated: DataFrame) -> PipelineModel:
    """The 1X2 forest trained on the chronologically first 80% of the basic table of the stored matches ``rated``."""
    key = model_path(spark, data_dir, "basic")
    if key not in _FITTED:
        saved = _load_saved(spark, data_dir, "basic", ["result"])
        if saved is None:
            split = features.chronological_split(features.basic_feature_matrix(rated))
            saved = {"result": _fit_result_model(split.where(F.col("split") == "train"))}
            save_models(saved, model_path(spark, data_dir, "basic"))
        _FITTED[key] = saved
    return _FITTED[key]["result"]


def market_models(spark: SparkSession, data_dir: str, rated: DataFrame) -> dict[str, PipelineModel]:
    """The four market forests trained on the whole market table of the stored matches ``rated``."""
    key = model_path(spark, data_dir, "markets")
    if key not in _FITTED:
        saved = _load_saved(spark, data_dir, "markets", [m for m, _, _ in models.MARKET_MODELS])
        if saved is None:
            saved = _fit_market_models(features.market_feature_matrix(rated))
            save_models(saved, model_path(spark, data_dir, "markets"))
        _FITTED[key] = saved
    return _FITTED[key]


def _stored_split(table: DataFrame, inputs_and_labels: tuple[str, ...]) -> DataFrame:
    """The columns that a forest needs of a feature table, split by time.

    Training and testing pass over them several times, so the split is stored, not only the table that it reads twice.
    """
    rows = inputs.stored(table.select(*MATCH_KEY, *inputs_and_labels), "features")
    return inputs.stored(features.chronological_split(rows), "split_features")


def train_result_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 1X2 forest on the training rows and report holdout accuracy."""
    split = _stored_split(inputs.basic_features(spark, data_dir), (*features.BASIC_FEATURES, "label_result"))
    model = _fit_result_model(split.where(F.col("split") == "train"))
    _FITTED[model_path(spark, data_dir, "basic")] = {"result": model}
    save_models({"result": model}, model_path(spark, data_dir, "basic"))
    report = models.accuracy_report(model, split.where(F.col("split") == "test"), "label_result", 3)
    counts = split.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
    )
    row = report.first()
    c = counts.first()
    return spark.createDataFrame(
        [(c["train_rows"], c["test_rows"], row["accuracy"], row["majority_share"])],
        "train_rows BIGINT, test_rows BIGINT, accuracy DOUBLE, majority_share DOUBLE",
    )


def train_market_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four market forests on every row and report their training accuracy."""
    columns = (*MATCH_KEY, *features.MARKET_FEATURES, *features.MARKET_LABELS)
    table = inputs.stored(inputs.market_features(spark, data_dir).select(*columns), "market_features")
    fitted = _fit_market_models(table)
    _FITTED[model_path(spark, data_dir, "markets")] = fitted
    save_models(fitted, model_path(spark, data_dir, "markets"))
    report = models.market_report(fitted, table, models.MARKET_MODELS)
    rows = [(m, r["rows"], int(r["classes"]), r["accuracy"]) for m, r in report.items()]
    return spark.createDataFrame(rows, "market STRING, train_rows BIGINT, classes INT, train_accuracy DOUBLE")


def market_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four market forests on each league's first 80% and test on the rest."""
    split = _stored_split(inputs.market_features(spark, data_dir), (*features.MARKET_FEATURES, *features.MARKET_LABELS))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    fitted = _fit_market_models(train)
    n_train = train.count()
    report = models.market_report(fitted, test, models.MARKET_MODELS)
    rows = [(m, n_train, r["rows"], r["accuracy"], r["majority_share"]) for m, r in report.items()]
    return spark.createDataFrame(
        rows, "market STRING, train_rows BIGINT, test_rows BIGINT, accuracy DOUBLE, majority_share DOUBLE"
    )


def _rated_open_fixtures(spark: SparkSession, data_dir: str, ratings: DataFrame) -> DataFrame:
    rated = fixtures.with_ratings(inputs.open_fixtures(spark, data_dir).select(*fixtures.FIXTURE_ID_COLUMNS), ratings)
    return rated.withColumn("known", F.col("_home_found") & F.col("_away_found"))


def _basic_scores(spark: SparkSession, data_dir: str, sot: tuple[float, float]) -> DataFrame:
    """Open fixtures scored by the basic forest with fixed shots-on-target means."""
    history = inputs.stored_rated_matches(spark, data_dir, BASIC_FORM)
    rated = _rated_open_fixtures(spark, data_dir, elo.current_ratings(history)).select(
        *fixtures.FIXTURE_ID_COLUMNS,
        "known",
        F.coalesce("home_elo", F.lit(1500.0)).alias("home_elo"),
        F.coalesce("away_elo", F.lit(1500.0)).alias("away_elo"),
        F.lit(sot[0]).alias("home_sot_avg"),
        F.lit(sot[1]).alias("away_sot_avg"),
    )
    return models.class_probabilities(result_model(spark, data_dir, history), rated, "r", 3)


def model_value_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home wins of open fixtures priced by the basic forest, quarter Kelly above a 5% edge."""
    scored = _basic_scores(spark, data_dir, VALUE_SOT)
    picks = scored.select(
        *fixtures.FIXTURE_ID_COLUMNS,
        F.lit("W1").alias("market"),
        F.when(F.col("known"), F.col("r_2")).alias("p"),
        "known",
    )
    return strategies.price_picks(picks, inputs.open_prices(spark, data_dir), "model")


def low_risk_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eighth Kelly on a double chance the basic forest rates above 75%."""
    scored = _basic_scores(spark, data_dir, LOW_RISK_SOT)
    market, p = strategies.double_chance_pick(F.col("r_2") + F.col("r_1"), F.col("r_0") + F.col("r_1"))
    picks = scored.select(
        *fixtures.FIXTURE_ID_COLUMNS,
        F.when(F.col("known"), market).alias("market"),
        F.when(F.col("known"), p).alias("p"),
        "known",
    )
    return strategies.price_picks(picks, inputs.open_prices(spark, data_dir), "low_risk")


def _market_scores(fitted: dict[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Add p_home, p_draw, p_away, p_goals, p_btts and p_corners from the four forests."""
    keep = df.columns
    out = models.class_probabilities(fitted["result"], df, "res", 3)
    for market in ("goals", "btts", "corners"):
        out = models.class_probabilities(fitted[market], out, market, 2)
    return out.select(
        *keep,
        F.col("res_2").alias("p_home"),
        F.col("res_1").alias("p_draw"),
        F.col("res_0").alias("p_away"),
        F.col("goals_1").alias("p_goals"),
        F.col("btts_1").alias("p_btts"),
        F.col("corners_1").alias("p_corners"),
    )


def best_market_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest of four markets per open fixture, eighth Kelly on value."""
    history = inputs.stored_rated_matches(spark, data_dir, MARKET_FORM)
    venue_form = teams.venue_form_snapshot(features.market_feature_matrix(history))
    home_form = venue_form.where(F.col("venue") == "home").drop("venue", "as_of")
    away_form = venue_form.where(F.col("venue") == "away").drop("venue", "as_of")
    rated = _rated_open_fixtures(spark, data_dir, elo.current_ratings(history))
    stems = {"goals": "goals_avg", "corners": "corners_avg", "eff": "shot_eff", "btts": "btts_rate"}
    joined = rated.join(
        home_form.select("league", F.col("team").alias("home"), F.lit(True).alias("_hf"),
                         *[F.col(k).alias(f"home_{v}") for k, v in stems.items()]),
        ["league", "home"], "left",
    ).join(
        away_form.select("league", F.col("team").alias("away"), F.lit(True).alias("_af"),
                         *[F.col(k).alias(f"away_{v}") for k, v in stems.items()]),
        ["league", "away"], "left",
    )
    usable = F.col("known") & F.coalesce("_hf", F.lit(False)) & F.coalesce("_af", F.lit(False))
    filled = joined.select(
        *fixtures.FIXTURE_ID_COLUMNS,
        usable.alias("known"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in features.MARKET_FEATURES],
    )
    scored = _market_scores(market_models(spark, data_dir, history), filled)
    pick = strategies.pick_largest(
        [("W1", F.col("p_home")), ("W2", F.col("p_away")), ("O2.5", F.col("p_goals")), ("C9.5", F.col("p_corners"))]
    )
    picks = scored.select(*fixtures.FIXTURE_ID_COLUMNS, "known", pick.alias("pick")).select(
        *fixtures.FIXTURE_ID_COLUMNS,
        F.when(F.col("known"), F.col("pick.market")).alias("market"),
        F.when(F.col("known"), F.col("pick.p")).alias("p"),
        "known",
    )
    return strategies.price_picks(picks, inputs.open_prices(spark, data_dir), "best_market")


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every open fixture scored by the four market forests, with draw-no-bet and goal threat."""
    open_fx = inputs.open_fixtures(spark, data_dir).select(*fixtures.FIXTURE_ID_COLUMNS)
    history = inputs.stored_rated_matches(spark, data_dir, MARKET_FORM)
    form = teams.team_form_snapshot(features.market_feature_matrix(history))
    feats = fixtures.fixture_features(open_fx, elo.current_ratings(history), form)
    scored = _market_scores(market_models(spark, data_dir, history), feats)
    dnb_h, dnb_a = draw_no_bet(F.col("p_home"), F.col("p_away"))
    return scored.select(
        *fixtures.FIXTURE_ID_COLUMNS,
        "home_elo",
        "away_elo",
        F.col("home_goals_avg").alias("home_threat"),
        F.col("away_goals_avg").alias("away_threat"),
        "used_default",
        "p_home",
        "p_draw",
        "p_away",
        "p_goals",
        "p_btts",
        "p_corners",
        dnb_h.alias("dnb_home"),
        dnb_a.alias("dnb_away"),
    )


def favourite_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eighth Kelly on each open fixture's likeliest 1X2 outcome from the match report."""
    report = match_report(spark, data_dir)
    pick = strategies.pick_largest([("W1", F.col("p_home")), ("X", F.col("p_draw")), ("W2", F.col("p_away"))])
    picks = report.select(*fixtures.FIXTURE_ID_COLUMNS, pick.alias("pick")).select(
        *fixtures.FIXTURE_ID_COLUMNS,
        F.col("pick.market").alias("market"),
        F.col("pick.p").alias("p"),
        F.lit(True).alias("known"),
    )
    return strategies.price_picks(picks, inputs.open_prices(spark, data_dir), "favourite")


def walk_forward_backtest(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """Past home wins staked on forecasts of forests that had only seen earlier seasons.

    Every ``years`` years a new forest learns from all seasons before that year
    and prices the matches of the seasons until the next one. Seasons before the
    first forest go without a forecast.
    """
    ensure_checkpoint_dir(spark)
    rows = features.basic_feature_matrix(inputs.rated_matches(spark, data_dir, BASIC_FORM), carry=("season",))
    year = F.substring("season", 1, 4).cast("int")
    rows = rows.withColumn("year", year).withColumn("model_year", year - year % years).checkpoint()
    first = rows.agg(F.min("year")).first()[0]
    starts = sorted(r[0] for r in rows.select("model_year").distinct().collect() if r[0] > first)

    def forecast(start: int) -> DataFrame:
        model = _fit_result_model(rows.where(F.col("year") < start))
        return models.class_probabilities(model, rows.where(F.col("model_year") == start), "r", 3)

    if not starts:
        scored = rows.limit(0).withColumn("r_2", F.lit(0.0))
    else:
        with ThreadPoolExecutor(max_workers=4) as pool:
            parts = list(pool.map(forecast, starts))
        scored = parts[0]
        for part in parts[1:]:
            scored = scored.unionByName(part)
    return backtest.model_bets(scored.withColumn("p", F.col("r_2")))
