"""Jobs over the weather grid and the per-post observations."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.functions.geo import Box
from skymood.functions.numbers import parse_decimal
from skymood.models.network import WeatherNetwork, WeatherNetworkModel, predict
from skymood.operators.metrics import pearson, rmse
from skymood.operators.corpus import assign_split
from skymood.plans.store import load_or_train, save_trained
from skymood.sources.lines import parse_observations as _parse_observations
from skymood.sources.tables import read_table
from skymood.sources.weather import DEFAULT_METRICS
from skymood.sources.weather import pivot_weather_grid as _pivot

FEATURES = ["temperature", "pressure", "humidity"]
LAYERS = [3, 10, 10, 10, 1]
WEATHER_MODEL = "weather-network"
SPLIT_SEED = 42


def pivot_weather_grid(spark: SparkSession, folder: str, box: Box | None = None) -> DataFrame:
    """The long-format grid as one row per cycle and point with pressure, temperature and humidity
    columns."""
    wide = _pivot(read_table(spark, folder, "weather_grid"), DEFAULT_METRICS, box)
    return wide.select("cycle", "lat", "lon", "pressure", "temperature", "humidity")


def grid_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per 6-hourly cycle (present or not) and selected variable: rows, points,
    nulls, repeated rows and points with conflicting values."""
    grid = read_table(spark, folder, "weather_grid")
    names = [v for v, _ in DEFAULT_METRICS]
    selected = grid.where(F.col("variable").isin(names))
    per_point = (selected.groupBy("cycle", "variable", "lat", "lon")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
                      F.count_distinct("value").alias("n_values"),
                      F.max(F.col("value").isNull().cast("int")).alias("has_null")))
    stats = per_point.groupBy("cycle", "variable").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_points"),
        F.sum("n_null").alias("n_null"),
        (F.sum("n") - F.sum(F.col("n_values") + F.col("has_null"))).alias("n_repeated"),
        F.count(F.when(F.col("n_values") >= 2, 1)).alias("n_conflicts"))
    span = grid.agg(F.min("cycle").alias("lo"), F.max("cycle").alias("hi"))
    cycles = (span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 6 HOURS"))).alias("cycle"))
              .select("cycle", F.explode(F.array(*[F.lit(v) for v in names])).alias("variable")))
    return (cycles.join(stats, ["cycle", "variable"], "left")
            .select("cycle", "variable",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_rows", "n_points", "n_null", "n_repeated", "n_conflicts")]))


def observations(spark: SparkSession, folder: str) -> DataFrame:
    """Valid observation rows as four doubles."""
    return _parse_observations(read_table(spark, folder, "observations"))


def parse_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The observation strings parsed into polarity, temperature, pressure and humidity."""
    return observations(spark, folder)


def scale_weather_features(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scaling of the three features over all valid rows (0.5 when constant)."""
    obs = observations(spark, folder)
    bounds = obs.agg(*[F.min(c).alias(f"{c}_lo") for c in FEATURES],
                     *[F.max(c).alias(f"{c}_hi") for c in FEATURES]).first()
    scaled = []
    for c in FEATURES:
        lo, hi = bounds[f"{c}_lo"], bounds[f"{c}_hi"]
        if lo is None or hi == lo:
            expr = F.lit(0.5)
        else:
            expr = (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
        scaled.append(expr.alias(f"scaled_{c}"))
    return obs.select(*FEATURES, *scaled)


def sentiment_by_temperature_band(spark: SparkSession, folder: str, width: float = 5.0) -> DataFrame:
    """Mean polarity, humidity and pressure per 5 K temperature band of the observations."""
    obs = observations(spark, folder)
    band = (F.floor(F.col("temperature") / F.lit(width)) * F.lit(width)).cast("double")
    return obs.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("polarity").alias("mean_polarity"),
        F.avg("humidity").alias("mean_humidity"), F.avg("pressure").alias("mean_pressure"))


def weather_sentiment_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of polarity with temperature, pressure and humidity over all
    observations."""
    obs = observations(spark, folder)
    return obs.agg(F.count(F.lit(1)).alias("n"), F.avg("polarity").alias("mean_polarity"),
                   *[pearson("polarity", c).alias(f"r_{c}") for c in FEATURES])


# --- the fixed network -------------------------------------------------------

def fixed_network_weights(layers=LAYERS) -> list[float]:
    """Deterministic weights: w = ((i + 2j + 3l) mod 7 - 3) / 10 and
    b = ((j + l) mod 5 - 2) / 10, for input i, unit j and layer l from 1."""
    flat = []
    for l in range(1, len(layers)):
        n_in, n_out = layers[l - 1], layers[l]
        for j in range(n_out):
            flat.extend(((i + 2 * j + 3 * l) % 7 - 3) / 10 for i in range(n_in))
        flat.extend(((j + l) % 5 - 2) / 10 for j in range(n_out))
    return flat


def predict_weather_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed network applied to fixed-offset inputs of every valid row."""
    obs = observations(spark, folder).select(*FEATURES)
    inputs = [(F.col("temperature") - 250) / 60, (F.col("pressure") - 95000) / 10000,
              F.col("humidity") / 100]
    return predict(obs, inputs, fixed_network_weights(), LAYERS)


# --- the trained network -----------------------------------------------------

def weather_from_text(text: str = "value") -> F.Column:
    """``temperature,pressure,humidity`` text as the network's raw input vector
    (null unless all three are finite decimal numbers)."""
    pieces = F.split(F.col(text), ",", -1)
    values = [parse_decimal(F.get(pieces, i)) for i in range(3)]
    ok = (F.size(pieces) == 3) & values[0].isNotNull() & values[1].isNotNull() & values[2].isNotNull()
    return F.when(ok, array_to_vector(F.array(*values)))


def weather_pipeline(max_iter: int = 1000, tol: float = 0.01, seed: int = 42) -> Pipeline:
    """Assembler, min-max scaler and the sigmoid network, as one saveable pipeline."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_input"),
        MinMaxScaler(inputCol="raw_input", outputCol="input"),
        WeatherNetwork(inputCol="input", labelCol="polarity", outputCol="prediction",
                       layers=LAYERS, maxIter=max_iter, tol=tol, seed=seed),
    ])


_FIELDS = ["polarity", *FEATURES]


def split_observations(spark: SparkSession, folder: str, seed: int = SPLIT_SEED):
    """Seeded 90/10 split of the valid rows.

    Observations have no key, so a seeded hash of all values decides: equal
    rows fall on one side, however the table is partitioned.
    """
    parts = assign_split(observations(spark, folder), _FIELDS, (0.9, 0.1), seed)
    return tuple(parts.where(F.col("part") == part).drop("part") for part in ("train", "test"))


def train_weather_model(spark: SparkSession, folder: str, max_iter: int = 1000,
                        tol: float = 0.01, seed: int = SPLIT_SEED) -> DataFrame:
    """Fit scaler and network on 90% of the valid rows, report the holdout
    RMSE next to that of predicting the training mean, and save the model."""
    model, train, test = _fit_weather(spark, folder, max_iter, tol, seed)
    save_trained(spark, WEATHER_MODEL, folder, model)
    return _weather_metrics(model, train, test)


def _fit_weather(spark, folder, max_iter, tol, seed):
    train, test = split_observations(spark, folder, seed)
    model = weather_pipeline(max_iter, tol, seed).fit(train)
    return model, train, test


def _weather_metrics(model: PipelineModel, train: DataFrame, test: DataFrame) -> DataFrame:
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("polarity").alias("mean")).first()
    scored = model.transform(test)
    return scored.agg(
        F.lit(stats["n"]).cast("bigint").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        rmse(scored, "polarity", "prediction").alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("polarity") - F.lit(stats["mean"]), 2))).alias("baseline_rmse"))


def _fit_weather_model(spark: SparkSession, folder: str) -> PipelineModel:
    return _fit_weather(spark, folder, 1000, 0.01, SPLIT_SEED)[0]


def weather_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved weather regressor for this input folder (the model
    train_weather_model fits: same split, seed and settings)."""
    return load_or_train(spark, WEATHER_MODEL, folder, _fit_weather_model)


def score_weather_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid observation with the saved weather regressor's predicted polarity."""
    scored = weather_model(spark, folder).transform(observations(spark, folder))
    return scored.select(*_FIELDS, "prediction")


def score_weather(weather: DataFrame, model: PipelineModel, into: str = "predicted_polarity") -> DataFrame:
    """Add the regressor's prediction for temperature, pressure and humidity; null where one of them is null."""
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    # The model takes no nulls: zeros stand in, and their predictions are dropped.
    filled = weather.withColumn("_weather", F.struct(*FEATURES)).withColumn("_complete", complete).fillna(0.0, FEATURES)
    kept = [F.col(f"_weather.{c}").alias(c) if c in FEATURES else F.col(c) for c in weather.columns]
    return model.transform(filled).select(*kept, F.when(F.col("_complete"), F.col("prediction")).alias(into))


def predict_mood_from_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The saved weather regressor's polarity for every forecast cycle and grid point: the mood to
    expect there. Points with incomplete weather stay, without a prediction."""
    predicted = score_weather(pivot_weather_grid(spark, folder), weather_model(spark, folder))
    return predicted.select("cycle", "lat", "lon", *FEATURES, "predicted_polarity")


def fit_weather_network(spark: SparkSession, folder: str, max_iter: int = 1000,
                        tol: float = 0.01) -> DataFrame:
    """Fitted weights of the network on all valid rows, scaled to [0, 1]:
    one row per weight (``input`` -1 is the unit's bias)."""
    obs = observations(spark, folder)
    model = weather_pipeline(max_iter, tol).fit(obs)
    network = model.stages[-1]
    assert isinstance(network, WeatherNetworkModel)
    return spark.createDataFrame(network.weight_rows(), "layer int, unit int, input int, weight double")
