"""Jobs on dense labelled examples: naive Bayes classes, least squares.

Input is the ``vector_lines`` table of raw lines in two dialects
('y,x1 x2 ...' and 'y|x1,x2').  Lines are parsed once, with bad lines
quarantined, and each line id counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.hashing import split_unit
from labelflow.operators.features import dense_to_long
from labelflow.operators.linear import LinearModel, fit_linear_gd, predict_linear
from labelflow.operators.metrics import accuracy, regression_metrics, residuals as add_residuals, round_half_up
from labelflow.operators.naive_bayes import fit_naive_bayes, predict_naive_bayes
from labelflow.operators.prepare import preview
from labelflow.plans import JobOutput
from labelflow.plans.sql_text import finite as _finite, java_split as _split, no_nulls as _no_nulls, split_unit as _unit
from labelflow.sources.parsers import parse_vector_lines
from labelflow.sources.tables import once_per_key, read_table

SEED = 11
CLASS_TRAIN_SHARE = 0.6
GD_ITERATIONS = 100
PRICE_STEPS = 2
PRICE_STEP_SIZE = 0.1


def load_vector_examples_job(spark: SparkSession, folder: str, datasets: list[str] | None = None) -> JobOutput:
    """Parse dense example lines; invalid lines go to the quarantine table."""
    lines = read_table(spark, folder, "vector_lines", ["line_id", "dataset", "line"])
    if datasets:
        lines = lines.where(F.col("dataset").isin(datasets))
    valid, rejected = parse_vector_lines(once_per_key(lines))
    return JobOutput(valid, {"quarantine": rejected})


def load_vector_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``line_id, dataset, label, features`` for every valid line."""
    return load_vector_examples_job(spark, folder).result


def _examples(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    return load_vector_examples_job(spark, folder, [dataset]).result


def class_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Valid 'classes' lines with non-negative features (naive Bayes input)."""
    ex = _examples(spark, folder, "classes")
    return ex.where(F.forall("features", lambda x: x >= 0))


def _nb_fit(train: DataFrame):
    long = dense_to_long(train, "line_id", "features").join(
        train.select(F.col("line_id").alias("id"), "label"), "id"
    )
    rows = train.select(F.col("line_id").alias("id"), "label")
    return fit_naive_bayes(rows, long, num_features=3, smoothing=1.0)


def _nb_predict(rows: DataFrame, model) -> DataFrame:
    long = dense_to_long(rows, "line_id", "features")
    pred = predict_naive_bayes(long, model)
    return rows.select("line_id", "label").join(pred.withColumnRenamed("id", "line_id"), "line_id")


def fit_naive_bayes_job(spark: SparkSession, folder: str) -> JobOutput:
    ex = class_examples(spark, folder)
    model = _nb_fit(ex)
    return JobOutput(model.table(), {"theta": model.theta}, {"labels": model.labels})


def fit_naive_bayes_table(spark: SparkSession, folder: str) -> DataFrame:
    """Model table of naive Bayes fitted on every valid class example."""
    return fit_naive_bayes_job(spark, folder).result


def predict_naive_bayes_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid class example scored by the model fitted on all of them."""
    ex = class_examples(spark, folder)
    return _nb_predict(ex, _nb_fit(ex))


def classify_vectors_job(spark: SparkSession, folder: str) -> JobOutput:
    """60/40 split keyed by line id, naive Bayes on the 60%, predict the 40%."""
    loaded = load_vector_examples_job(spark, folder, ["classes"])
    ex = loaded.result.where(F.forall("features", lambda x: x >= 0))
    u = split_unit(F.col("line_id"), SEED)
    train = ex.where(u < F.lit(CLASS_TRAIN_SHARE))
    test = ex.where(u >= F.lit(CLASS_TRAIN_SHARE))
    model = _nb_fit(train)
    scored = _nb_predict(test, model)
    return JobOutput(
        scored,
        {"quarantine": loaded.tables["quarantine"], "model": model.table(), "accuracy": accuracy(scored)},
    )


def classify_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of the dense naive Bayes classifier."""
    return classify_vectors_job(spark, folder).result


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of held-out class examples predicted correctly."""
    return accuracy(classify_vectors(spark, folder))


def preview_predictions(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` held-out predictions in line order (a top-n report)."""
    return preview(classify_vectors(spark, folder), ["line_id"], n)


def _least_squares(spark: SparkSession, folder: str) -> tuple[DataFrame, LinearModel]:
    ex = _examples(spark, folder, "scaled")
    model = fit_linear_gd(ex, num_features=8, iterations=GD_ITERATIONS, step=1.0)
    return ex, model


def fit_linear_gd_table(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of least-squares descent on the eight-feature examples."""
    _, model = _least_squares(spark, folder)
    rows = [(j, float(w), model.iterations) for j, w in enumerate(model.weights)]
    return spark.createDataFrame(rows, "feature int, weight double, iterations int")


def predict_linear_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every eight-feature example scored by the descent model."""
    ex, model = _least_squares(spark, folder)
    return predict_linear(ex, model).select("line_id", "label", "prediction")


def regression_error_job(spark: SparkSession, folder: str) -> JobOutput:
    ex, model = _least_squares(spark, folder)
    scored = predict_linear(ex, model)
    metrics = regression_metrics(scored)
    weights = spark.createDataFrame(
        [(j, float(w)) for j, w in enumerate(model.weights)], "feature int, weight double"
    )
    return JobOutput(metrics.select("mse"), {"weights": weights, "metrics": metrics})


def regression_error(spark: SparkSession, folder: str) -> DataFrame:
    """Training mean squared error of least-squares descent."""
    return regression_error_job(spark, folder).result


def price_model(spark: SparkSession, folder: str) -> tuple[DataFrame, LinearModel]:
    """The price examples and the weights after two descent steps at rate 0.1."""
    ex = _examples(spark, folder, "prices")
    model = fit_linear_gd(ex, num_features=2, iterations=PRICE_STEPS, step=PRICE_STEP_SIZE, early_stop=False)
    return ex, model


def _coefficient_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    rows = [(j, float(w), model.num_features, float(model.intercept)) for j, w in enumerate(model.weights)]
    return spark.createDataFrame(rows, "feature int, weight double, num_weights int, intercept double")


def predict_prices_job(spark: SparkSession, folder: str) -> JobOutput:
    ex, model = price_model(spark, folder)
    scored = predict_linear(ex, model).select("line_id", "label", "prediction")
    return JobOutput(scored, {"coefficients": _coefficient_table(spark, model)})


def predict_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price predictions of the two-step model."""
    return predict_prices_job(spark, folder).result


def model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the two-step price model with their number."""
    _, model = price_model(spark, folder)
    return _coefficient_table(spark, model)


def residuals(spark: SparkSession, folder: str) -> DataFrame:
    """label − prediction for every price example."""
    return add_residuals(predict_prices(spark, folder))


def mean_squared_error(spark: SparkSession, folder: str) -> DataFrame:
    """MSE of the two-step price model, with the row count."""
    return regression_metrics(predict_prices(spark, folder)).select("mse", "n")


def root_mean_squared_error(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of the two-step price model."""
    return regression_metrics(predict_prices(spark, folder)).select("rmse")


def r_squared(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient of determination of the two-step price model."""
    return regression_metrics(predict_prices(spark, folder)).select("r2")


def round_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each price label beside its prediction rounded half up to one decimal."""
    return predict_prices(spark, folder).select("line_id", "label", round_half_up("prediction", 1).alias("rounded"))



# Reference SQL (DuckDB) for the dense-vector queries.
def _dense_lines_sql(dataset: str, field_regex: str, field_lit: str, feat_regex: str, feat_lit: str, width: int) -> str:
    return f"""
    SELECT line_id, label, features FROM (
        SELECT line_id, len(f) AS nf, {_finite('f[1]')} AS label,
               list_transform({_split('f[2]', feat_regex, feat_lit)}, lambda p: {_finite('p')}) AS features
        FROM (SELECT line_id, {_split('line', field_regex, field_lit)} AS f
              FROM (SELECT DISTINCT line_id, dataset, line FROM vector_lines WHERE dataset = '{dataset}')))
    WHERE nf = 2 AND label IS NOT NULL AND len(features) = {width} AND {_no_nulls('features')}"""


_CLASSES = _dense_lines_sql("classes", ",", ",", " ", " ", 3)
_SCALED = _dense_lines_sql("scaled", ",", ",", " ", " ", 8)
_PRICES = _dense_lines_sql("prices", "\\|", "|", ",", ",", 2)

VALID_VECTOR_LINES_SQL = f"""
SELECT line_id, 'classes' AS dataset, label, features FROM ({_CLASSES})
UNION ALL SELECT line_id, 'scaled', label, features FROM ({_SCALED})
UNION ALL SELECT line_id, 'prices', label, features FROM ({_PRICES})"""


def _naive_bayes_sql(train_filter: str, score_filter: str) -> str:
    return f"""
WITH ex AS (SELECT * FROM ({_CLASSES}) WHERE list_min(features) >= 0),
tr AS (SELECT * FROM ex WHERE {train_filter}),
sc AS (SELECT * FROM ex WHERE {score_filter}),
tot AS (SELECT count(*) AS n, count(DISTINCT label) AS c FROM tr),
cls AS (SELECT label, count(*) AS n_c FROM tr GROUP BY label),
cells AS (SELECT label, unnest(generate_series(0, 2)) AS feature, unnest(features) AS x FROM tr),
s AS (SELECT label, feature, sum(x) AS s FROM cells GROUP BY label, feature),
st AS (SELECT label, sum(s) AS s_c FROM s GROUP BY label),
model AS (
    SELECT s.label, s.feature, ln((cls.n_c + 1.0) / (tot.n + tot.c)) AS log_prior,
           ln((s.s + 1.0) / (st.s_c + 3.0)) AS log_theta
    FROM s JOIN st USING (label) JOIN cls USING (label) CROSS JOIN tot),
xs AS (SELECT line_id, label AS y, unnest(generate_series(0, 2)) AS feature, unnest(features) AS x FROM sc),
scores AS (
    SELECT xs.line_id, xs.y, m.label, any_value(m.log_prior) + sum(xs.x * m.log_theta) AS score
    FROM xs JOIN model m USING (feature) GROUP BY xs.line_id, xs.y, m.label),
ranked AS (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY score DESC, label ASC) AS rk FROM scores)
SELECT line_id, y AS label, label AS prediction FROM ranked WHERE rk = 1"""


NAIVE_BAYES_MODEL_SQL = f"""
WITH ex AS (SELECT * FROM ({_CLASSES}) WHERE list_min(features) >= 0),
tot AS (SELECT count(*) AS n, count(DISTINCT label) AS c FROM ex),
cls AS (SELECT label, count(*) AS n_c FROM ex GROUP BY label),
cells AS (SELECT label, unnest(generate_series(0, 2)) AS feature, unnest(features) AS x FROM ex),
s AS (SELECT label, feature, sum(x) AS s FROM cells GROUP BY label, feature),
st AS (SELECT label, sum(s) AS s_c FROM s GROUP BY label)
SELECT s.label, CAST(s.feature AS INTEGER) AS feature, ln((cls.n_c + 1.0) / (tot.n + tot.c)) AS log_prior,
       ln((s.s + 1.0) / (st.s_c + 3.0)) AS log_theta
FROM s JOIN st USING (label) JOIN cls USING (label) CROSS JOIN tot"""
NAIVE_BAYES_ALL_SQL = _naive_bayes_sql("true", "true")
NAIVE_BAYES_HELD_OUT_SQL = _naive_bayes_sql(f"{_unit('line_id')} < 0.6", f"{_unit('line_id')} >= 0.6")
HELD_OUT_ACCURACY_SQL = f"""
SELECT count(*) AS test_rows, coalesce(sum(CASE WHEN label = prediction THEN 1 ELSE 0 END), 0) AS correct,
       CASE WHEN count(*) > 0 THEN sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) / count(*) END AS accuracy
FROM ({NAIVE_BAYES_HELD_OUT_SQL})"""
FIRST_HELD_OUT_SQL = f"SELECT * FROM ({NAIVE_BAYES_HELD_OUT_SQL}) ORDER BY line_id LIMIT 20"

# Two descent steps of least squares from w = 0 at rate 0.1/√t, unrolled.
PRICE_PREDICTIONS_SQL = f"""
WITH ex AS (SELECT line_id, label AS y, features[1] AS x1, features[2] AS x2 FROM ({_PRICES})),
s1 AS (SELECT 0.1 * avg(y * x1) AS a, 0.1 * avg(y * x2) AS b FROM ex),
s2 AS (SELECT any_value(a) - 0.1 / sqrt(2) * avg((a * x1 + b * x2 - y) * x1) AS a,
              any_value(b) - 0.1 / sqrt(2) * avg((a * x1 + b * x2 - y) * x2) AS b FROM ex CROSS JOIN s1)
SELECT line_id, y AS label, a * x1 + b * x2 AS prediction FROM ex CROSS JOIN s2"""
PRICE_WEIGHTS_SQL = f"""
WITH ex AS (SELECT label AS y, features[1] AS x1, features[2] AS x2 FROM ({_PRICES})),
s1 AS (SELECT 0.1 * avg(y * x1) AS a, 0.1 * avg(y * x2) AS b FROM ex),
s2 AS (SELECT any_value(a) - 0.1 / sqrt(2) * avg((a * x1 + b * x2 - y) * x1) AS a,
              any_value(b) - 0.1 / sqrt(2) * avg((a * x1 + b * x2 - y) * x2) AS b FROM ex CROSS JOIN s1)
SELECT 0 AS feature, a AS weight, 2 AS num_weights, 0.0 AS intercept FROM s2
UNION ALL SELECT 1, b, 2, 0.0 FROM s2"""
PRICE_RESIDUALS_SQL = f"SELECT line_id, label, prediction, label - prediction AS residual FROM ({PRICE_PREDICTIONS_SQL})"
PRICE_MSE_SQL = f"SELECT avg((label - prediction) ^ 2) AS mse, count(*) AS n FROM ({PRICE_PREDICTIONS_SQL})"
PRICE_RMSE_SQL = f"SELECT sqrt(avg((label - prediction) ^ 2)) AS rmse FROM ({PRICE_PREDICTIONS_SQL})"
PRICE_R2_SQL = f"""
SELECT CASE WHEN var_pop(label) > 0 THEN 1 - avg((label - prediction) ^ 2) / var_pop(label) END AS r2
FROM ({PRICE_PREDICTIONS_SQL})"""
PRICE_ROUNDED_SQL = f"SELECT line_id, label, floor(prediction * 10 + 0.5) / 10 AS rounded FROM ({PRICE_PREDICTIONS_SQL})"

# Least squares by full-batch descent from w = 0 at step 1/√t, stopping after a
# step t > 1 with ‖Δw‖ < 0.001·max(‖w‖, 1), or after 100 steps.
_MARGIN = " + ".join(f"it.w[{j}] * ex.features[{j}]" for j in range(1, 9))
_GRADIENT_STEP = ", ".join(
    f"it.w[{j}] - 1.0 / sqrt(it.t + 1) * avg(({_MARGIN} - ex.label) * ex.features[{j}])" for j in range(1, 9)
)
_DESCENT = f"""
    WITH RECURSIVE ex AS ({_SCALED}),
    it(t, w, done) AS (
        SELECT 0, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]::DOUBLE[], false
        UNION ALL
        SELECT t, w, t > 1 AND list_distance(w, old) < 0.001 * greatest(sqrt(list_dot_product(w, w)), 1.0)
        FROM (SELECT it.t + 1 AS t, it.w AS old, list_value({_GRADIENT_STEP}) AS w
              FROM it, ex WHERE it.t < 100 AND NOT it.done GROUP BY it.t, it.w)
    )
    SELECT t AS iterations, w FROM it ORDER BY t DESC LIMIT 1"""
DESCENT_WEIGHTS_SQL = f"""
SELECT CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS feature, unnest(w) AS weight,
       CAST(iterations AS INTEGER) AS iterations
FROM ({_DESCENT})"""
DESCENT_PREDICTIONS_SQL = f"""
SELECT ex.line_id, ex.label, {" + ".join(f"m.w[{j}] * ex.features[{j}]" for j in range(1, 9))} AS prediction
FROM ({_SCALED}) ex CROSS JOIN ({_DESCENT}) m"""
DESCENT_MSE_SQL = f"SELECT avg((label - prediction) ^ 2) AS mse FROM ({DESCENT_PREDICTIONS_SQL})"
