"""District statistics: typed numeric table and an elastic-net murder-rate model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.operators.features import assemble_features as assemble
from labelflow.operators.metrics import regression_metrics, residuals, round_half_up
from labelflow.operators.ml_models import dense_vectors, fit_elastic_net
from labelflow.operators.prepare import numeric_table as typed
from labelflow.plans import JobOutput
from labelflow.sources.tables import once_per_key, read_table

NUMERIC = ["population", "income", "illiteracy", "life_exp", "murder", "hs_grad", "frost", "area"]
LABEL = "murder"
FEATURES = ["population", "income", "illiteracy", "life_exp", "hs_grad", "frost", "area"]
REG = 0.3
L1_RATIO = 0.8
MAX_ITER = 10


def districts(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "district_stats", ["district_id"] + NUMERIC)
    return once_per_key(df, "district_id")


def numeric_table(spark: SparkSession, folder: str) -> DataFrame:
    """District statistics as named double columns; nulls stay."""
    return typed(districts(spark, folder), NUMERIC, key="district_id")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The seven predictors packed in order beside the murder rate."""
    df = numeric_table(spark, folder).where(F.col(LABEL).isNotNull())
    return assemble(df, FEATURES).select("district_id", F.col(LABEL).alias("label"), "features")


def _fit(spark: SparkSession, folder: str, max_iter: int = MAX_ITER, tol: float = 1e-6):
    ex = dense_vectors(assemble_features(spark, folder), "features", "vec")
    model, report = fit_elastic_net(ex, "vec", "label", REG, L1_RATIO, max_iter, tol=tol)
    return ex, model, report


def _coefficients(spark: SparkSession, report) -> DataFrame:
    rows = [(name, float(w)) for name, w in zip(FEATURES, report.coefficients)]
    rows.append(("(intercept)", float(report.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def fit_elastic_net_table(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net coefficients (original scale) and the intercept, fitted to convergence."""
    _, _, report = _fit(spark, folder, max_iter=100, tol=1e-12)
    return _coefficients(spark, report)


def training_report(spark: SparkSession, folder: str) -> DataFrame:
    """Iterations, objective per iteration and parameters of the fit.

    One row per recorded objective value: ``iteration`` (0 is the start),
    ``objective``, ``total_iterations``, and the main parameters.
    """
    _, _, report = _fit(spark, folder)
    params = {k: str(v) for k, v in report.params.items() if k in ("regParam", "elasticNetParam", "maxIter", "tol", "fitIntercept", "standardization", "solver")}
    rows = [
        (
            i,
            float(v),
            int(report.iterations),
            float(params.get("regParam", REG)),
            float(params.get("elasticNetParam", L1_RATIO)),
            int(params.get("maxIter", MAX_ITER)),
            params.get("solver", ""),
        )
        for i, v in enumerate(report.objective_history)
    ]
    return spark.createDataFrame(
        rows,
        "iteration int, objective double, total_iterations int, reg_param double, l1_ratio double, max_iter int, solver string",
    )


def regress_table_job(spark: SparkSession, folder: str) -> JobOutput:
    ex, model, report = _fit(spark, folder)
    scored = model.transform(ex).select("district_id", "label", "prediction")
    rounded = scored.select("district_id", "label", round_half_up("prediction", 1).alias("prediction"))
    return JobOutput(
        rounded,
        {
            "coefficients": _coefficients(spark, report),
            "residuals": residuals(scored),
            "metrics": regression_metrics(scored),
        },
        {"iterations": report.iterations, "objective_history": report.objective_history},
    )


def regress_table(spark: SparkSession, folder: str) -> DataFrame:
    """Murder-rate predictions (rounded half up to one decimal) per district."""
    return regress_table_job(spark, folder).result


# Reference SQL (DuckDB) for the district tables.
DISTRICT_DOUBLES_SQL = """
SELECT DISTINCT district_id, population::DOUBLE AS population, income::DOUBLE AS income,
       illiteracy::DOUBLE AS illiteracy, life_exp::DOUBLE AS life_exp, murder::DOUBLE AS murder,
       hs_grad::DOUBLE AS hs_grad, frost::DOUBLE AS frost, area::DOUBLE AS area
FROM district_stats"""
DISTRICT_FEATURES_SQL = """
SELECT DISTINCT district_id, murder::DOUBLE AS label,
       [population, income, illiteracy, life_exp, hs_grad, frost, area]::DOUBLE[] AS features
FROM district_stats
WHERE murder IS NOT NULL AND population IS NOT NULL AND income IS NOT NULL AND illiteracy IS NOT NULL
  AND life_exp IS NOT NULL AND hs_grad IS NOT NULL AND frost IS NOT NULL AND area IS NOT NULL"""
