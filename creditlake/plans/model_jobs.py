"""Jobs that prepare features, train, tune and score classifiers.

Model rows are the current version of each application, parsed, labelled,
split and featurised (:func:`creditlake.plans.feed_jobs.model_rows`).
Training rows are model rows of split ``train`` with a known target.  Every
statistic and model is fitted on training rows only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake import spec
from creditlake.functions.columns import utc_date
from creditlake.operators import (
    features,
    importance,
    ingest,
    metrics,
    modeling,
    preprocess,
    reasons,
    sampling,
    selection,
)
from creditlake.plans import feed_jobs
from creditlake.sources import sinks

KEY = spec.KEY_COL


@contextmanager
def persisted(df: DataFrame):
    """Keep a frame cached (memory, spilling to disk) for a multi-pass step.

    Lost blocks are recomputed from lineage, which is deterministic here:
    splits and folds are key hashes and de-duplication keeps the latest
    version whatever the task order.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


TRAINING_PARTITIONS_CONF = "spark.creditlake.training.partitions"


def training_partitions(n_rows: int, at_once: int = 1) -> int:
    """A partition for every 50,000 rows, and up to four for fewer if few models are fitted at once.

    Beyond 16 partitions each takes up to 250,000 rows: learners run many short jobs, in which
    starting a task costs more than reading 50,000 rows.
    """
    by_size = max(min(16, -(-n_rows // 50_000)), -(-n_rows // 250_000))
    return max(1, by_size, min(4 // at_once, n_rows // 4_000))


@contextmanager
def fit_frame(df: DataFrame, at_once: int = 1, n_rows: int | None = None):
    """A cached copy of training rows that every learner sees in the same order.

    Tree learners draw their samples per partition, so rows are dealt by a hash of the
    application and sorted: the same rows give the same model on any cluster.  Their number
    follows from the number of rows, unless ``spark.creditlake.training.partitions`` names it.
    Callers that know ``n_rows`` save the pass that counts them.
    """
    partitions = int(df.sparkSession.conf.get(TRAINING_PARTITIONS_CONF, "0"))
    partitions = partitions or training_partitions(df.count() if n_rows is None else n_rows, at_once)
    frame = df.repartition(partitions, KEY).sortWithinPartitions(KEY).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frame
    finally:
        frame.unpersist()


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with numeric inputs as double, de-duplicated once and stored."""
    with sinks.compiled(spark):
        return sinks.stored(preprocess.model_input(feed_jobs.model_rows(spark, data_dir)), "model_rows")


def _train(rows: DataFrame) -> DataFrame:
    return preprocess.training_only(rows)


# ------------------------------------------------------------- preprocessing

def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features filled with their training mean, for every model row."""
    rows = model_rows(spark, data_dir)
    means = preprocess.fit_means(_train(rows))
    out = preprocess.fill_values(rows, means, suffix="_imp")
    return out.select(KEY, "split", *[f"{c}_imp" for c in spec.MODEL_NUMERIC_COLS])


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw numerics filled with the exact training median, for every model row."""
    rows = model_rows(spark, data_dir)
    with persisted(_train(rows)) as train:
        medians = preprocess.fit_exact_medians(train)
    return preprocess.fill_values(rows, medians).select(KEY, "split", *spec.NUMERIC_COLS)


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw numerics filled with an approximate training median (one sketch pass)."""
    rows = model_rows(spark, data_dir)
    medians = preprocess.fit_approx_medians(_train(rows))
    return preprocess.fill_values(rows, medians).select(KEY, "split", *spec.NUMERIC_COLS)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categoricals filled with the training mode (``missing`` if none), for every model row."""
    rows = model_rows(spark, data_dir)
    modes = preprocess.fit_modes(_train(rows))
    return preprocess.fill_values(rows, modes).select(KEY, "split", *spec.CATEGORICAL_COLS)


def _filled_for_baselines(rows: DataFrame) -> DataFrame:
    with persisted(_train(rows)) as train:
        medians = preprocess.fit_exact_medians(train)
        modes = preprocess.fit_modes(train)
    return preprocess.fill_values(preprocess.fill_values(rows, medians), modes)


def aligned_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model row and categorical column, the hot training level (NULL if unseen)."""
    rows = model_rows(spark, data_dir)
    filled = preprocess.fill_values(rows, preprocess.fit_modes(_train(rows)))
    path = sinks.output_dir(spark, "training_levels")
    preprocess.training_levels(_train(filled)).write.parquet(path)
    levels = spark.read.parquet(path)
    return preprocess.aligned_dummies(filled, levels)


def _fitted_indexer(rows: DataFrame):
    return preprocess.index_stage().fit(_train(rows))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model row, each categorical's training-frequency index (n for NULL or unseen)."""
    rows = model_rows(spark, data_dir)
    out = _fitted_indexer(rows).transform(rows)
    return out.select(KEY, "split", *[f"{c}_idx" for c in spec.CATEGORICAL_COLS])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model row and categorical column: block width (n + 1) and the hot slot."""
    rows = model_rows(spark, data_dir)
    indexer = _fitted_indexer(rows)
    widths = {c: len(levels) + 1 for c, levels in zip(spec.CATEGORICAL_COLS, indexer.labelsArray)}
    idx = indexer.transform(rows)
    long = idx.select(
        KEY,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(widths[c]).alias("width"),
                        F.col(f"{c}_idx").cast("int").alias("hot_position"),
                    )
                    for c in spec.CATEGORICAL_COLS
                ]
            )
        ).alias("cell"),
    )
    return long.select(KEY, "cell.column_name", "cell.width", "cell.hot_position")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense model input per model row: ten imputed numerics, then one-hot blocks."""
    from pyspark.ml.functions import vector_to_array

    rows = model_rows(spark, data_dir)
    with persisted(_train(rows)) as train:
        prep = preprocess.preprocess_pipeline().fit(preprocess.fill_empty_columns(train))
    return prep.transform(rows).select(KEY, "split", vector_to_array(F.col("features")).alias("features"))


def preprocess_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessing statistics of every cross-validation fold and of all training rows."""
    train = sampling.stratified_folds(_train(model_rows(spark, data_dir)))
    return preprocess.fold_statistics(train)


# ------------------------------------------------------------- single fits

def fit_and_save(spark: SparkSession, rows: DataFrame, names=tuple(modeling.FIXED_MODELS)) -> dict[str, str]:
    """Fit preset models on the training rows and save each; maps a name to its path.

    A learner reads its rows several times, so their feature vectors are made once, for all models.
    """
    paths = {}
    with fit_frame(_train(rows)) as train:
        train = preprocess.fill_empty_columns(train)
        prep = preprocess.preprocess_pipeline().fit(train)
        with persisted(prep.transform(train).select("target", "features")) as prepared:
            for name in names:
                model = PipelineModel(stages=[*prep.stages, modeling.FIXED_MODELS[name]().fit(prepared)])
                paths[name] = sinks.save_model(model, sinks.output_dir(spark, f"models/{name}"))
    return paths


def _fit_and_score(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rows = model_rows(spark, data_dir)
    reloaded = modeling.load_pipeline(fit_and_save(spark, rows, [name])[name])
    held_out = rows.where(F.col("split").isin("validation", "test") & F.col("target").isNotNull())
    return modeling.score(reloaded, held_out)


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression (regParam 0.1, elastic net 0.5, standardised) on training rows."""
    return _fit_and_score(spark, data_dir, "logistic_regression")


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (80 trees, depth 4) on training rows."""
    return _fit_and_score(spark, data_dir, "random_forest")


def gradient_boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (40 rounds, depth 2, step 0.1) on training rows."""
    return _fit_and_score(spark, data_dir, "gbt_classifier")


# ------------------------------------------------------------------ tuning

def _folded_training(rows: DataFrame) -> DataFrame:
    return sampling.stratified_folds(_train(rows))


def tune(spark: SparkSession, rows: DataFrame, names=tuple(modeling.TUNINGS), parallelism: int = 8):
    """Cross-validate algorithms on the folded training rows and save each refit winner.

    Returns ``(results, tuned)``: results maps an algorithm name to ``(best_model, seconds,
    path)`` and tuned to its :class:`~creditlake.operators.modeling.Tuned`.
    """
    with fit_frame(_folded_training(rows), at_once=parallelism, n_rows=_train(rows).count()) as train:
        tuned = modeling.cross_validate([modeling.TUNINGS[name] for name in names], train, parallelism=parallelism)
    results = {}
    for name, found in tuned.items():
        path = sinks.save_model(found.model, sinks.output_dir(spark, f"models/spark_{name}"))
        results[name] = (found.model, found.seconds, path)
    return results, tuned


def cross_validated_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold AUC of every grid point of the three algorithms; winners refit and saved."""
    _, tuned = tune(spark, model_rows(spark, data_dir))
    rows = [row for name, found in tuned.items() for row in modeling.tuning_rows(name, found)]
    return spark.createDataFrame(rows, modeling.TUNING_SCHEMA)


def fold_auc_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of every algorithm, grid point and fold, with the fold's class counts.

    Shows how stable a tuning winner is: its mean hides a fold on which it does badly.
    """
    rows = model_rows(spark, data_dir)
    _, tuned = tune(spark, rows)
    aucs = [
        (name, point, fold, auc, i == found.best)
        for name, found in tuned.items()
        for i, (point, by_fold) in enumerate(zip(found.points, found.fold_aucs))
        for fold, auc in by_fold.items()
    ]
    schema = modeling.TUNING_SCHEMA
    detail = spark.createDataFrame(
        aucs,
        T.StructType(
            [schema["model_name"], schema["params"], T.StructField("cv_fold", T.IntegerType()),
             T.StructField("auc", T.DoubleType()), schema["is_best"]]
        ),
    )
    counts = _folded_training(rows).groupBy("cv_fold").agg(
        F.count_if(F.col("target") == 1).alias("positives"), F.count_if(F.col("target") == 0).alias("negatives")
    )
    return detail.join(counts, "cv_fold").select(
        "model_name", "params", "cv_fold", "positives", "negatives", "auc", "is_best"
    )


CONTEXT = ("A15", "A3", "A13")


def score_applications(spark: SparkSession, data_dir: str, split: str = "test", model_path: str | None = None) -> DataFrame:
    """Score one split's applications with a tuned model.

    With no saved model given, the logistic regression grid is tuned first
    and its refit winner is used.
    """
    rows = model_rows(spark, data_dir)
    if model_path is None:
        results, _ = tune(spark, rows, names=("logistic_regression",))
        model = results["logistic_regression"][0]
    else:
        model = modeling.load_pipeline(model_path)
    part = rows.where((F.col("split") == split) & F.col("target").isNotNull())
    out = modeling.score(model, part, keep=(KEY, "target", *CONTEXT))
    return out.select(KEY, "target", "prediction", "probability", *CONTEXT)


FITS_SCHEMA = "run_id bigint, model_name string, preset string, training_seconds double, model_path string"


def tuned_fits(spark: SparkSession, rows: DataFrame, run_id: int = 0) -> DataFrame:
    """Tune and save the three classifiers; one row per winner with its fit seconds and path."""
    results, _ = tune(spark, rows)
    fits = [(run_id, name, "tuned", float(seconds), path) for name, (_, seconds, path) in results.items()]
    return spark.createDataFrame(fits, FITS_SCHEMA)


def score_fits(fits: DataFrame, rows: DataFrame) -> DataFrame:
    """Validation and test applications with a known target, scored by every saved model of a run."""
    labelled = rows.where(F.col("target").isNotNull() & F.col("split").isin("validation", "test"))
    parts = [
        modeling.score(modeling.load_pipeline(fit.model_path), labelled, keep=(KEY, "split", "target", *CONTEXT)).select(
            F.lit(fit.run_id).alias("run_id"), F.lit(fit.model_name).alias("model_name"), F.col("split").alias("eval_set"),
            KEY, "target", "prediction", "probability", *CONTEXT,
        )
        for fit in fits.collect()
    ]
    return sampling.union_strata(parts)


def selected_test_rows(scored: DataFrame) -> DataFrame:
    """Test predictions of the model with the best validation AUC."""
    best = selection.selected_rows(scored, selection.select_best_model(scored), "test")
    return best.select(KEY, "model_name", "target", "prediction", "probability", *CONTEXT)


def tune_select_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune three classifiers, pick the best by exact validation AUC, score the test rows.

    Writes the leaderboard (validation and test AUC and accuracy, fit
    seconds, model path) and the selected model's test predictions as CSV.
    """
    rows = model_rows(spark, data_dir)
    fits = tuned_fits(spark, rows)
    scored = sinks.stored(score_fits(fits, rows), "tuned_scores")
    board = selection.model_leaderboard(scored, fits)
    sinks.write_csv_report(board, sinks.output_dir(spark, "model_leaderboard"), single_file=True)
    return sinks.publish_report(selected_test_rows(scored), "test_predictions")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each preset model's test AUC drops when one applicant field is shuffled; written as CSV."""
    rows = model_rows(spark, data_dir)
    models = {name: modeling.load_pipeline(path) for name, path in fit_and_save(spark, rows).items()}
    test = rows.where((F.col("split") == "test") & F.col("target").isNotNull())
    ranked = importance.permutation_importance(models, test)
    return sinks.publish_report(ranked, "permutation_importance", single_file=True)


def refusal_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each applicant field lowered or raised the score of every refused application."""
    rows = model_rows(spark, data_dir)
    model = modeling.load_pipeline(fit_and_save(spark, rows, ["logistic_regression"])["logistic_regression"])
    return reasons.refusal_reasons(model, _train(rows), rows.where(F.col("split").isin("validation", "test")))


# ---------------------------------------------------------------- backtest

def retraining_backtest(spark: SparkSession, data_dir: str, at_once: int = 4) -> DataFrame:
    """A random forest retrained each quarter (UTC), tried on the applications new in that quarter.

    It learns from each application's latest version that landed before the quarter.  The
    earliest quarter's model is tried on every quarter too (``frozen_auc``), which shows what
    retraining gains.  Quarters without labelled new applications, or before both classes have
    landed, give no row.  Up to ``at_once`` quarters are trained at a time.
    """
    parsed = ingest.add_binary_label(
        ingest.cast_numeric_fields(features.version_spans(feed_jobs.read_feed(spark, data_dir))), bucket=None
    )
    featured = preprocess.model_input(features.add_derived_features(parsed, lineage_step=None))
    quarter = {c: F.trunc(utc_date(of), "quarter") for c, of in (("quarter_start", spec.VERSION_COL), ("replaced", "next_version"))}
    versions = sinks.stored(featured.withColumns(quarter).drop("next_version").where("target is not null"), "versions")
    new = versions.where("is_first")

    def fit(start):
        known = versions.where((F.col("quarter_start") < F.lit(start)) & (F.coalesce("replaced", F.lit(start)) >= F.lit(start)))
        classes = {r["target"]: r["count"] for r in known.groupBy("target").count().collect()}
        if len(classes) < 2:
            return None
        n = sum(classes.values())
        with fit_frame(known.select(KEY, "target", *spec.MODEL_NUMERIC_COLS, *spec.CATEGORICAL_COLS), at_once, n) as train:
            forest = modeling.model_pipeline(modeling.FIXED_MODELS["random_forest"]())
            return start, n, forest.fit(preprocess.fill_empty_columns(train))

    quarters = sorted(r.quarter_start for r in new.select("quarter_start").distinct().collect())
    with ThreadPoolExecutor(modeling.fits_at_once(versions.count(), at_once)) as pool:
        fits = [found for found in pool.map(fit, quarters) if found]
    sizes = spark.createDataFrame([(start, n) for start, n, _ in fits], "quarter_start date, training_rows bigint")
    keep = ("quarter_start", "target")
    scored = [modeling.score(model, new.where(F.col("quarter_start") == F.lit(start)), keep) for start, _, model in fits]
    by = ["quarter_start"]
    unscored = new.select(*keep, *(F.lit(None).cast("double").alias(c) for c in ("prediction", "probability"))).where("false")
    own = sinks.stored(sampling.union_strata([unscored, *scored]), "backtest_scores")
    quality = metrics.exact_auc(own, by).select(*by, "auc").join(metrics.accuracy(own, by), by)
    profit = metrics.add_expected_profit(metrics.confusion_matrix(own, by)).select(*by, "expected_profit")
    frozen = metrics.exact_auc(modeling.score(fits[0][2], new, keep) if fits else own, by).select(*by, F.col("auc").alias("frozen_auc"))
    return sizes.join(quality, by).join(profit, by).join(frozen, by).select(
        *by, "training_rows", F.col("rows").alias("test_rows"), "auc", "frozen_auc", "accuracy", "expected_profit"
    )


# --------------------------------------------------------------- baselines

def fit_baselines(spark: SparkSession, rows: DataFrame, forest_depth: int = 12):
    """Fit the three untuned baselines on filled training rows and save each.

    Returns ``(results, filled)``: results maps a baseline name to
    ``(pipeline_model, fit_seconds, path)``, and ``filled`` is the model rows
    with numerics median-filled and categoricals mode-filled, ready to score.
    The three fits run concurrently.
    """
    filled = _filled_for_baselines(rows)
    results = {}
    with persisted(filled):
        train = _train(filled)
        n_train = train.count()
        prep = Pipeline(stages=modeling.baseline_stages()).fit(train)
        with fit_frame(train, n_rows=n_train) as frame, persisted(prep.transform(frame).select("target", "features")) as vectors:
            classifiers = modeling.baseline_classifiers(n_train, forest_depth)
            with ThreadPoolExecutor(max_workers=len(classifiers)) as pool:
                fitted = {
                    name: pool.submit(modeling.fit_group, [clf], prep, frame, vectors) for name, clf in classifiers.items()
                }
                for name, future in fitted.items():
                    (model,), seconds = future.result()
                    full = PipelineModel(stages=prep.stages + [model])
                    path = sinks.save_model(full, sinks.output_dir(spark, f"models/{name}"))
                    results[name] = (full, seconds, path)
    return results, filled


def score_baseline(model, rows: DataFrame, keep=(KEY, "target")) -> DataFrame:
    """Baseline scores: class 1 at probability 0.5 or above (inclusive)."""
    return modeling.score(model, rows, keep=keep).withColumn(
        "prediction", (F.col("probability") >= 0.5).cast("double")
    )


def baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three untuned classifiers on the raw fields, with test AUC, accuracy and fit seconds.

    Numerics are filled with the exact training median and categoricals with
    the training mode, then dummy-encoded against training levels; the
    derived features are not used.  Each fitted baseline is saved.
    """
    results, filled = fit_baselines(spark, model_rows(spark, data_dir))
    test = filled.where((F.col("split") == "test") & F.col("target").isNotNull())
    scored = sampling.union_strata(
        [score_baseline(model, test).withColumn("model_name", F.lit(name)) for name, (model, _s, _p) in results.items()]
    )
    by = ["model_name"]
    quality = metrics.exact_auc(scored, by=by).join(metrics.accuracy(scored, by=by), on=by)
    seconds = spark.createDataFrame(
        [(n, float(sec)) for n, (_m, sec, _p) in results.items()], "model_name string, training_seconds double"
    )
    return quality.join(seconds, on=by).select(
        F.col("model_name").alias("model"),
        F.col("auc").alias("test_auc"),
        F.col("accuracy").alias("test_accuracy"),
        "training_seconds",
    )
