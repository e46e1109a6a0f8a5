"""Edge cases and properties of the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from creditlake.functions import columns
from creditlake import spec
from creditlake.functions import parse_decimal, poisson_weight
from creditlake.functions.columns import POISSON_CUTOFFS
from creditlake.operators import features, ingest, metrics, preprocess, sampling
from creditlake.sources import readers

TEXT = ", ".join(f"A{i} string" for i in range(1, 17))


def _apps(spark, rows):
    """Applications with every applicant field as text; unspecified fields are NULL."""
    full = []
    for i, r in enumerate(rows):
        fields = {f"A{j}": r.get(f"A{j}") for j in range(1, 17)}
        full.append(dict(application_id=r.get("application_id", i), loaded_at=r.get("loaded_at", dt.datetime(2025, 1, 1)),
                         **fields))
    return spark.createDataFrame(full, f"application_id bigint, loaded_at timestamp, {TEXT}")


def test_decimal_parsing_of_dirty_cells(spark):
    cells = ["?", "NaN", "", None, "00202", "abc", "12,5", "1e400", "n/a", "7", "3.25", "9" * 400, " 5"]
    df = spark.createDataFrame([(c,) for c in cells], "x string").select(parse_decimal("x").alias("v"))
    got = [r.v for r in df.collect()]
    assert got == [None, None, None, None, 202.0, None, None, None, None, 7.0, 3.25, None, None]


def test_markers_become_null_and_text_is_kept_exactly(spark):
    df = _apps(spark, [{"A1": "?", "A4": "NaN", "A5": "", "A9": "T", "A16": " +", "A14": "00202"}])
    out = ingest.normalize_missing_markers(df).first()
    assert (out.A1, out.A4, out.A5, out.A9, out.A16, out.A14) == (None, None, None, "T", " +", "00202")


def test_label_missing_count_and_flags(spark):
    rows = [{"A16": "+", "A9": "t", "A14": "200"}, {"A16": "-", "A9": "T", "A14": "199.99"},
            {"A16": " +", "A14": "NaN"}, {"A16": "approved"}, {"A16": None}, {"A16": "-1"}]
    df = ingest.add_binary_label(ingest.cast_numeric_fields(_apps(spark, rows)), bucket=None)
    df = ingest.add_invalid_flag(ingest.add_row_missing_count(df))
    df = features.add_derived_features(df)
    got = [(r.target, r.invalid_record, r.has_credit_history_flag, r.high_credit_limit_flag) for r in df.collect()]
    assert got == [(1, False, 1, 1), (0, False, 0, 0), (None, True, 0, 0), (None, True, 0, 0),
                   (None, True, 0, 0), (None, True, 0, 0)]
    assert df.first().row_missing_fields == 13


def test_ratio_and_log_never_fail(spark):
    rows = [{"A2": "-1", "A3": "5", "A15": "-1"}, {"A2": "1", "A3": "5", "A15": None}, {"A3": "5", "A15": "-3"}]
    df = features.add_derived_features(ingest.cast_numeric_fields(_apps(spark, rows)))
    got = [(r.debt_income_ratio_proxy, r.income_stability_proxy) for r in df.collect()]
    assert got == [(None, None), (2.5, 0.0), (None, None)]


def test_required_columns_error_names_every_absent_column(spark, scratch_dir):
    path = os.path.join(scratch_dir, "feed.csv")
    header = [f"A{i}" for i in range(1, 17) if i not in (3, 7)] + ["extra"]
    with open(path, "w") as f:
        f.write(",".join(header) + "\n" + ",".join(["1"] * len(header)) + "\n")
    with pytest.raises(ValueError) as err:
        readers.read_applications(spark, path, fmt="csv")
    assert "A3" in str(err.value) and "A7" in str(err.value)


def test_csv_is_read_as_text_and_extra_columns_are_kept(spark, scratch_dir):
    path = os.path.join(scratch_dir, "feed.csv")
    header = [f"A{i}" for i in range(1, 17)] + ["extra"]
    with open(path, "w") as f:
        f.write(",".join(header) + "\n" + ",".join(["00202"] * 16 + ["x"]) + "\n")
    df = readers.read_applications(spark, path, fmt="csv")
    assert df.columns == header
    assert df.first().A14 == "00202"


def test_fallback_reads_the_first_existing_source(spark, scratch_dir, small_dir):
    missing = os.path.join(scratch_dir, "absent.parquet")
    real = readers.table_path(small_dir, "credit_applications")
    df, used = readers.read_with_fallback(spark, [missing, real])
    assert used == real and df.count() > 0
    with pytest.raises(Exception):
        readers.read_with_fallback(spark, [missing, os.path.join(scratch_dir, "also-absent")])


def test_latest_version_wins_whatever_the_row_order(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 1)
    rows = [{"application_id": 1, "loaded_at": t1, "A1": "old"}, {"application_id": 1, "loaded_at": t2, "A1": "new"},
            {"application_id": 1, "loaded_at": t2, "A1": "new"}, {"application_id": 2, "loaded_at": t1, "A1": "x"}]
    for order in (rows, rows[::-1], rows[1:] + rows[:1]):
        got = {r.application_id: r.A1 for r in features.latest_versions(_apps(spark, order).repartition(3)).collect()}
        assert got == {1: "new", 2: "x"}


def test_split_and_folds_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("application_id"), (F.col("id") % 3 == 0).cast("int").alias("target"))
    split1 = {r.application_id: r.split for r in sampling.add_split(df.repartition(1)).collect()}
    split16 = {r.application_id: r.split for r in sampling.add_split(df.repartition(16)).collect()}
    assert split1 == split16
    f1 = {r.application_id: r.cv_fold for r in sampling.stratified_folds(df.repartition(1)).collect()}
    f16 = {r.application_id: r.cv_fold for r in sampling.stratified_folds(df.repartition(16)).collect()}
    assert f1 == f16
    sizes = sampling.stratified_folds(df).groupBy("target", "cv_fold").count().collect()
    for t in (0, 1):
        counts = [r["count"] for r in sizes if r.target == t]
        assert max(counts) - min(counts) <= 1


def test_folds_equal_a_plain_window_numbering(spark):
    from pyspark.sql import Window

    from creditlake.functions import key_hash

    df = spark.range(0, 3000).select(F.col("id").alias("application_id"), (F.col("id") % 2).cast("int").alias("target"))
    w = Window.partitionBy("target").orderBy(key_hash("fold", "application_id"), "application_id")
    plain = {r.application_id: r.f for r in df.select("application_id", (F.row_number().over(w) % 3).alias("f")).collect()}
    ours = {r.application_id: r.cv_fold for r in sampling.stratified_folds(df).collect()}
    assert plain == ours


def test_replicate_rows_makes_numbered_copies(spark):
    out = sampling.replicate_rows(spark.range(0, 7), 5)
    assert out.count() == 35
    assert sorted({r.k for r in out.collect()}) == [0, 1, 2, 3, 4]


def _scored(spark, rows):
    return spark.createDataFrame(rows, "g int, target int, probability double, prediction double")


def _brute_auc(rows):
    pos = [p for _, t, p, _ in rows if t == 1 and p is not None]
    neg = [p for _, t, p, _ in rows if t == 0 and p is not None]
    if not pos or not neg:
        return None
    won = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return won / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_auc_equals_brute_force_pair_count(spark, seed):
    rnd = random.Random(seed)
    rows = [(1, rnd.choice([0, 1, None]), rnd.choice([round(rnd.random(), 2), None, 0.5, 3.0, -1.0]), None)
            for _ in range(400)]
    got = metrics.exact_auc(_scored(spark, rows), by=["g"]).first()
    assert got.auc == pytest.approx(_brute_auc(rows), abs=1e-12)


def test_auc_edge_cases(spark):
    equal = [(1, i % 2, 0.3, None) for i in range(10)]
    ordered = [(1, 1, 0.9, None), (1, 1, 0.8, None), (1, 0, 0.1, None)]
    single = [(1, 1, 0.9, None), (1, 1, 0.2, None)]
    for rows, want in [(equal, 0.5), (ordered, 1.0), (single, None)]:
        assert metrics.exact_auc(_scored(spark, rows), by=["g"]).first().auc == want
        binned = metrics.binned_auc(_scored(spark, rows), by=["g"]).first().auc
        assert binned == want


def test_binned_auc_of_crowded_scores(spark):
    """Nearly all scores lie below 0.001, and positives are rare."""
    rnd = random.Random(9)
    rows = [(1, int(rnd.random() < 0.02), rnd.random() ** 4 / 1000, None) for _ in range(6000)]
    rows = [(g, t, p * (3 if t else 1), x) for g, t, p, x in rows] + [(1, 0, 0.9, None), (1, None, 0.2, None), (1, 1, None, None)]
    rows += [(None, t, p, x) for _, t, p, x in rows[:500]]
    by_group = {r.g: r.auc for r in metrics.exact_auc(_scored(spark, rows), by=["g"]).collect()}
    binned = {r.g: r.auc for r in metrics.binned_auc(_scored(spark, rows), by=["g"]).collect()}
    assert binned.keys() == by_group.keys() == {1, None}
    assert all(binned[g] == pytest.approx(by_group[g], abs=0.005) for g in binned)


def test_column_without_training_values_reads_as_zero(spark):
    train = spark.createDataFrame([(1.0, None), (None, None)], "a double, b double")
    filled = preprocess.fill_empty_columns(train, ["a", "b"]).collect()
    assert [(r.a, r.b) for r in filled] == [(1.0, 0.0), (None, 0.0)]


def test_confusion_rates_and_profit(spark):
    rows = [(1, 1, None, 1.0)] * 45 + [(1, 0, None, 1.0)] * 7 + [(1, 0, None, 0.0)] * 48 + [(1, 1, None, 0.0)] * 2
    rows += [(1, None, None, 1.0), (1, 1, None, None)]
    conf = metrics.add_expected_profit(metrics.add_precision_recall_f1(metrics.confusion_matrix(_scored(spark, rows), by=["g"])))
    r = conf.first()
    assert (r.tp, r.fp, r.tn, r.fn) == (45, 7, 48, 2)
    assert r.precision == pytest.approx(45 / 52) and r.recall == pytest.approx(45 / 47) and r.f1 == pytest.approx(10 / 11)
    assert r.expected_profit == 98000.0
    none_predicted = metrics.add_precision_recall_f1(
        metrics.confusion_matrix(_scored(spark, [(1, 1, None, 0.0), (1, 0, None, 0.0)]), by=["g"])).first()
    assert (none_predicted.precision, none_predicted.f1) == (0.0, 0.0)


def test_accuracy_counts_null_predictions_as_wrong(spark):
    rows = [(1, 1, None, 1.0), (1, 0, None, None), (1, None, None, 1.0)]
    r = metrics.accuracy(_scored(spark, rows), by=["g"]).first()
    assert (r.rows, r.accuracy) == (2, 0.5)


def test_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(0.5,), (0.4999,), (None,)], "probability double")
    assert [r.predicted_class for r in metrics.threshold_predictions(df).collect()] == [1, 0, None]


def test_poisson_weights_follow_poisson_one(spark):
    assert POISSON_CUTOFFS == sorted(POISSON_CUTOFFS) and POISSON_CUTOFFS[-1] < 2**32
    df = spark.range(0, 200000).select((F.col("id") * 21467) % (2**32)).toDF("h").select(poisson_weight("h").alias("w"))
    mean = df.agg(F.avg("w")).first()[0]
    assert mean == pytest.approx(1.0, abs=0.01)


def test_bootstrap_interval_is_ordered_and_partition_independent(spark):
    rnd = random.Random(7)
    rows = [(1, "m", i, rnd.choice([0, 1]), round(rnd.random(), 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "run_id int, model_name string, application_id bigint, target int, probability double")
    a = metrics.bootstrap_auc_interval(df.repartition(1), replicates=50).first()
    b = metrics.bootstrap_auc_interval(df.repartition(7), replicates=50).first()
    assert a == b
    assert a.low <= a.median <= a.high and a.replicates == 50
    single = df.withColumn("target", F.lit(1))
    s = metrics.bootstrap_auc_interval(single, replicates=20).first()
    assert (s.replicates, s.low, s.median, s.high) == (0, None, None, None)


def test_bootstrap_sums_rows_before_they_are_sent_and_keeps_every_tie(spark):
    rows = [("m", i, i % 3 % 2, 0.5 if i < 1500 else i % 7 / 10) for i in range(2500)]
    df = spark.createDataFrame(rows, "model_name string, application_id bigint, target int, probability double")
    found = metrics.bootstrap_auc_interval(df, by=["model_name"], replicates=3, quantiles=(0.0, 0.5, 1.0))
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()  # no copy of a row per replicate
    weighted = df.crossJoin(spark.range(3).withColumnRenamed("id", "rep")).withColumn(
        "h", columns.key_hash(F.concat(F.lit("boot:"), F.col("rep").cast("string")), "application_id")
    )
    copies = weighted.withColumn("copy", F.explode(F.array_repeat(F.lit(1), poisson_weight("h"))))
    expected = sorted(r.auc for r in metrics.exact_auc(copies, by=["rep"]).collect())
    assert list(found.first()[2:]) == pytest.approx(expected, abs=1e-12)


def test_class_counts_total_row(spark):
    df = spark.createDataFrame([(1,), (0,), (None,), (1,)], "target int")
    got = {(r.target, r.is_total): r.records for r in ingest.class_counts(df).collect()}
    assert got == {(1, False): 2, (0, False): 1, (None, False): 1, (None, True): 4}


def test_row_ids_are_unique_and_stable(spark, small_dir):
    raw = readers.read_applications(spark, readers.table_path(small_dir, "credit_applications"))
    ids = ingest.add_row_ids(raw).select("row_id")
    first = sorted(r.row_id for r in ids.collect())
    assert len(first) == len(set(first)) == raw.count()
    assert sorted(r.row_id for r in ids.collect()) == first


def test_spec_roles_cover_fifteen_fields():
    assert sorted(spec.DEFAULT_SPEC.features, key=lambda c: int(c[1:])) == spec.FEATURE_FIELDS


def test_numbers_with_a_line_break_are_malformed(spark):
    df = spark.createDataFrame([("202",), ("202\n",), ("202\r",), ("\n202",)], "A2 string")
    assert [r[0] for r in df.select(columns.parse_decimal("A2")).collect()] == [202.0, None, None, None]


def test_months_are_utc_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql("select timestamp'2025-02-01 03:00:00Z' as t").select(columns.utc_month("t").alias("m"))
        assert df.select(F.unix_timestamp("m")).first()[0] == 1738368000  # 2025-02-01 00:00 UTC
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
