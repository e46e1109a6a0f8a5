"""Stored model decisions against what was known when they were made, and what is known now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake import spec
from creditlake.functions import null_markers, score_bucket
from creditlake.functions.columns import utc_month
from creditlake.operators import metrics, selection
from creditlake.operators.features import latest_versions
from creditlake.operators.ordering import running_total
from creditlake.spec import Payoffs

DECISION = ["run_id", "model_name", spec.KEY_COL]
INPUTS = ["A15", "A3", "A13"]
SETS = metrics.GROUP


def trace_decisions(scored: DataFrame, parsed_feed: DataFrame) -> DataFrame:
    """The application version that each decision was based on, with its landing file.

    That is the last version loaded at or before ``scored_at``.  Versions and decisions are
    put in one order of time.  Running values are taken within an application's month and
    carried over from a small table of earlier months, so an application with very many
    versions is worked on by as many tasks as it has months.
    """
    copies = scored.groupBy(*DECISION).agg(F.any_value(F.struct("scored_at", *INPUTS)).alias("decision"))
    decisions = copies.select(spec.KEY_COL, F.col("decision.scored_at").alias("at"), F.struct("run_id", "model_name", "decision").alias("made"))
    content = F.struct(spec.VERSION_COL, "landing_file", *INPUTS)
    versions = parsed_feed.groupBy(spec.KEY_COL, F.col(spec.VERSION_COL).alias("at")).agg(F.any_value(content).alias("version"))
    events = versions.unionByName(decisions, allowMissingColumns=True).withColumn("month", utc_month("at"))

    earlier = Window.partitionBy(spec.KEY_COL).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    by_month = events.groupBy(spec.KEY_COL, "month").agg(F.count("version").alias("n"), F.max("version").alias("last"))
    carried = by_month.select(
        spec.KEY_COL,
        "month",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.last("last", ignorenulls=True).over(earlier).alias("last_before"),
        F.sum("n").over(Window.partitionBy(spec.KEY_COL)).alias("n_all"),
    )
    # At the same instant the version comes first: it was known to the decision.
    in_order = Window.partitionBy(spec.KEY_COL, "month").orderBy("at", F.col("made").isNotNull())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.join(carried, [spec.KEY_COL, "month"]).select(
        spec.KEY_COL,
        "made",
        F.coalesce(F.last("version", ignorenulls=True).over(so_far), F.col("last_before")).alias("version"),
        (F.col("n_before") + F.count("version").over(so_far)).alias("n"),
        "n_all",
    )
    same = [F.col(f"version.{c}").eqNullSafe(F.col(f"made.decision.{c}")) for c in INPUTS]
    return known.where("made is not null").select(
        "made.run_id",
        "made.model_name",
        spec.KEY_COL,
        "made.decision.scored_at",
        F.col("version.loaded_at").alias("version_loaded_at"),
        "version.landing_file",
        F.when(F.col("n") > 0, F.col("n")).cast("int").alias("version_number"),
        (F.col("n_all") - F.col("n")).cast("int").alias("later_versions"),
        F.when(F.col("n") > 0, same[0] & same[1] & same[2]).alias("inputs_match"),
    )


def reevaluate(scored: DataFrame, labelled_feed: DataFrame) -> DataFrame:
    """AUC and accuracy of stored predictions under their stored targets and today's.

    Today's target is that of the application's latest version.  Also counts the rows whose
    label was gained, lost or changed since they were scored.
    """
    current = latest_versions(labelled_feed.select(spec.KEY_COL, spec.VERSION_COL, "target"))
    current = current.select(spec.KEY_COL, F.col("target").alias("current_target"))
    rows = scored.select(*SETS, spec.KEY_COL, "target", "prediction", "probability").join(current, spec.KEY_COL, "left")
    old, new = F.col("target"), F.col("current_target")
    out = rows.groupBy(*SETS).agg(
        F.count("*").alias("records"),
        F.count_if(old.isNull() & new.isNotNull()).alias("labels_gained"),
        F.count_if(old.isNotNull() & new.isNull()).alias("labels_lost"),
        F.count_if(old != new).alias("labels_changed"),
    )
    kinds = {"stored": "target", "current": "current_target"}
    parts = [metrics.exact_auc(rows, SETS, label).select(*SETS, F.col("auc").alias(f"{k}_auc")) for k, label in kinds.items()]
    parts += [
        metrics.accuracy(rows, SETS, label).select(*SETS, F.col("accuracy").alias(f"{k}_accuracy")) for k, label in kinds.items()
    ]
    for part in parts:
        out = out.join(part, SETS)
    return out


def _profit(approved: Column, payoffs: Payoffs) -> Column:
    """Profit of a group's rows, given which of them are approved."""
    positive = F.col("target") == 1
    value = F.when(approved, F.when(positive, payoffs.tp).otherwise(payoffs.fp))
    return F.sum(value.otherwise(F.when(positive, payoffs.fn).otherwise(payoffs.tn)))


def segment_cutoffs(scored: DataFrame, payoffs: Payoffs = Payoffs(), segment: str = "A13") -> DataFrame:
    """The approval cut-off with the highest validation profit for each run's model and segment.

    Rows at or above the cut-off are approved; a NULL cut-off approves none.  Test rows only
    show what the cut-off, and one of 0.5, would have earned.  Profit at every probability is
    a running total from the highest one down, over buckets rather than one task per segment.
    """
    best = selection.select_best_model(scored)
    # A NULL segment is a group too, but a join would drop it.
    key = F.coalesce(F.concat(F.lit("="), F.col(segment)), F.lit("")).alias("key")
    group = ["run_id", "model_name", "key"]

    def rows(eval_set: str) -> DataFrame:
        chosen = selection.selected_rows(scored, best, eval_set).where("target is not null and probability is not null")
        return chosen.select("run_id", "model_name", segment, key, "target", "probability")

    positive = F.col("target") == 1
    gain = F.when(positive, payoffs.tp - payoffs.fn).otherwise(payoffs.fp - payoffs.tn)
    by_score = rows("validation").groupBy(*group, segment, "probability").agg(F.sum(gain).alias("gain"))
    summed = running_total(by_score, group, [F.desc("probability")], -score_bucket("probability", 256), "gain", "total")
    option = F.struct(F.col("total").alias("gain"), F.lit(False).alias("none"), "probability")
    refuse_all = F.struct(F.lit(0.0).alias("gain"), F.lit(True).alias("none"), F.lit(None).cast("double").alias("probability"))
    chosen = summed.groupBy(*group, segment).agg(F.greatest(F.max(option), refuse_all).alias("best"))
    refused = rows("validation").groupBy(*group).agg(_profit(F.lit(False), payoffs).alias("refused"))
    cutoffs = chosen.join(refused, group).select(
        *group, segment, F.col("best.probability").alias("cutoff"), (F.col("best.gain") + F.col("refused")).alias("validation_profit")
    )
    tried = rows("test").drop(segment).join(cutoffs.select(*group, "cutoff"), group)
    approved = F.coalesce(F.col("probability") >= F.col("cutoff"), F.lit(False))
    test = tried.groupBy(*group).agg(
        _profit(approved, payoffs).alias("test_profit"), _profit(F.col("probability") >= 0.5, payoffs).alias("default_test_profit")
    )
    return cutoffs.join(test, group, "left").select(
        "run_id", "model_name", segment, "cutoff", "validation_profit", "test_profit", "default_test_profit"
    )


SIGNIFICANT = 3.841  # 95% point of the chi-squared distribution with one degree of freedom


def winner_significance(scored: DataFrame) -> DataFrame:
    """McNemar's test of each run's selected model against every other on the same test applications.

    Only applications on which just one of two models is right tell them apart.  A NULL
    prediction is wrong, rows without a target are left out, and repeated rows count once.
    """
    best = selection.select_best_model(scored).select("run_id", F.col("model_name").alias("selected_model"))
    test = scored.where("eval_set = 'test' and target is not null")
    right = F.col("prediction").eqNullSafe(F.col("target").cast("double"))
    judged = test.groupBy(*DECISION).agg(F.any_value(right).alias("is_right")).join(best, "run_id")
    is_selected = F.col("model_name") == F.col("selected_model")
    selected = judged.where(is_selected).select("run_id", spec.KEY_COL, F.col("is_right").alias("selected_right"))
    pairs = judged.where(~is_selected).join(selected, ["run_id", spec.KEY_COL])
    ours, theirs = F.col("selected_right"), F.col("is_right")
    counts = pairs.groupBy("run_id", "selected_model", F.col("model_name").alias("other_model")).agg(
        F.count_if(ours & theirs).alias("both_right"),
        F.count_if(ours & ~theirs).alias("only_selected_right"),
        F.count_if(~ours & theirs).alias("only_other_right"),
        F.count_if(~ours & ~theirs).alias("both_wrong"),
    )
    b, c = (F.col(n).cast("double") for n in ("only_selected_right", "only_other_right"))
    statistic = F.coalesce(F.try_divide((b - c) * (b - c), b + c), F.lit(0.0))
    return counts.withColumn("statistic", statistic).withColumn("is_significant", F.col("statistic") > SIGNIFICANT)


def officer_note_profile(labelled_feed: DataFrame) -> DataFrame:
    """How often, how long and in which script officers write notes, per branch and decision.

    Quartiles are exact.  A task holds a count for each length that occurs in a group, never
    the group's notes.
    """
    note = null_markers("officer_note")
    length = F.char_length(note)
    quartiles = F.percentile(length, [0.25, 0.5, 0.75])
    out = labelled_feed.groupBy("branch_id", "target").agg(
        F.count("*").alias("records"),
        (F.count(note) / F.count("*")).alias("note_share"),
        quartiles.alias("quartiles"),
        F.try_divide(F.count_if(F.octet_length(note) > length), F.count(note)).alias("non_ascii_share"),
    )
    lengths = [F.get("quartiles", F.lit(i)).alias(f"length_p{p}") for i, p in enumerate((25, 50, 75))]
    return out.select("branch_id", "target", "records", "note_share", *lengths, "non_ascii_share")
