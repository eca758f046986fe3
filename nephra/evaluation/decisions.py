"""Binary classification metrics for thresholded scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    rint,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from nephra.evaluation.scores import (
    is_alert,
    is_evaluable,
    is_scored,
    filter_evaluable,
    outcome_counts,
)
from nephra.rules import DECISION_THRESHOLD

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")


def confusion_agg_exprs(threshold: float = DECISION_THRESHOLD) -> list[Column]:
    """Return aggregate expressions for the four confusion matrix cells over a group's evaluable rows."""
    cell_index = when(
        is_evaluable(), 2 * col("outcome") + is_alert(threshold).cast("int")
    )
    return [
        count_if(cell_index == index).alias(name)
        for index, name in enumerate(CONFUSION_COLUMNS)
    ]


def compute_confusion_matrix(
    scores: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix for each group with evaluable rows; ``n_skipped`` counts its other rows."""
    n_evaluable = expr(" + ".join(CONFUSION_COLUMNS))
    return (
        scores.groupBy(*keys)
        .agg(*confusion_agg_exprs(threshold), count("*").alias("n_rows"))
        .filter(n_evaluable > 0)
        .select(
            *keys, *CONFUSION_COLUMNS, (col("n_rows") - n_evaluable).alias("n_skipped")
        )
    )


def confusion_matrix_from_counts(
    counts: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the same cells as :func:`compute_confusion_matrix` from pre-aggregated ``score_counts``."""
    alert = is_alert(threshold)
    cells = (
        when(condition, col(count_col))
        for count_col in ("negatives", "positives")
        for condition in (~alert, alert)
    )
    return (
        counts.filter(is_scored())
        .groupBy(*keys)
        .agg(
            *(
                zeroifnull(F.sum(cell)).alias(name)
                for name, cell in zip(CONFUSION_COLUMNS, cells)
            )
        )
        .filter(expr(" + ".join(CONFUSION_COLUMNS)) > 0)
    )


def build_classification_report(matrices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class, macro and weighted precision, recall and F1 from :func:`compute_confusion_matrix` output.

    A metric with a zero denominator is reported as 0.
    """
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)

    def compute_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        denominators = (
            true_pos + false_pos,
            true_pos + false_neg,
            true_pos + (false_pos + false_neg) / 2,
        )
        return [
            zeroifnull(try_divide(true_pos, denominator))
            for denominator in denominators
        ]

    def build_report_row(
        name: str, metrics: Sequence[Column], support: Column
    ) -> Column:
        columns = (
            "report_line",
            "precision_score",
            "recall_score",
            "f1_score",
            "support",
        )
        return struct(
            *(
                value.alias(column)
                for column, value in zip(columns, (lit(name), *metrics, support))
            )
        )

    negative_metrics = compute_class_metrics(tn, fn, fp)
    positive_metrics = compute_class_metrics(tp, fp, fn)
    n_negative, n_positive = tn + fp, tp + fn
    n = n_negative + n_positive
    report_rows = array(
        build_report_row("no_aki", negative_metrics, n_negative),
        build_report_row("aki", positive_metrics, n_positive),
        build_report_row(
            "macro_avg",
            [(a + b) / 2 for a, b in zip(negative_metrics, positive_metrics)],
            n,
        ),
        build_report_row(
            "weighted_avg",
            [
                (a * n_negative + b * n_positive) / n
                for a, b in zip(negative_metrics, positive_metrics)
            ],
            n,
        ),
    )
    return matrices.select(
        *keys, inline(report_rows), ((tn + tp) / n).alias("accuracy")
    )


def sweep_thresholds(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, F1 and alerted patient count at 1% threshold steps, flagging the best F1.

    Each row and each patient is counted once, at the highest threshold it meets. Cumulative sums over the 101
    thresholds then give the totals at each threshold.
    """
    nearest_pct = rint(col("probability") * 100).cast("int")
    binned_scores = filter_evaluable(scores).withColumn(
        "threshold_pct",
        nearest_pct - (col("probability") < nearest_pct / 100).cast("int"),
    )
    threshold_keys = [*keys, "threshold_pct"]
    class_counts = binned_scores.groupBy(*threshold_keys).agg(*outcome_counts())
    patient_counts = (
        binned_scores.groupBy(*keys, "subject_id")
        .agg(F.max("threshold_pct").alias("threshold_pct"))
        .groupBy(*threshold_keys)
        .agg(count("*").alias("patients"))
    )
    # Collect each group's rows (at most 101) into a map, then explode all thresholds to fill in the empty bins.
    threshold_counts = (
        class_counts.join(patient_counts, threshold_keys, "left")
        .groupBy(*keys)
        .agg(
            expr(
                "map_from_entries(collect_list((threshold_pct, (positives, negatives, patients)))) AS counts"
            )
        )
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold_pct")
        .selectExpr(*threshold_keys, "try_element_at(counts, threshold_pct) AS here")
    )

    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(desc("threshold_pct"))
    tp, fp, n_patients = (
        zeroifnull(F.sum(f"here.{name}").over(cumulative_window))
        for name in ("positives", "negatives", "patients")
    )
    return (
        threshold_counts.select(
            *threshold_keys,
            tp.alias("tp"),
            fp.alias("fp"),
            (F.sum("here.positives").over(group_window) - tp).alias("fn"),
            (F.sum("here.negatives").over(group_window) - fp).alias("tn"),
            n_patients.alias("n_patients_alerted"),
        )
        .withColumn(
            "f1_score", expr("zeroifnull(try_divide(2 * tp, 2 * tp + fp + fn))")
        )
        .withColumn(
            "is_best",
            row_number().over(group_window.orderBy(desc("f1_score"), "threshold_pct"))
            == 1,
        )
        .select(
            *threshold_keys,
            "tp",
            "fp",
            "fn",
            "tn",
            "f1_score",
            "n_patients_alerted",
            "is_best",
        )
    )


def net_benefit(sweep_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute decision curves from :func:`sweep_thresholds` output (Vickers and Elkin, 2006).

    False positives are weighted by the threshold odds. ``is_useful`` is true where the model's net benefit
    exceeds both the alert-all and alert-none baselines.
    """
    # Scaling by (100 - threshold_pct) makes the benefits integers, so comparisons are exact.
    scaled_benefit_sql = "({}) * (100 - threshold_pct) - ({}) * threshold_pct".format
    model_benefit = scaled_benefit_sql("tp", "fp")
    alert_all_benefit = scaled_benefit_sql("tp + fn", "fp + tn")
    scale = scaled_benefit_sql("tp + fp + fn + tn", "0")
    return sweep_results.filter("threshold_pct < 100").selectExpr(
        *keys,
        "threshold_pct",
        f"({model_benefit}) / ({scale}) AS net_benefit",
        f"({alert_all_benefit}) / ({scale}) AS alert_all_benefit",
        f"{model_benefit} > greatest({alert_all_benefit}, 0) AS is_useful",
    )
