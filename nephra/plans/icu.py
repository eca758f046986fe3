"""Build the ICU dataset: long stays, with acute kidney injury (AKI) defined by low urine output.

Chart and output readings are first aggregated to one row per stay and clock hour. All later steps are
partitioned by stay, so events, labels and features share a single additional shuffle.
An hour is *observed* if it has a parseable output volume; other hours have null urine columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    min_by,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from nephra.functions import clinical
from nephra.functions.parsing import parse_number
from nephra.operators import hourly
from nephra.operators.hourly import HOUR_NO, OFFSET
from nephra.rules import ICU_RULES, LABEL, IcuRules

STAY_KEY = "stay_id"
STAY_HOUR_KEYS = [STAY_KEY, HOUR_NO]

URINE_FEATURES = ("feat_uo_mean", "feat_uo_std")
_URINE_SIGNAL_COLUMNS = ("hourly_uo", "uo_rate")


def vital_names(rules: IcuRules = ICU_RULES) -> list[str]:
    return [vital.name for vital in rules.vitals]


def feature_names(rules: IcuRules = ICU_RULES) -> list[str]:
    return [*vital_names(rules), *URINE_FEATURES]


def is_long_stay(rules: IcuRules = ICU_RULES) -> Column:
    return col("los") >= rules.min_stay_days


def compute_stay_weights(inputs: DataFrame) -> DataFrame:
    """Return the mean body ``weight`` and count ``n_weights`` for each stay with a recorded weight."""
    return (
        inputs.filter(col("patientweight").isNotNull())
        .groupBy(STAY_KEY)
        .agg(count("*").alias("n_weights"), avg("patientweight").alias("weight"))
    )


def cohort(
    stays: DataFrame, inputs: DataFrame, rules: IcuRules = ICU_RULES
) -> DataFrame:
    """Return stays that meet the minimum length of stay, with their mean weight if recorded."""
    return (
        stays.filter(is_long_stay(rules))
        .join(compute_stay_weights(inputs), STAY_KEY, "left")
        .select(
            STAY_KEY,
            "subject_id",
            "hadm_id",
            "los",
            zeroifnull("n_weights").alias("n_weights"),
            "weight",
        )
    )


def clean_charts(charts: DataFrame, rules: IcuRules = ICU_RULES) -> DataFrame:
    """Set implausible vital signs to null, flag them in ``was_masked``, and add ``item_name``. No rows are dropped."""
    return clinical.mask_implausible(charts, rules.vitals).withColumn(
        "item_name", clinical.item_name(rules.vitals)
    )


def select_vital_readings(charts: DataFrame, rules: IcuRules = ICU_RULES) -> DataFrame:
    return clean_charts(charts.filter(clinical.is_item(rules.vitals)), rules)


def parse_output_volumes(outputs: DataFrame) -> DataFrame:
    """Parse ``value`` into a numeric ``volume`` column, which is null if parsing fails."""
    return outputs.withColumn("volume", parse_number(col("value")))


def select_output_readings(
    outputs: DataFrame, rules: IcuRules = ICU_RULES
) -> DataFrame:
    """Return the output events used for the urine rate, with their parsed ``volume``."""
    if rules.output_items is not None:
        outputs = outputs.filter(col("itemid").isin(*rules.output_items))
    return parse_output_volumes(outputs)


def vital_sums(rules: IcuRules = ICU_RULES) -> list[Column]:
    """Return aggregate expressions for each vital sign's sum ``<name>_total`` and non-null count ``<name>_n``.

    ``<name>_n`` is 0 if all of the vital sign's readings are null, and null if it has no readings.
    """
    agg_exprs = []
    for vital in rules.vitals:
        agg_exprs.append(
            expr(
                f"sum(IF(itemid = {vital.code}, valuenum, NULL)) AS {vital.name}_total"
            )
        )
        agg_exprs.append(
            expr(
                f"sum(IF(itemid = {vital.code}, int(valuenum IS NOT NULL), NULL)) AS {vital.name}_n"
            )
        )
    return agg_exprs


def aggregate_hourly_vitals(
    charts: DataFrame, rules: IcuRules = ICU_RULES
) -> DataFrame:
    return hourly.aggregate_hourly(
        select_vital_readings(charts, rules), STAY_KEY, "charttime", *vital_sums(rules)
    )


def has_vital_readings(rules: IcuRules = ICU_RULES) -> Column:
    """Return whether the :func:`vital_sums` columns include any reading, even one with a null value."""
    return coalesce(*(f"{name}_n" for name in vital_names(rules))).isNotNull()


def has_hourly_output() -> Column:
    return col("hourly_uo").isNotNull()


def _output_sum() -> Column:
    return F.sum("volume").alias("hourly_uo")


def aggregate_hourly_output(
    outputs: DataFrame, rules: IcuRules = ICU_RULES
) -> DataFrame:
    """Return the total output volume ``hourly_uo`` per stay and observed hour."""
    return hourly.aggregate_hourly(
        select_output_readings(outputs, rules), STAY_KEY, "charttime", _output_sum()
    ).filter(has_hourly_output())


def aggregate_stay_hours(
    charts: DataFrame, outputs: DataFrame, rules: IcuRules = ICU_RULES
) -> DataFrame:
    """Aggregate vital signs and output volumes per stay and hour, keeping hours that have either."""
    vitals = select_vital_readings(charts, rules).select(
        STAY_KEY, "charttime", "itemid", "valuenum"
    )
    volumes = select_output_readings(outputs, rules).select(
        STAY_KEY, "charttime", "volume"
    )
    readings = vitals.unionByName(volumes, allowMissingColumns=True)
    stay_hours = hourly.aggregate_hourly(
        readings, STAY_KEY, "charttime", *vital_sums(rules), _output_sum()
    )
    return stay_hours.filter(has_vital_readings(rules) | has_hourly_output())


def with_urine_rate(stay_hours: DataFrame, weights: DataFrame) -> DataFrame:
    """Join ``weights`` and add ``uo_rate``. Stays without a weight are dropped; a weight of 0 gives null rates."""
    # Downstream windows need a shuffle by stay anyway, and a sort-merge join can spill to disk.
    if num_partitions := hourly.estimate_window_partitions(stay_hours):
        stay_hours = stay_hours.repartition(num_partitions, STAY_KEY)
        weights = weights.repartition(num_partitions, STAY_KEY)
    joined = stay_hours.join(
        weights.filter(col("weight").isNotNull()).hint("merge"), STAY_KEY
    )
    return joined.withColumn("uo_rate", try_divide("hourly_uo", "weight"))


def compute_urine_rates(
    outputs: DataFrame, inputs: DataFrame, rules: IcuRules = ICU_RULES
) -> DataFrame:
    return with_urine_rate(
        aggregate_hourly_output(outputs, rules), compute_stay_weights(inputs)
    )


def with_oliguria(rates: DataFrame, rules: IcuRules = ICU_RULES) -> DataFrame:
    """Add the trailing mean rate ``uo_avg``, its observed hour count ``n_hours``, and ``aki_event`` on observed hours.

    Missing hours are not treated as zero, so a single low reading after a gap can trigger an event.
    """
    trailing_window = hourly.trailing_hours_window(STAY_KEY, rules.oliguria_hours)
    is_oliguric = clinical.is_oliguric(col("uo_avg"), rules.oliguria_rate)
    return rates.withColumns(
        {
            "uo_avg": avg("uo_rate").over(trailing_window),
            "n_hours": count("hourly_uo").over(trailing_window),
        }
    ).withColumn("aki_event", when(has_hourly_output(), clinical.flag(is_oliguric)))


def with_labels(events: DataFrame, rules: IcuRules = ICU_RULES) -> DataFrame:
    """Add ``recent_aki`` (any event in the trailing label window) and the training label to observed hours.

    The label is the ``recent_aki`` of the next observed hour, regardless of the gap, so it can reflect
    current and past events. :func:`max_event_in_horizon` considers only future events.
    """
    stay_window = hourly.in_order(STAY_KEY)
    hour = col(HOUR_NO)
    event_hour = when(col("aki_event") == 1, hour)
    observation = when(
        has_hourly_output(), struct(hour.alias("hour"), event_hour.alias("event_hour"))
    )

    def flag_recent_aki(as_of_hour: Column, last_event_hour: Column) -> Column:
        return when(
            as_of_hour.isNotNull(),
            clinical.flag(last_event_hour > as_of_hour - rules.label_hours),
        )

    # No event can occur between an hour and the next observed hour, so both flags are computed in one pass.
    window_columns = {
        "_last_event": F.max(event_hour).over(stay_window),
        "_next": expr(
            f"lead(_own) IGNORE NULLS OVER (PARTITION BY {STAY_KEY} ORDER BY {HOUR_NO})"
        ),
    }
    label_columns = {
        "recent_aki": flag_recent_aki(col("_own.hour"), col("_last_event")),
        LABEL: flag_recent_aki(
            col("_next.hour"), coalesce("_next.event_hour", "_last_event")
        ),
    }
    return (
        events.withColumn("_own", observation)
        .withColumns(window_columns)
        .withColumns(label_columns)
        .drop("_own", *window_columns)
    )


def max_event_in_horizon(rules: IcuRules = ICU_RULES) -> Column:
    """Return the maximum ``aki_event`` in the label window strictly after each hour, or null if it has no observed hours."""
    return F.max("aki_event").over(
        hourly.in_order(STAY_KEY).rangeBetween(1, rules.label_hours)
    )


def _vital_signals(rules: IcuRules) -> list[tuple[str, ...]]:
    return [(f"{name}_n", f"{name}_total") for name in vital_names(rules)]


def _window_vital_sums(rules: IcuRules) -> list[Column]:
    return [
        expr(f"sum({column}) AS {column}")
        for signal in _vital_signals(rules)
        for column in signal
    ]


def _vital_means(rules: IcuRules) -> dict[str, Column]:
    return {
        name: expr(f"try_divide({name}_total, {name}_n)") for name in vital_names(rules)
    }


def _urine_statistics() -> list[Column]:
    return [
        avg("uo_rate").alias("feat_uo_mean"),
        stddev_samp("uo_rate").alias("feat_uo_std"),
    ]


def vital_windows(hourly_vitals: DataFrame, rules: IcuRules = ICU_RULES) -> DataFrame:
    """Compute the sum, count and mean of each vital sign over the feature window starting at each hour.

    A vital sign's mean is null for windows that start before the hour of its first reading.
    """
    return (
        hourly.group_by_hopping_window(
            hourly_vitals, STAY_KEY, rules.feature_hours, _vital_signals(rules)
        )
        .agg(*_window_vital_sums(rules))
        .filter(has_vital_readings(rules))
        .withColumns(_vital_means(rules))
    )


def unpivot_vitals(windows: DataFrame, rules: IcuRules = ICU_RULES) -> DataFrame:
    """Unpivot windowed :func:`vital_sums` columns to one row per window and vital sign with readings."""
    vital_structs = (
        f"struct('{name}' AS item_name, {name}_n AS n_values, try_divide({name}_total, {name}_n) AS mean_value)"
        for name in vital_names(rules)
    )
    return (
        windows.withColumn("window_start", hourly.hour_start())
        .selectExpr(
            STAY_KEY, "window_start", f"inline(array({', '.join(vital_structs)}))"
        )
        .filter("n_values IS NOT NULL")
        .select(STAY_KEY, "item_name", "window_start", "n_values", "mean_value")
    )


def compute_urine_features(rates: DataFrame, rules: IcuRules = ICU_RULES) -> DataFrame:
    """Compute the mean and standard deviation of the urine rate over the feature window starting at each hour."""
    return hourly.group_by_hopping_window(
        rates, STAY_KEY, rules.feature_hours, [_URINE_SIGNAL_COLUMNS]
    ).agg(*_urine_statistics())


def compute_window_features(
    rates: DataFrame,
    rules: IcuRules = ICU_RULES,
    extra_aggs: Sequence[Column] = (),
    start: str | None = None,
) -> DataFrame:
    """Compute all model features and ``extra_aggs`` for windows that have both vital signs and urine output.

    To compute only one window per stay, set ``start`` to the name of the column holding its first hour.
    """
    return (
        hourly.group_by_hopping_window(
            rates,
            STAY_KEY,
            rules.feature_hours,
            [*_vital_signals(rules), _URINE_SIGNAL_COLUMNS],
            start,
        )
        .agg(
            *_window_vital_sums(rules),
            *_urine_statistics(),
            count("hourly_uo").alias("n_observed"),
            *extra_aggs,
        )
        .filter(has_vital_readings(rules) & (col("n_observed") > 0))
        .withColumns(_vital_means(rules))
    )


def compute_latest_features(rates: DataFrame, rules: IcuRules = ICU_RULES) -> DataFrame:
    """Return each stay's features, if available, for the window ending at its latest vital sign reading."""
    last_charted_hour = F.max(when(has_vital_readings(rules), col(HOUR_NO))).over(
        Window.partitionBy(STAY_KEY)
    )
    rates_with_start = rates.withColumn(
        "current_start", last_charted_hour - (rules.feature_hours - 1)
    )
    return compute_window_features(
        rates_with_start, rules, start="current_start"
    ).select(STAY_KEY, hourly.hour_start(), *feature_names(rules))


def _to_samples(windows: DataFrame, label_column: str, rules: IcuRules) -> DataFrame:
    labelled = windows.filter(col(label_column).isNotNull())
    return labelled.select(
        STAY_KEY, hourly.hour_start(), *feature_names(rules), label_column, "subject_id"
    )


def cohort_samples(
    cohort_stays: DataFrame, stay_hours: DataFrame, rules: IcuRules = ICU_RULES
) -> DataFrame:
    """Build one labelled sample per cohort stay and hour from the output of :func:`aggregate_stay_hours`.

    The feature window *starts* at ``charttime``, so it overlaps the readings used to compute the
    label. :func:`build_forecast_samples` avoids this leakage.
    """
    labelled = with_labels(
        with_oliguria(with_urine_rate(stay_hours, cohort_stays), rules), rules
    )
    # Use the label of the first observed hour at or after the window start; that hour is always inside the window.
    label = min_by(LABEL, when(has_hourly_output(), col(OFFSET))).alias(LABEL)
    return _to_samples(
        compute_window_features(
            labelled, rules, [label, F.max("subject_id").alias("subject_id")]
        ),
        LABEL,
        rules,
    )


def samples(
    stays: DataFrame,
    charts: DataFrame,
    outputs: DataFrame,
    inputs: DataFrame,
    rules: IcuRules = ICU_RULES,
) -> DataFrame:
    """Build the full ICU dataset from its four source tables."""
    return cohort_samples(
        cohort(stays, inputs, rules),
        aggregate_stay_hours(charts, outputs, rules),
        rules,
    )


def _compute_forward_labels(events: DataFrame, rules: IcuRules) -> DataFrame:
    """Compute ``forward_label`` for each clock hour whose following label window has an observed hour in ``events``.

    Each observed hour is exploded into the clock hours since the previous one, so each label is generated exactly once.
    """
    over_clause = f"OVER (PARTITION BY {STAY_KEY} ORDER BY {HOUR_NO})"
    event_hour = f"IF(aki_event = 1, {HOUR_NO}, NULL)"
    return (
        events.selectExpr(
            STAY_KEY,
            f"greatest(lag({HOUR_NO}) {over_clause}, {HOUR_NO} - {rules.label_hours}) AS first_hour",
            f"{HOUR_NO} - 1 AS last_hour",
            f"coalesce({event_hour}, lead({event_hour}) IGNORE NULLS {over_clause}) AS next_event",
        )
        .filter("first_hour <= last_hour")
        .withColumn(HOUR_NO, expr("explode(sequence(first_hour, last_hour))"))
        .withColumn(
            "forward_label",
            clinical.flag(col("next_event") <= col(HOUR_NO) + rules.label_hours),
        )
        .select(*STAY_HOUR_KEYS, "forward_label")
    )


def build_forecast_samples(
    stays: DataFrame,
    charts: DataFrame,
    outputs: DataFrame,
    inputs: DataFrame,
    rules: IcuRules = ICU_RULES,
) -> DataFrame:
    """Build samples timestamped at the end of their feature window, with ``forward_label`` from the following hours."""
    cohort_stays = cohort(stays, inputs, rules)
    rates = with_urine_rate(aggregate_stay_hours(charts, outputs, rules), cohort_stays)
    trailing_features = compute_window_features(
        rates, rules, [F.max("subject_id").alias("subject_id")]
    ).withColumn(HOUR_NO, col(HOUR_NO) + rules.feature_hours)
    events = with_oliguria(
        with_urine_rate(aggregate_hourly_output(outputs, rules), cohort_stays), rules
    )
    return _to_samples(
        trailing_features.join(_compute_forward_labels(events, rules), STAY_HOUR_KEYS),
        "forward_label",
        rules,
    )
