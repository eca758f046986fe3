"""Item codes, thresholds and window lengths that define the datasets. Every plan takes them as an argument."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

LABEL = "future_aki_label"

# Scores at or above this threshold are classified as positive for acute kidney injury (AKI).
DECISION_THRESHOLD = 0.54


@dataclass(frozen=True)
class ValueRange:
    """A numeric range from ``low`` to ``high``. The upper bound is always inclusive."""

    low: float
    high: float
    includes_low: bool = True


@dataclass(frozen=True)
class Item:
    """A measurement type with its item code, column name and optional plausible range."""

    code: int
    name: str
    plausible: ValueRange | None = None


# Laboratory items. Creatinine is in mg/dL.
CREATININE = Item(50912, "creatinine", ValueRange(0.0, 30.0, includes_low=False))
POTASSIUM = Item(50971, "potassium")
UREA = Item(59040, "urea")

# Bedside vital signs: heart rate, respiratory rate, and systolic and diastolic blood pressure.
VITAL_SIGNS = (
    Item(220045, "hr", ValueRange(20.0, 300.0)),
    Item(220210, "rr", ValueRange(4.0, 60.0)),
    Item(220179, "sbp"),
    Item(220181, "dbp"),
)

# Fluid output items that measure urine; all others are drains.
URINE_ITEMS = (226901, 226902)

# ICD-9 and ICD-10 codes for stage 5 and end-stage kidney disease.
END_STAGE_CODES = ("5855", "5856", "N185", "N186")


@dataclass(frozen=True)
class HospitalRules:
    """Rules for the hospital dataset, which defines AKI as a rise in serum creatinine.

    ``feature_items`` restricts the lab features to the given item codes; by default all items are pooled.
    """

    creatinine: Item = CREATININE
    baseline_lookback: timedelta = timedelta(days=7)
    baseline_range: ValueRange = ValueRange(0.2, 30.0)
    adult_age: int = 18
    end_stage_codes: tuple[str, ...] = END_STAGE_CODES
    rise_window: timedelta = timedelta(hours=48)
    min_rise: float = 0.3
    min_ratio: float = 1.5
    feature_window: timedelta = timedelta(hours=24)
    feature_items: tuple[int, ...] | None = None
    label_window: timedelta = timedelta(hours=24)


@dataclass(frozen=True)
class IcuRules:
    """Rules for the ICU dataset, which defines AKI as low urine output (oliguria), measured in mL/kg/h.

    ``output_items`` restricts fluid output to the given item codes; by default both urine and drains are included.
    """

    min_stay_days: float = 2.0
    vitals: tuple[Item, ...] = VITAL_SIGNS
    output_items: tuple[int, ...] | None = None
    oliguria_hours: int = 6
    oliguria_rate: float = 0.5
    feature_hours: int = 24
    label_hours: int = 24


HOSPITAL_RULES = HospitalRules()
ICU_RULES = IcuRules()
