"""Random synthetic test tables with many edge cases for windowing logic.

Timestamps lie on a coarse grid or one microsecond off it, so ties and exact window boundaries are common.
Keys are skewed: one patient, admission, stay and model account for a third of the rows. The data also
contains nulls, duplicates and orphaned foreign keys.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from nephra.sources.deliveries import RESULT_COLUMNS

# The first period spans the start of daylight saving time in North America, the second a year boundary.
_START_TIMES = (datetime(2150, 3, 5), datetime(2150, 12, 28))

_VOLUMES = ["0", "5", "20", "35", "35", "40", "60.", "+80", "1e2", "-50", ".5", "300"]
_INVALID_NUMBERS = [
    None,
    "",
    " 50",
    "30 ",
    "30\n",
    "___",
    "1,200",
    "75 mL",
    "5d",
    "0x20",
    "NaN",
    "Infinity",
    "５０",
    "1e999",
]
_TEXTS = [
    None,
    None,
    "plain",
    'a "quoted", word',
    "back\\slash\\",
    " padded ",
    "NULL",
    "ろみ ≥2",
    "#hash",
    '"',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_skewed_id(max_id: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(1, max_id)

    def sample_timestamp(entity_id: int, days: int, step_hours: float) -> datetime:
        steps = rng.randrange(int(days * 24 / step_hours))
        jitter = timedelta(microseconds=rng.choice([-1, 0, 0, 0, 0, 1]))
        return (
            _START_TIMES[entity_id % 4 == 0]
            + timedelta(hours=steps * step_hours)
            + jitter
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10)

    patients = [
        {"subject_id": 1, "gender": "M", "anchor_age": 60, "anchor_year": 2150}
    ] + [
        {
            "subject_id": subject_id,
            "gender": rng.choice(["M", "F", "m", "M ", None]),
            "anchor_age": rng.choice([17, 18, 44, 45, 64, 65, 80, 80, None]),
            "anchor_year": rng.choice([2149, 2150, 2150]),
        }
        for subject_id in range(2, 29)
    ]
    subject_by_admission = {1: 1} | {
        hadm_id: sample_skewed_id(30) for hadm_id in range(2, 62)
    }
    admissions = [
        {
            "hadm_id": hadm_id,
            "subject_id": subject_by_admission[hadm_id],
            "admittime": sample_timestamp(subject_by_admission[hadm_id], 16, 6),
            "dischtime": rng.choice(
                [None, sample_timestamp(subject_by_admission[hadm_id], 30, 6)]
            ),
        }
        for hadm_id in range(1, 60)
    ]
    diagnoses = [
        {
            "subject_id": rng.randint(2, 31),
            "hadm_id": 1,
            "seq_num": 1,
            "icd_code": code,
            "icd_version": 9,
        }
        for code in [
            "5855",
            "N186",
            "n186",
            "N18.6",
            "05855",
            "5856 ",
            None,
            "I10",
            "I10",
            "N184",
        ]
    ]

    def make_lab_event(labevent_id: int) -> dict:
        hadm_id = sample_skewed_id(61)
        subject_id = (
            subject_by_admission[hadm_id] if rng.random() < 0.97 else rng.randint(2, 30)
        )
        edge_values = [None, 30.0, 35.0] + (
            [] if subject_id == 1 else [0.0, -1.0, 0.1, 0.2]
        )
        return {
            "labevent_id": labevent_id,
            "subject_id": subject_id,
            "hadm_id": hadm_id if rng.random() < 0.85 else None,
            "itemid": rng.choice([50912, 50912, 50971, 59040, 51000]),
            "charttime": (time := sample_timestamp(subject_id, 24, 6)),
            "storetime": rng.choice(
                [
                    None,
                    time + timedelta(hours=24),
                    time + timedelta(hours=labevent_id % 27 - 1),
                ]
            ),
            "valuenum": rng.choice(
                edge_values
                if rng.random() < 0.12
                else [0.8, 0.8, 0.9, 1.0, 1.1, 1.2, 1.4]
            ),
            "valueuom": rng.choice(["mg/dL", "MG/DL", None]),
            "comments": rng.choice([*_TEXTS, "two\nlines"]),
        }

    def make_csv_lines(file_id: int) -> list[dict]:
        columns = rng.sample([*RESULT_COLUMNS, "priority"], len(RESULT_COLUMNS) + 1)
        header = {
            3: [*columns[:-1], columns[0]],
            4: [name.upper() for name in columns],
        }.get(file_id, columns)

        def format_field(value: object) -> str:
            text = "" if value is None else str(value)
            return (
                '"' + text.replace('"', '""') + '"'
                if file_id % 2 or set(text) & set('",')
                else text
            )

        def make_record() -> str:
            row = make_lab_event(rng.choice([*range(1, 30), *range(9000, 9020)])) | {
                "comments": rng.choice(_TEXTS)
            }
            row["charttime"] = row["charttime"].replace(microsecond=0)
            if rng.random() < 0.25:
                row[rng.choice(columns)] = rng.choice(
                    [*_INVALID_NUMBERS[:4], "2150-02-30 00:00:00", "-1", "1" * 19]
                )
            line = ",".join(format_field(row.get(name)) for name in columns)
            return rng.choice(
                [line] * 12 + ["", line[:-9], line + ",", line + '"', ",".join(columns)]
            )

        received_at = _START_TIMES[1] + timedelta(days=rng.randint(0, 2))
        lines = enumerate(
            [",".join(map(format_field, header)), *(make_record() for _ in range(25))],
            start=1 + (file_id == 5),
        )
        return [
            {
                "file_id": file_id,
                "line_no": n,
                "received_at": received_at,
                "line_text": text,
            }
            for n, text in lines
        ]

    stays = [
        {
            "stay_id": stay_id,
            "subject_id": stay_id if stay_id % 5 else 1,
            "hadm_id": sample_skewed_id(61),
            "intime": sample_timestamp(stay_id, 6, 6),
            "outtime": rng.choice([None, sample_timestamp(stay_id, 12, 6)]),
            "los": (
                9.0
                if stay_id == 1
                else rng.choice([None, 1.999, 2.0, 2.0, 3.5, 3.5, 8.0, 8.0])
            ),
        }
        for stay_id in range(1, 25)
    ]
    charts = [
        {
            "stay_id": (stay_id := sample_skewed_id(26)),
            "charttime": sample_timestamp(stay_id, 8, 0.5),
            "itemid": rng.choice([220045, 220045, 220210, 220179, 220181, 220277]),
            "value": rng.choice(_TEXTS),
            "valuenum": rng.choice(
                [None, 3.9, 4.0, 19.9, 20.0, 20.0, 60.0, 60.1, 88.3, 300.0, 301.0]
            ),
            "valueuom": rng.choice(["bpm", "bpm ", None]),
        }
        for _ in range(900)
    ]
    outputs = [
        {
            "stay_id": (stay_id := sample_skewed_id(25)),
            "charttime": sample_timestamp(stay_id, 8, 0.5),
            "itemid": rng.choice([226901, 226902, 226910]),
            "value": rng.choice(_INVALID_NUMBERS if rng.random() < 0.15 else _VOLUMES),
        }
        for _ in range(900)
    ]
    inputs = [
        {
            "stay_id": (stay_id := sample_skewed_id(25)),
            "starttime": (start := sample_timestamp(stay_id, 8, 0.25)),
            "endtime": start
            + timedelta(minutes=rng.choice([-90, 0, 1, 45, 60, 200, 3000])),
            "itemid": 1,
            "amount": rng.choice([None, -20.0, 0.0, 100.0, 333.3]),
            "amountuom": rng.choice(["mL", "ml", "ML", "ml ", "mg", None]),
            "patientweight": {2: None, 3: 0.0}.get(
                stay_id, rng.choice([None, 70.0, 70.0, 70.0 + stay_id % 2])
            ),
        }
        for _ in range(200)
    ]

    def make_risk_score() -> dict:
        model = rng.choice(
            ["hot", "hot", "Hot", "tied", "negative", "positive", "unjudged"]
        )
        edge_values = [
            None,
            -0.1,
            0.0,
            0.07,
            0.29,
            0.54,
            0.57,
            0.58,
            0.5399999999999999,
            1.0,
            1.1,
        ]
        probability = (
            rng.choice(edge_values)
            if model == "tied" or rng.random() < 0.3
            else rng.random()
        )
        outcome = (
            rng.choice([None, 2])
            if rng.random() < 0.1
            else int(rng.random() < (probability or 0))
        )
        return {
            "model_name": model,
            "hadm_id": (hadm_id := sample_skewed_id(61)),
            "subject_id": subject_by_admission[hadm_id],
            "scored_at": sample_timestamp(subject_by_admission[hadm_id], 8, 6),
            "probability": probability,
            "outcome": {"negative": 0, "positive": 1, "unjudged": None}.get(
                model, outcome
            ),
        }

    def make_trial(trial_id: int) -> dict:
        baseline = rng.random()
        length = rng.choice([0, 1, 5, 31, 32, 51, 90, 90])
        curve = [
            None if rng.random() < 0.004 else round(baseline + rng.random() / 8, 1)
            for _ in range(length)
        ]
        return {
            "trial_id": trial_id,
            "study_id": sample_skewed_id(6),
            "learning_rate": rng.random() / 5,
            "max_depth": rng.randint(3, 9),
            "min_child_weight": rng.randint(1, 10),
            "subsample": 1.0,
            "colsample_bytree": rng.random(),
            "gamma": rng.random() * 1e-7,
            "tune_aucpr": rng.choice([curve] * 10 + [None, [None, 0.9]]),
        }

    return {
        "patients": patients,
        "admissions": admissions,
        "diagnoses_icd": with_duplicates(diagnoses),
        "labevents": [
            make_lab_event(labevent_id)
            for labevent_id in rng.sample(range(1, 1501), 1500)
        ],
        "lab_csv_lines": [
            line for file_id in range(1, 13) for line in make_csv_lines(file_id)
        ],
        "icustays": stays,
        "chartevents": with_duplicates(charts),
        "outputevents": with_duplicates(outputs),
        "inputevents": with_duplicates(inputs),
        "risk_scores": with_duplicates([make_risk_score() for _ in range(1200)]),
        "tuning_trials": [
            make_trial(trial_id) for trial_id in rng.sample(range(200), 200)
        ],
    }
