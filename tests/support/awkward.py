"""Generate small edge-case input tables that satisfy only the documented data contract.

All data is synthetic, including the deliberately malformed CSV and JSON.
Values are drawn from short lists so that ties, duplicates and boundary cases are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TODAY = date(2025, 6, 20)
USERS = [-3, 0, 1, 2, 3, 4, 5, 6, 7, 2**62]
BUSY_USER, UNLISTED_USER, IDLE_USER = 1, 7, 99

TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "null",
        "NULL",
        "\\N",
        "#hash",
        "a,b",
        'say "hi"',
        '""',
        '"',
        "back\\slash",
        'end\\"',
    ),
    *(
        "line\nbreak",
        "cr\r\nlf",
        "lone\rcr",
        "tab\t",
        "Übung",
        "ÜBUNG",
        "日本語",
        "😀 run",
        " ",
        "﻿mark",
    ),
    *("<b>&'</b>", "%s %d", "long " * 3000),
]
NAMES = [
    "Martial Arts",
    "MARTIAL ARTS",
    "martial arts ",
    "Run",
    "run",
    "Weights",
    "Run",
    "Martial Arts",
]
TYPES = [
    "pilates",
    "PILATES",
    "pilates ",
    "strength_training",
    "Strength_Training",
    "running",
    "trail",
    "ultra",
]
TYPES += ["loop_a", "into_loop", "orphan", "other", "unlisted", ""]
ZONES = [
    "Europe/London",
    "America/New_York",
    "Australia/Lord_Howe",
    "Asia/Kathmandu",
    "Pacific/Kiritimati",
    "UTC",
]
ZONES += [
    "EST",
    "Etc/GMT+12",
    "europe/london",
    "PST",
    "+02:00",
    "Nowhere/Land",
    "",
    "UTC,UTC",
]
TIMESTAMPS = [
    *(
        "2025-06-15 23:59:59.999999",
        "2025-06-16 00:00:00",
        "2025-06-12 23:59:59.5",
        "2025-06-13 00:00:00",
    ),
    *(
        "2025-06-20 22:00:00",
        "2025-06-20 23:00:00",
        "2025-06-20 23:00:00.000001",
        "2025-06-20 23:59:59.999999",
    ),
    *(
        "2025-06-21 00:00:00",
        "2025-06-21 03:45:00",
        "2025-06-23 00:00:00",
        "2026-02-01 10:00:00",
    ),
    *(
        "2025-03-30 01:30:00",
        "2024-10-27 01:30:00",
        "2025-03-09 02:30:00",
        "2024-11-03 01:30:00",
    ),
    *(
        "2024-12-30 08:00:00",
        "2024-03-31 23:59:59",
        "2024-04-01 00:00:00",
        "2025-06-09 00:00:00",
    ),
]
DAYS_BACK = [-3, -1, 0, 0, 0, 1, 6, 7, 28, 29, 30, 41, 42, 83, 84]
ERRORS = [
    "",
    "timed out",
    "400 Client Error: Bad Request",
    "waited 4000 ms",
    "500 after 401",
    "trace 14297",
]
ERRORS += [
    "409 Client Error: Conflict",
    "413 Request Entity Too Large",
    "422",
    "401 unauthorized",
    'a "b\\c"\n\té😀',
]

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_WHOLE = pa.int64()
_REAL = pa.float64()
_EXERCISE_SET_TYPE = pa.struct(
    {
        "category": _TEXT,
        "set_count": _WHOLE,
        "reps": _WHOLE,
        "volume_g": _REAL,
        "max_weight_g": _REAL,
    }
)
_TYPE_OVERRIDES = {
    "status_code": pa.int32(),
    "exercise_sets": pa.list_(_EXERCISE_SET_TYPE),
}


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write all input tables to ``output_dir`` and return its path."""
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "accounts": generator.accounts(),
        "daily_stats": generator.with_copies(generator.daily_stats()),
        "activities": generator.with_copies(generator.activities()),
        "activity_types": generator.activity_types(),
        "devices": generator.devices(),
        "gear": generator.gear(),
        "user_goals": generator.user_goals(),
        "export_files": generator.with_copies(generator.export_files()),
        "activity_pages": generator.with_copies(generator.activity_pages()),
        "api_calls": generator.with_copies(generator.api_calls()),
        "health_dumps": generator.with_copies(generator.health_dumps()),
        "workouts": generator.workouts(),
    }
    for name, rows in tables.items():
        columns = {
            column: pa.array([row[column] for row in rows], _TYPE_OVERRIDES.get(column))
            for column in rows[0]
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


class _EdgeCaseGenerator(random.Random):
    def maybe(self, *values):
        return None if self.random() < 0.15 else self.choice(values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + [self.choice(rows)] * 20
        self.shuffle(rows)
        return rows

    def user(self) -> int:
        return BUSY_USER if self.random() < 0.33 else self.choice(USERS)

    def day(self) -> date:
        return TODAY - timedelta(days=self.choice(DAYS_BACK))

    def moment(self) -> datetime:
        if self.random() < 0.3:
            return datetime.fromisoformat(self.choice(TIMESTAMPS))
        return datetime(2025, 6, 21) - timedelta(hours=6 * self.randrange(4 * 45))

    def arrival(self) -> datetime:
        return datetime(2025, 6, 20, 22) - timedelta(
            days=self.randrange(4), microseconds=self.choice([0, 0, 1])
        )

    def accounts(self) -> list[dict]:
        birth_dates = [
            date(1995, 6, 20),
            date(1995, 6, 21),
            date(1984, 2, 29),
            TODAY,
            date(2030, 1, 1),
            date(1920, 1, 1),
        ]
        user_ids = [user_id for user_id in USERS if user_id != UNLISTED_USER] + list(
            range(IDLE_USER, IDLE_USER + 15)
        )
        return [
            {
                "user_id": user_id,
                "full_name": self.maybe(*TEXTS),
                "unit_system": self.maybe("metric", "", " "),
                "time_zone": (
                    self.choice(ZONES[:2])
                    if user_id == BUSY_USER
                    else self.maybe(*ZONES)
                ),
                "birth_date": self.maybe(*birth_dates),
                "joined_on": self.choice(
                    [
                        date(2024, 4, 14),
                        date(2025, 6, 15),
                        date(2025, 6, 16),
                        date(2026, 1, 1),
                    ]
                ),
            }
            for user_id in user_ids
        ]

    def daily_stats(self) -> list[dict]:
        rows = []
        for user_id in USERS:
            start, stop = self.choice(
                [(-4, 100), (-4, 41), (42, 130), (0, 2), (-4, 500)]
            )
            for days_back in self.sample(
                range(start, stop), k=min(stop - start, 70) * 3 // 4
            ):
                row = {
                    "user_id": user_id,
                    "stat_date": TODAY - timedelta(days=days_back),
                    "vo2_max": (
                        self.maybe(40.1)
                        if user_id % 2
                        else self.maybe(44.125, 45.005, 0.145, 1e7)
                    ),
                    "body_fat": (
                        None
                        if user_id % 3 == 0
                        else self.choice([None] * 8 + [0.0, 21.35])
                    ),
                    "resting_heart_rate": self.maybe(48, 55, 61),
                    "youth_bonus": self.maybe(0.0, 0.1, -0.1, -2.675, 0.3),
                    "average_stress": self.maybe(-1, -1, 0, 31),
                    "sleep_score": self.maybe(0, 64, 77, 100),
                    "total_steps": self.maybe(0, 4999, 5000, 15000, 15001, 1234567),
                    "step_goal": self.maybe(0, 8000, 2000000),
                    "total_kilocalories": self.maybe(0, 2100),
                    "total_distance_m": self.maybe(0, 5, 1005, 8145),
                    "endurance_score": self.maybe(5000, 5001),
                    "threshold_heart_rate": self.choice([None] * 10 + [160, 171]),
                    "synced_at": self.arrival(),
                }
                rows.append(row)
        return rows

    def exercise_set(self) -> dict | None:
        fields = {
            "category": self.maybe("SQUAT", "squat", "ROW", ""),
            "set_count": self.maybe(0, 3),
            "reps": self.maybe(0, 12),
            "volume_g": self.maybe(0.0, 1500.5),
            "max_weight_g": self.maybe(0.0, 62500.0),
        }
        return self.maybe(fields)

    def activities(self) -> list[dict]:
        rows = []
        for activity_id in range(-2, 900):
            start_time = self.maybe(self.moment())
            week_start = (start_time or self.moment()).date()
            week_start = datetime.combine(
                week_start - timedelta(days=week_start.weekday()), datetime.min.time()
            )
            sync_delay = timedelta(
                hours=self.choice([5, 50, 100, 166, 240, 900]),
                microseconds=self.choice([-1, 0, 1]),
            )
            row = {
                "activity_id": activity_id,
                "user_id": self.user(),
                "start_time": start_time,
                "activity_name": self.maybe(self.choice(TEXTS), *NAMES),
                "activity_type": self.maybe(*TYPES),
                "duration_min": self.maybe(
                    0.0, 0.1, 0.25, 19.9, 20.1, 20.0, 33.35, 1440.0, 1e-7
                ),
                "vigorous_intensity_minutes": self.maybe(0, 0, 15, 45),
                "moderate_intensity_minutes": self.maybe(0, 20),
                "distance_m": self.maybe(0.0, 1005.0, 5000.0, 42195.5),
                "calories": self.maybe(0.0, -5.0, 310.0, 620.5),
                "average_hr": self.maybe(0.0, 131.0),
                **{f"hr_zone_{zone}_s": self.maybe(0, 0, 600) for zone in range(1, 6)},
                "total_sets": self.maybe(0, 3, 6),
                "total_reps": self.maybe(0, 12),
                "exercise_sets": self.maybe(
                    [self.exercise_set() for _ in range(self.randrange(4))]
                ),
                "gear_uuid": self.maybe(
                    *[f"g{i}" for i in range(20)], "G1", "", "gone"
                ),
                "device_id": self.maybe(*range(18)),
                "synced_at": min(week_start + sync_delay, self.arrival()),
            }
            rows.append(row)
        return rows

    def activity_types(self) -> list[dict]:
        parent_ids = {
            "running": None,
            "trail": 0,
            "ultra": 1,
            "pilates": 3,
            "orphan": 777,
            "loop_a": 6,
            "loop_b": 5,
        }
        parent_ids |= {
            "into_loop": 5,
            "other": None,
            **{f"level_{depth}": 8 + depth for depth in range(11)},
        }
        parent_ids |= {"strength_training": 19}
        return [
            {
                "type_id": type_id,
                "type_key": type_key,
                "parent_type_id": parent_id,
                "is_hidden": type_id % 3 == 0,
            }
            for type_id, (type_key, parent_id) in enumerate(parent_ids.items())
        ]

    def devices(self) -> list[dict]:
        return [
            {
                "device_id": device_id,
                "user_id": self.user(),
                **{
                    name: self.maybe(*TEXTS)
                    for name in (
                        "display_name",
                        "product_display_name",
                        "software_version",
                    )
                },
                "registered_at": self.arrival(),
            }
            for device_id in range(2, 24)
        ]

    def gear(self) -> list[dict]:
        return [
            {
                "gear_uuid": uuid,
                "user_id": self.user(),
                "display_name": self.maybe(*TEXTS),
                "gear_type": self.maybe("Shoes"),
                "gear_status_name": self.maybe("active", "active", "Active", "retired"),
                "created_at": self.arrival(),
            }
            for uuid in ["", "Z", "é", "～", "😀", *[f"g{i}" for i in range(25)]]
        ]

    def user_goals(self) -> list[dict]:
        return [
            {
                "goal_id": goal_id,
                "user_id": self.choice([self.user(), self.user(), IDLE_USER]),
                "goal_name": self.maybe(*TEXTS),
                "match_field": self.maybe(
                    "name", "name", "type", "type", "Name", "*", ""
                ),
                "match_text": self.maybe(*NAMES, *TYPES),
                "is_negated": self.random() < 0.4,
                "measure_kind": self.choice(
                    [
                        "sessions",
                        "minutes",
                        "vigorous_minutes",
                        "kilometers",
                        "Sessions",
                    ]
                ),
                "weekly_target": self.maybe(0.0, 3.0, 0.5, 160.0, -4.0),
                "starts_on": self.day(),
                "ends_on": self.choice([None, None, self.day()]),
            }
            for goal_id in range(400)
        ]

    def csv_file(self, column_values: dict[str, list[str]], header: list[str]) -> str:
        def format_field(text: str) -> str:
            needs_quotes = any(char in text for char in ',"\r\n') or self.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        records = [
            [self.choice(column_values[name] * 3 + [""]) for name in header]
            for _ in range(self.choice([0, 2, 14]))
        ]
        lines = [",".join(map(format_field, record)) for record in [header, *records]]
        if self.random() < 0.08:
            malformed_text = self.choice(
                ['a"b', '"open', '"a"b', '"a" ', "," * 9, " ", '"x"\r"y"']
            )
            lines.insert(
                self.randrange(len(lines) + 1),
                malformed_text + "," * self.choice([0, len(header) - 1]),
            )
        if self.random() < 0.3:
            lines.insert(self.randrange(len(lines) + 1), "")
        newline = self.choice(["\n", "\r\n"])
        return (
            newline * self.randrange(3)
            if self.random() < 0.02
            else newline.join(lines) + self.choice(["", newline])
        )

    def export_files(self) -> list[dict]:
        integers = ["0", "7", "-12", "+5", "007"]
        floats = ["1.5", "-.5", "2.", "1e3", "44"]
        invalid_numbers = ["--", "n/a", " 1", "1,5", "NaN", "0x10", "1d", "٣"]
        dates = [str(self.day()) for _ in range(12)]
        daily_values = {
            "Date": [*dates, "2025-02-30", "2025-6-1", "2025-06-01 "],
            "Extra": TEXTS[:9],
        }
        daily_values |= {
            name: floats * 4 + invalid_numbers
            for name in ("VO2Max", "BodyFat", "YouthBonus")
        }
        daily_values |= {
            name: integers * 4 + invalid_numbers + ["1.5"]
            for name in ("RestingHeartRate", "AverageStress")
        }
        daily_values |= {
            "SleepScore": ["70"],
            "TotalSteps": ["8000", "9" * 20],
            "date": dates,
        }
        timestamps = [f"{self.moment():%Y-%m-%d %H:%M:%S}" for _ in range(20)]
        activity_values = {
            "ActivityId": integers,
            "ActivityName": NAMES * 3 + TEXTS,
            "ActivityType": TYPES,
        }
        activity_values |= {
            "StartTime": [
                *timestamps,
                "2025-06-17",
                "2025-06-17T10:00:00",
                "2025-06-31 10:00:00",
                "--",
            ]
        }
        activity_values |= {
            "DurationMin": ["30.5", "20", "--"],
            "VigorousIntensityMinutes": ["0", "45", "n/a"],
        }
        activity_values |= {"Distance (m)": floats}
        freeform_values = {
            "Zone": integers,
            "zone": [*integers, "9" * 19],
            "Zone_2": ["TRUE", "false"],
            "": dates,
            "_": floats,
        }
        freeform_values |= {
            "a.b": [*dates, "2025-06-01T23:59:59"],
            "a_b": [*timestamps, "2025-06-01 24:00:00"],
            "user_id": integers,
        }
        freeform_values |= {
            'Größe "x", (cm)\n': [*integers, " 7"],
            "Fat %": TEXTS,
            "`;\t": [*dates, "2025-02-29"],
        }
        rows = []
        for user_id in [*USERS, *range(100, 112)]:
            for run in range(self.choice([1, 2, 4])):
                files = {"sync.log": 'not "csv', "NOTES.CSV": '"'}
                for name, columns in (
                    ("daily_stats.csv", daily_values),
                    ("activities.csv", activity_values),
                ):
                    files[name] = self.csv_file(
                        columns,
                        self.sample(list(columns), len(columns) - self.randrange(2)),
                    )
                for name in self.sample(
                    ["heart.zones.csv", "Daily_Stats.csv", ".csv", "my table=1%.csv"], 2
                ):
                    files[name] = self.csv_file(
                        freeform_values,
                        self.choices(list(freeform_values), k=self.randrange(1, 7)),
                    )
                exported_at = datetime(2025, 6, 20, 22) - timedelta(hours=13 * run)
                rows += [
                    {
                        "user_id": user_id,
                        "exported_at": exported_at,
                        "file_name": name,
                        "file_text": files[name],
                    }
                    for name in self.sample(list(files), self.choice([1, 4, 6, 6]))
                ]
        return rows

    def sparse(self, **fields) -> dict:
        """Return ``fields`` with random entries dropped or set to null."""
        return {
            name: self.maybe(value)
            for name, value in fields.items()
            if self.random() < 0.88
        }

    def several(self, factory, max_items: int = 3) -> list:
        return [self.maybe(factory()) for _ in range(self.randrange(max_items + 1))]

    def json_text(self, value) -> str | None:
        text = json.dumps(
            value, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        if self.random() < 0.8:
            return text
        return self.choice(
            [
                None,
                "",
                text[:-1],
                text[: len(text) // 2],
                text + "x",
                text * 2,
                "{}",
                "[]",
                " {} ",
            ]
        )

    def fetched_activity(self) -> dict:
        start_time = self.choice(
            [
                f"{self.moment():%Y-%m-%d %H:%M:%S}",
                "2025-06-01T08:00:00",
                "",
                "2025-02-30 08:00:00",
            ]
        )
        return self.sparse(
            activityId=self.choice([0, *range(860, 930)]),
            activityName=self.choice(NAMES + TEXTS[:-1]),
            startTimeLocal=start_time,
            activityType=self.sparse(
                typeId=1, typeKey=self.choice(TYPES), parentTypeId=self.choice([0, 5])
            ),
            duration=self.choice([0, 1800, 1638.66]),
            distance=self.choice([0, 5e3, 1e-3]),
            calories=self.choice([310, 99.5]),
            averageHR=130,
            vigorousIntensityMinutes=self.choice([0, 20]),
            moderateIntensityMinutes=4,
            summarizedExerciseSets=self.several(
                lambda: self.sparse(category="ROW", sets=3, reps=8, volume=1.5)
            ),
            unknown={"activityId": 5},
        )

    def activity_pages(self) -> list[dict]:
        return [
            {
                "page_id": page_id,
                "user_id": self.user(),
                "fetched_at": self.arrival(),
                "body": self.json_text(
                    self.several(self.fetched_activity, 14)
                    if page_id % 9
                    else {"activityId": 861}
                ),
            }
            for page_id in range(50)
        ]

    def weigh_in(self) -> dict:
        timestamps = [
            0,
            "",
            1750000000999,
            -1,
            "2025-06-01T07:08:09",
            "2025-06-01T23:59:59.250+02:00",
            "soon",
            "17500",
        ]
        return self.sparse(
            **{
                name: self.choice([0, "", "0", "k-7", 900000206656])
                for name in self.sample(["samplePk", "pk"], 1)
            },
            uuid=self.choice(["", "abc"]),
            weight=self.choice(
                [0, 29.99, 30, 300, 300.5, 1000, 1000.5, 80950, 80949.0]
            ),
            weightValue=self.choice([70.25, 300000]),
            unitKey=self.choice(["kg", " LBS\t", "st", "", " "]),
            calendarDate=str(self.day()),
            **{
                name: self.choice(timestamps)
                for name in self.sample(["timestampGMT", "timestamp", "date"], 2)
            },
        )

    def pressure_summary(self) -> dict:
        def make_measurement() -> dict:
            return self.sparse(
                version=self.randrange(9),
                systolic=self.choice([0, 49, 50, 120, 300, 301]),
                diastolic=self.choice([0, 29, 30, 80, 200, 201]),
                pulse=self.choice([0, 29, 30, 250, 251]),
                measurementTimestampLocal=self.choice(
                    ["2025-06-01T07:00:00.0", "", "Today", "no date"]
                ),
                notes=self.choice(TEXTS[:-1]),
            )

        return self.sparse(
            startDate=self.choice(["2025-06-02", ""]),
            measurements=self.several(make_measurement),
        )

    def payload(self, endpoint: str):
        base_value = self.randrange(200)

        def make_training_plan() -> dict:
            category = self.choice(["FBT_ADAPTIVE", "fbt_adaptive", "PHASED"])
            return self.sparse(
                trainingPlanId=self.randrange(4),
                name=self.choice(TEXTS),
                trainingPlanCategory=category,
            )

        if endpoint == "body_battery":
            dates = [str(self.day()), str(self.day()), "2025-02-30", "2025-6-1"]
            return self.several(
                lambda: self.sparse(
                    charged=self.randrange(90),
                    drained=base_value,
                    date=self.choice(dates),
                )
            )
        hr_samples = self.several(
            lambda: [
                self.choice([-1, 0, 1741487399999, 1741487400000]),
                self.maybe(base_value, 60),
            ],
            5,
        )
        steps = self.choice([0, 4999, 5000, 15000, 15001, 1234567])
        fields_by_endpoint = {
            "user_summary": {
                "totalSteps": steps,
                "totalKilocalories": base_value * 20,
                "totalDistanceMeters": 5 * base_value,
            },
            "hydration": {
                "valueInML": self.choice([0, 0.5, 12, 1200.9]),
                "goalInML": self.choice([0, -1, 2400]),
            },
            "heart_rates": {
                "restingHeartRate": base_value,
                "maxHeartRate": 180,
                "heartRateValues": hr_samples,
            },
            "stress": {
                "avgStressLevel": self.choice([-1, 31]),
                "maxStressLevel": base_value,
            },
            "max_metrics": {"vo2Max": self.choice([40.1, 45])},
            "sleep": {
                "dailySleepDTO": self.sparse(
                    sleepTimeSeconds=180 * base_value,
                    deepSleepSeconds=540,
                    sleepScore=77,
                )
            },
            "hrv": {
                "lastNightAvg": base_value,
                "status": self.choice(TEXTS),
                "Status": "other key",
            },
            "weigh_ins": {"dateWeightList": self.several(self.weigh_in)},
            "blood_pressure": {
                "measurementSummaries": self.several(self.pressure_summary)
            },
            "training_plans": {"trainingPlanList": self.several(make_training_plan, 5)},
            "device_settings": {
                "timeFormat": self.choice(["24h", ""]),
                "alarmCount": base_value,
            },
            "device_solar": {"solarMinutes": base_value},
        }
        return self.sparse(**fields_by_endpoint.get(endpoint, {"uploadStatus": "done"}))

    def api_calls(self) -> list[dict]:
        endpoints = [
            "user_summary",
            "user_summary",
            "hydration",
            "heart_rates",
            "stress",
            "max_metrics",
            "sleep",
        ]
        endpoints += [
            "hrv",
            "body_battery",
            "weigh_ins",
            "blood_pressure",
            "training_plans",
            "device_settings",
        ]
        endpoints += ["device_solar", "upload_activity"]
        rows = []
        for call_id in range(2400):
            endpoint = self.choice(
                endpoints
                if call_id % 50
                else ["Sleep", "", "a/b=c", "null", "007", "x" * 300]
            )
            row = {
                "call_id": call_id,
                "user_id": self.user(),
                "endpoint": endpoint,
                "calendar_date": self.maybe(self.day(), TODAY),
                "device_id": self.maybe(*range(18)),
                "plan_id": self.choice([None, None, 0, 1, 9]),
                "called_at": self.arrival(),
                "status_code": self.maybe(200, 400, 401, 403, 409, 429, 500, 599, 600),
                "error_text": self.choice(ERRORS) if self.random() < 0.2 else None,
                "payload": self.json_text(self.payload(endpoint)),
            }
            rows.append(row)
        return rows

    def dump_entry(self, family: str) -> dict:
        def make_sample() -> dict:
            numeric_fields = (
                "weight",
                "bmi",
                "bodyFat",
                "bodyWater",
                "boneMass",
                "muscleMass",
            )
            values = {
                name: self.choice([0, 24.8, 59, 80949.0]) for name in numeric_fields
            }
            return self.sparse(
                timestampGMT=self.choice([0, 1750000000123, 1740000000000]), **values
            )

        def make_component() -> dict | None:
            measurement_date = self.choice([str(self.day()), "2025-02-30", ""])
            fields = self.sparse(
                value=self.choice([59, 1.5]),
                targetValue=2,
                potentialAge=30.5,
                priority=1,
            )
            return self.maybe(
                fields
                | self.sparse(
                    stale=self.random() < 0.5, lastMeasurementDate=measurement_date
                )
            )

        if family == "body_comp":
            return self.sparse(
                startDate="2025-06-01", dateWeightList=self.several(make_sample)
            )
        return self.sparse(
            chronologicalAge=35,
            fitnessAge=self.choice([35, 32.612, 40.25, self.random()]),
            achievableFitnessAge=self.choice([30, 36.00005]),
            lastUpdated=self.choice(
                [
                    f"{self.day()}T00:00:00.{self.randrange(2)}",
                    "never",
                    "2025-02-30T00:00:00.0",
                ]
            ),
            components={
                name: make_component()
                for name in self.sample(["rhr", "RHR", "a.b", "", "é", "😀", "～"], 3)
            },
        )

    def health_dumps(self) -> list[dict]:
        families = ["body_comp", "fitness_age"] * 4 + [
            "Body_Comp",
            "x_2025-01-01",
            "",
            "line\nbreak",
            "a.b",
        ]
        rows = []
        for dump_id in range(70):
            entries = {
                "profile": {"name": "made up"},
                "body_comp_2025-02-30": {},
                "fitness_age_2025-6-1": {},
            }
            for family in self.choices(families, k=12):
                entries[f"{family}_{self.day()}"] = self.maybe(self.dump_entry(family))
            body = self.json_text(entries)
            rows.append(
                {
                    "dump_id": dump_id,
                    "user_id": self.user(),
                    "dumped_at": self.arrival(),
                    "body": body,
                }
            )
        return rows

    def step(self, depth: int) -> dict:
        if depth < 5 and self.random() < 0.4:
            child_steps = self.several(lambda: self.step(depth + 1))
            return self.sparse(
                stepId=1,
                stepType="repeat",
                numberOfIterations=self.randrange(4),
                workoutSteps=child_steps,
            )
        return self.sparse(
            stepId=2**60,
            stepType=self.choice(["interval", "Repeat"]),
            endCondition=self.choice(["time", "distance", "lap_button"]),
            endConditionValue=self.choice([0, 400]),
            target={
                "stepId": None,
                "childStepId": 3,
                "zones": [[{"stepId": 4, "low": 0.10}]],
            },
            note='keep "stepId": 5, {as} it [is]\\',
        )

    def workouts(self) -> list[dict]:
        def make_workout() -> dict:
            segments = self.several(
                lambda: self.sparse(
                    stepId=7, workoutSteps=self.several(lambda: self.step(1))
                )
            )
            return self.sparse(
                workoutId=1,
                ownerId=2,
                workoutName=self.choice(TEXTS),
                createdDate="2025-01-01T00:00:00.0",
                stepId=9,
                author={
                    "ownerId": 2,
                    "stepId": 8,
                    "workoutSegments": [{"stepId": 6}],
                    "rating": 1e-7,
                },
                workoutSegments=segments,
            )

        return [
            {
                "workout_id": i,
                "user_id": self.user(),
                "body": self.json_text(make_workout()),
            }
            for i in range(80)
        ]
