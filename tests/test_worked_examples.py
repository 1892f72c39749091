"""Test plans on small synthetic inputs against expected results calculated by hand, independently of any code."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from pulsemart.plans.catalog import PLANS
from pulsemart.sources.tables import SCHEMAS
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    NOW,
    make_arrow_table,
    append_stream_file,
    get_run_timestamp,
    staged,
)


def june(day: int) -> date:
    return date(2025, 6, day)


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 6, day, hour, minute)


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def make_api_call(
    endpoint: str, response: object, calendar_date: date | None = None, **extra_fields
) -> dict:
    payload = (
        response
        if response is None or isinstance(response, str)
        else json.dumps(response)
    )
    return {
        "endpoint": endpoint,
        "payload": payload,
        "calendar_date": calendar_date,
        **extra_fields,
    }


def make_exercise_sets(*rows: tuple) -> list[dict]:
    return make_rows("category set_count reps volume_g max_weight_g", *rows)


def make_fitness_age_dump(**entries_by_day: dict) -> dict:
    return {
        "body": json.dumps(
            {
                f"fitness_age_2025-06-{day_key[1:]}": entry
                for day_key, entry in entries_by_day.items()
            }
        )
    }


WEIGH_INS = [
    make_api_call(
        "weigh_ins", {"dateWeightList": [{"weight": 20, "unitKey": "st"}]}, june(2)
    ),
    make_api_call(
        "weigh_ins",
        {
            "dateWeightList": [
                {
                    "samplePk": 0,
                    "id": 7,
                    "weight": 80950,
                    "timestampGMT": 3_723_000,
                    "calendarDate": "2025-06-01",
                },
                None,
                {
                    "uuid": "u",
                    "weightValue": 150.25,
                    "unitKey": " LBS",
                    "timestamp": "2025-06-02T07:08:09+02:00",
                },
                {"date": "soon"},
            ]
        },
        june(2),
    ),
]
BLOOD_PRESSURE_FIELDS = (
    "version systolic diastolic pulse measurementTimestampLocal notes"
)
BLOOD_PRESSURE_CALLS = [
    make_api_call(
        "blood_pressure",
        {
            "measurementSummaries": [
                {"startDate": "2025-06-02", "measurements": readings}
            ]
        },
    )
    for readings in (
        make_rows(
            BLOOD_PRESSURE_FIELDS,
            (1, 120, 80, 60, "2025-06-01T07:00:00", "calm"),
            (2, 130, 85),
        ),
        make_rows(BLOOD_PRESSURE_FIELDS, (1, 0, 80), (2, 301, 200, 0), (None, 50, 29)),
    )
]
GEAR_TABLES = {
    "gear": make_rows(
        "gear_uuid display_name created_at",
        ("b", None, at(1)),
        ("a", "Shoes", at(1)),
        ("c", "", at(2)),
        ("d", "D", at(3)),
    ),
    "activities": make_rows(
        "activity_id user_id gear_uuid start_time duration_min distance_m activity_name",
        (1, 1, "a", at(5, 8), 1440.0, 1500.0, "Hike"),
        (1, 1, "a", at(5, 8), 1440.0, 1500.0, "Hike"),
        (2, 2, "a", at(4, 9), 60.51, None, None),
        (3, 1, "a", None, None, 250.0, "Lost"),
    ),
}
STRENGTH_ACTIVITIES = make_rows(
    "user_id start_time activity_type total_sets total_reps exercise_sets",
    (1, at(3), "running", 2, None, None),
    (
        1,
        at(2),
        "Indoor_TRAINING",
        5,
        41,
        make_exercise_sets(("ROW", 3, 30, 1500.0, 50.0), ("ROW", 2, 10, None, 70.0)),
    ),
    (1, at(1), "strength", 1, None, make_exercise_sets(("ROW", 1), (None,))),
    (2, None, "strength", None, None, []),
)
TYPE_TREE = {
    "activity_types": make_rows(
        "type_id type_key parent_type_id",
        (1, "all", None),
        (2, "run", 1),
        (3, "trail", 2),
        (4, "a", 5),
        (5, "b", 4),
    ),
    "activities": make_rows(
        "user_id start_time activity_type duration_min distance_m",
        (1, at(13), "TRAIL", 10.0, 100.0),
        (1, at(13, 9), "trail", None, 0.0),
        (2, at(20, 23, 59), "run", 1.5, None),
        (2, at(20), None, 2.0, 7.0),
        (1, at(12, 23, 59), "all", 5.0, 1.0),
    ),
}
DAILY_STATS_ROWS = make_rows(
    "stat_date total_steps step_goal total_distance_m average_stress resting_heart_rate threshold_heart_rate",
    (date(2025, 5, 22), None, None, None, None, 70, 150),
    (june(13), 100, 0, None, -1, 60, 160),
    (june(14), 15_001, 0, 1005, 20, 61, None),
    (june(19), 1_250, None, None, None, 58, 157),
    (june(19), 1_250, None, None, None, 58, 157),
    (june(21), 9, None, None, None, None, 170),
)
INTENSITY_ACTIVITIES = make_rows(
    "start_time duration_min vigorous_intensity_minutes moderate_intensity_minutes hr_zone_1_s hr_zone_3_s",
    (at(2, 8), 10.0, 5, None, 30, 0),
    (at(2, 18), 20.005, 7, 1, None, 60),
    (at(8, 23, 59), None, 0, 2, 30, None),
    (at(16), 3.0, None, None, None, 120),
)
GOAL_COLUMNS = "goal_id match_field match_text is_negated measure_kind weekly_target starts_on ends_on"
CUSTOM_GOALS = make_rows(
    GOAL_COLUMNS,
    (1, "name", "ULTRA", True, "minutes", 10.2, june(1), None),
    (2, "name", "walk", True, "sessions", 0.0, june(20), june(20)),
    (3, None, None, True, "sessions", 3.0, june(1), june(25)),
    (4, "name", "walk", False, "minutes", 1.0, june(21), None),
    (5, "name", "walk", False, "minutes", 1.0, june(1), june(19)),
)
FITNESS_COMPONENTS = {
    "rhr": {"priority": 1},
    "bmi": {"priority": 1, "value": 25, "targetValue": 22, "potentialAge": 30.5},
    "a": {},
}
FIRST_UPDATE = "2025-06-01T00:00:00.0"
SECOND_UPDATE = "2025-06-03T00:00:00.0"
FITNESS_AGE_DUMPS = [
    make_fitness_age_dump(
        d01={"fitnessAge": 99}, d04={"fitnessAge": 9, "achievableFitnessAge": 1}
    ),
    make_fitness_age_dump(
        d01={
            "chronologicalAge": 40,
            "fitnessAge": 35,
            "achievableFitnessAge": 30,
            "lastUpdated": FIRST_UPDATE,
        },
        d02={"fitnessAge": 34, "lastUpdated": FIRST_UPDATE},
        d03={
            "fitnessAge": 33,
            "achievableFitnessAge": 30,
            "lastUpdated": SECOND_UPDATE,
            "components": FITNESS_COMPONENTS,
        },
        d04={"lastUpdated": "never"},
    ),
]
HOUR_MS = 3_600_000
HEART_RATE_SERIES = [[0, 1], [0, 60], [HOUR_MS - 1, 65], [-1, 70], [9, None]]

# Maps each plan name to (input tables, complete expected output).
EXAMPLES = {
    "latest_hrv_lookback": (
        {
            "accounts": make_rows("user_id", (1,), (2,), (3,)),
            "api_calls": [
                make_api_call("hrv", {"lastNightAvg": 40}, june(18)),
                make_api_call("hrv", {"lastNightAvg": 44, "status": "LOW"}, june(18)),
                make_api_call("hrv", '{"cut', june(19)),
                make_api_call("hrv", {}, june(20), error_text=""),
                make_api_call("hrv", {}, june(21)),
                make_api_call("hrv", {}, date(2025, 5, 22), user_id=2),
                make_api_call("hrv", {}, date(2025, 5, 21), user_id=3),
            ],
        },
        [
            (1, june(18), 2, 44, "LOW"),
            (2, date(2025, 5, 22), 29, None, None),
            (3, None, None, None, None),
        ],
    ),
    "daily_goal_banner": (
        {
            "api_calls": [
                make_api_call(
                    "user_summary",
                    {"totalSteps": 15_000, "totalKilocalories": 2100},
                    june(1),
                ),
                make_api_call(
                    "hydration", {"valueInML": 1260.9, "goalInML": 2400}, june(1)
                ),
                make_api_call("user_summary", {"other": 1}, june(2)),
                make_api_call("hydration", {"valueInML": 1200}, june(2)),
                make_api_call("user_summary", {}, june(3)),
                make_api_call("user_summary", '{"totalSteps":5}],"x":[1', june(4)),
            ]
        },
        [
            (
                1,
                june(1),
                15_000,
                2100,
                "mid",
                1260,
                53,
                None,
                "15,000 steps | 2100 kcal | 1260ml water (53% of goal)",
            ),
            (
                1,
                june(2),
                0,
                0,
                "low",
                1200,
                None,
                5.0,
                "0 steps | 0 kcal | 1200ml water (5.0 cups)",
            ),
        ],
    ),
    "training_plan_routing": (
        {
            "api_calls": [
                make_api_call(
                    "training_plans", {"trainingPlanList": plans}, plan_id=requested_id
                )
                for plans in [
                    make_rows(
                        "trainingPlanId name trainingPlanCategory",
                        (5, "Base", "FBT_ADAPTIVE"),
                        (6,),
                        (),
                    )
                ]
                for requested_id in (5, None, 9)
            ]
            + [make_api_call("training_plans", {})]
        },
        [
            (1, 1, "found", 5, "Base", "FBT_ADAPTIVE", "adaptive"),
            (2, 1, "most_recent", 6, "6", None, "standard"),
            (3, 1, "not_listed", 9, "Plan 9", None, "standard"),
        ],
    ),
    "body_battery_daily": (
        {
            "api_calls": [
                make_api_call(
                    "body_battery", make_rows("date charged drained", *daily_rows)
                )
                for daily_rows in (
                    [
                        ("2025-06-01", 50, 40),
                        ("2025-06-02", 9, 9),
                        ("2025-06-31", 1, 1),
                    ],
                    [
                        ("2025-06-02", 5),
                        ("2025-06-07", 0, 0),
                        ("2025-06-07", 10, 14),
                        ("2025-06-08", 3, 2),
                    ],
                )
            ]
        },
        [
            (1, june(1), 50, 40, 10, 1, 10, 1),
            (1, june(2), 5, None, None, 2, 10, 1),
            (1, june(7), 10, 14, -4, 1, 6, 2),
            (1, june(8), 3, 2, 1, 1, -3, 2),
        ],
    ),
    "intraday_heart_rate": (
        {
            "api_calls": [
                make_api_call(
                    "heart_rates",
                    {"heartRateValues": [[5, 99]], "restingHeartRate": 50},
                    june(1),
                ),
                make_api_call(
                    "heart_rates", {"heartRateValues": HEART_RATE_SERIES}, june(1)
                ),
                make_api_call(
                    "heart_rates",
                    {"heartRateValues": [], "restingHeartRate": 55},
                    june(1),
                ),
                make_api_call(
                    "heart_rates",
                    {
                        "heartRateValues": [
                            [1, "60"],
                            [2, 60.5],
                            [3, 4, 5],
                            7,
                            [4, True],
                        ]
                    },
                    june(2),
                ),
                make_api_call(
                    "heart_rates",
                    {
                        "heartRateValues": [{"a": 1}, [HOUR_MS, 61]],
                        "restingHeartRate": 52,
                    },
                    june(3),
                ),
            ]
        },
        [
            (1, june(1), datetime(1970, 1, 1), 55, 2, 60, 62.5, 65),
            (1, june(1), datetime(1969, 12, 31, 23), 55, 1, 70, 70.0, 70),
            (1, june(2), None, None, 0, None, None, None),
            (1, june(3), datetime(1970, 1, 1, 1), 52, 1, 61, 61.0, 61),
        ],
    ),
    "call_error_classes": (
        {
            "api_calls": make_rows(
                "endpoint status_code error_text",
                ("hrv", 500, "id 14012"),
                ("hrv", None, "400 bad request"),
                ("hrv", 400, ""),
                ("hrv", 404, None),
                ("upload_activity", 500, "409 Client Error: Conflict"),
                ("upload_activity", None, "429 Too Many Requests, 401"),
            )
        },
        [
            (1, 1, "hrv", "401"),
            (2, 1, "hrv", "other"),
            (3, 1, "hrv", "400"),
            (5, 1, "upload_activity", "other"),
            (6, 1, "upload_activity", "429"),
        ],
    ),
    "unanswered_requests": (
        {
            "api_calls": [
                make_api_call("hrv", '{"cut', june(1)),
                make_api_call("hrv", None, june(1), error_text="429"),
                make_api_call("hrv", None, june(2), error_text="500"),
                make_api_call("hrv", None, june(2)),
                make_api_call("sleep", "", june(2)),
                make_api_call("upload_activity", None, error_text="500"),
            ]
        },
        [
            (1, "hrv", None, None, june(1), 2, NOW, "429", "wait"),
            (1, "sleep", None, None, june(2), 1, NOW, "malformed", "retry"),
        ],
    ),
    "weigh_ins_normalized": (
        {"api_calls": WEIGH_INS},
        [
            (1, june(2), 1, "7", 81.0, "kg", june(1), "01:02:03"),
            (1, june(2), 2, "u", 150.25, " LBS", june(2), "07:08:09"),
            (1, june(2), 3, None, None, "kg", june(2), "Unknown time"),
        ],
    ),
    "weigh_in_validation": (
        {"api_calls": WEIGH_INS},
        [
            (1, 1, 1, 20.0, "st", False, ["weight_out_of_range", "unit_unknown"]),
            (2, 1, 1, 80.95, "kg", True, []),
            (2, 2, 1, 150.25, "lbs", True, []),
            (2, 3, 1, None, "kg", False, ["weight_missing"]),
        ],
    ),
    "blood_pressure_readings": (
        {"api_calls": BLOOD_PRESSURE_CALLS},
        [
            (
                1,
                1,
                "2025-06-01",
                120,
                80,
                60,
                "120/80 pulse 60 at 2025-06-01T07:00:00 (calm)",
            ),
            (1, 2, "2025-06-02", 301, 200, 0, "301/200"),
        ],
    ),
    "blood_pressure_validation": (
        {"api_calls": BLOOD_PRESSURE_CALLS},
        [
            (1, 1, 1, 1, 120, 80, 60, True, []),
            (1, 2, 1, 2, 130, 85, None, True, []),
            (2, 1, 1, 1, 0, 80, None, False, ["systolic"]),
            (2, 2, 1, 2, 301, 200, 0, False, ["systolic", "pulse"]),
            (2, 3, 1, None, 50, 29, None, False, ["id_missing", "diastolic"]),
        ],
    ),
    "gear_usage": (
        GEAR_TABLES,
        [("a", 1, "Shoes", 3, 90_030, "25:00:30", at(4, 9), at(5, 8))]
        + [
            (uuid, 1, name, 0, 0, "0:00:00", None, None)
            for uuid, name in (("b", "Unknown"), ("c", ""), ("d", "D"))
        ],
    ),
    "gear_stats_first_three": (
        GEAR_TABLES,
        [
            (1, 1, "a", "Shoes", 3, 1.75, 1),
            (1, 2, "b", "Unknown", 0, 0.0, None),
            (1, 3, "c", "", 0, 0.0, None),
        ],
    ),
    "gear_activity_log": (
        GEAR_TABLES,
        [
            ("a", 1, 3, "Unknown | Lost", "0:00:00", "0:00:00"),
            ("a", 2, 2, "2025-06-04 09:00:00", "1:00:30", "1:00:30"),
            ("a", 3, 1, "2025-06-05 08:00:00 | Hike", "24:00:00", "25:00:30"),
        ],
    ),
    "device_details": (
        {
            "devices": make_rows(
                "device_id display_name", (1, "Watch"), (2, None), (3, "Old")
            ),
            "activities": make_rows(
                "device_id start_time", (1, at(4)), (1, at(5)), (2, at(5))
            ),
            "api_calls": [
                make_api_call(
                    "device_settings",
                    {"timeFormat": "12h", "alarmCount": 2},
                    device_id=1,
                ),
                make_api_call(
                    "device_settings", {"timeFormat": "24h"}, device_id=1, user_id=9
                ),
                make_api_call(
                    "device_solar", {"solarMinutes": 30}, june(20), device_id=2
                ),
                make_api_call(
                    "device_solar", {"solarMinutes": 99}, june(19), device_id=2
                ),
            ],
        },
        [
            (1, 1, "Watch", "24h", None, None, at(5), False),
            (2, 1, "Device 2", None, None, 30, at(5), True),
            (3, 1, "Old", None, None, None, None, False),
        ],
    ),
    "latest_strength_sets": (
        {"activities": STRENGTH_ACTIVITIES},
        [
            (1, 1, 2, 2, "ROW", 3, 30, 50.0),
            (1, 2, 2, 2, "ROW", 2, 10, 70.0),
            (2, 0, 4, 1, None, None, None, None),
        ],
    ),
    "exercise_set_summary": (
        {"activities": STRENGTH_ACTIVITIES},
        [(1, "ROW", 2, 6, 40, 1.5, 0.07, at(2)), (1, None, 1, 0, 0, 0.0, None, at(1))],
    ),
    "exercise_set_mismatches": (
        {"activities": STRENGTH_ACTIVITIES},
        [(1, 1, 2, 0, None, 0, True, False), (2, 1, 5, 5, 41, 40, False, True)],
    ),
    "activity_type_rollup": (
        TYPE_TREE,
        [
            (1, "all", "all", 0, 1, 4, 16.5, 2),
            (2, "run", "all", 1, 1, 3, 11.5, 2),
            (3, "trail", "all", 2, 2, 2, 10.0, 1),
            (4, "a", None, None, 0, 0, 0.0, 0),
            (5, "b", None, None, 0, 0, 0.0, 0),
        ],
    ),
    "daily_totals_by_parent_type": (
        TYPE_TREE,
        [
            (1, june(13), "run", 2, 600.0, 100.0),
            (2, june(20), "all", 1, 90.0, 0.0),
            (2, june(20), "unknown", 1, 120.0, 7.0),
        ],
    ),
    "progress_summary": (
        TYPE_TREE,
        [
            (1, False, "trail", 2, 100.0, 50.0, 0.0, 100.0, 10.0, 10.0, 10.0, 10.0),
            (1, True, None, 2, 100.0, 50.0, 0.0, 100.0, 10.0, 10.0, 10.0, 10.0),
            (2, False, "run", 1, None, None, None, None, 1.5, 1.5, 1.5, 1.5),
            (2, False, None, 1, 7.0, 7.0, 7.0, 7.0, 2.0, 2.0, 2.0, 2.0),
            (2, True, None, 2, 7.0, 7.0, 7.0, 7.0, 3.5, 1.75, 1.5, 2.0),
        ],
    ),
    "personal_records": (
        {
            "activities": make_rows(
                "start_time activity_type distance_m calories",
                (at(3), "run", 9.0, 0.0),
                (at(2), "RUN", 9.0, None),
                (at(1), "run", 4.0, 300.0),
                (at(4), "run", 8.0, 200.0),
                (None, "run", 99.0, None),
            )
        },
        [
            (1, "run", "distance", 9.0, 2, at(2), 4.0),
            (1, "run", "calories", 300.0, 3, at(1), None),
        ],
    ),
    "overlapping_recordings": (
        {
            "activities": make_rows(
                "activity_id start_time duration_min device_id",
                (4, at(1, 23, 30), 60.0, 1),
                (4, at(1, 23, 30), 60.0, 1),
                (2, at(1, 23, 40), 5.0, None),
                (3, at(2, 0, 20), 60.0, 2),
                (5, at(2, 1, 20), 10.0, 1),
                (6, at(2, 1, 25), 0.01, 1),
            )
        },
        [(1, at(1, 23, 30), 3, 2, 7500, 6600, 900, 3)],
    ),
    "heart_rate_zone_shares": (
        {"activities": INTENSITY_ACTIVITIES},
        [
            (1, june(1), 1, 60, 2, 0.25),
            (1, june(1), 3, 180, 2, 0.75),
            *[(1, june(1), zone, 0, 0, 0.0) for zone in (2, 4, 5)],
        ],
    ),
    "weekly_intensity_minutes": (
        {"activities": INTENSITY_ACTIVITIES},
        [
            (1, june(2), 3, 12, 3, 1),
            (1, june(9), 0, 0, 0, 0),
            (1, june(16), 0, 0, 1, 0),
        ],
    ),
    "seven_day_trend": (
        {"daily_stats": DAILY_STATS_ROWS},
        [
            (1, june(19), 1, 1_250, "1,250", 0, 0.0, 10_000, 13, "low"),
            (1, june(14), 2, 15_001, "15,001", 0, 1.01, 0, 0, "high"),
        ],
    ),
    "weekly_wellness_rollup": (
        {"daily_stats": DAILY_STATS_ROWS},
        [
            (1, date(2025, 5, 19), 1, 0, None, None, None, None, None, None),
            (1, june(9), 2, 2, 15_101, 7550.5, 1005, 20.0, None, None),
            (1, june(16), 1, 1, 1_250, 1250.0, None, None, None, None),
        ],
    ),
    "threshold_history": (
        {"daily_stats": DAILY_STATS_ROWS},
        [(1, june(19), 157, [june(13), june(19)], [160, 157], -3)],
    ),
    "weekly_training_and_recovery": (
        {"daily_stats": DAILY_STATS_ROWS, "activities": INTENSITY_ACTIVITIES},
        [
            (1, date(2025, 5, 19), 0, 0.0, 0, None, 70.0, None, None),
            (1, june(2), 3, 30.01, 12, None, None, None, None),
            (1, june(9), 0, 0.0, 0, None, 60.5, 20.0, None),
            (1, june(16), 1, 3.0, 0, None, 58.0, None, -2.5),
        ],
    ),
    "data_freshness": (
        {
            "accounts": make_rows("user_id", (1,), (2,)),
            "daily_stats": DAILY_STATS_ROWS,
            "activities": INTENSITY_ACTIVITIES,
        },
        [
            (1, NOW, june(19), at(16), 1, 4, 54, 1),
            (2, None, None, None, None, 0, 84, 0),
        ],
    ),
    "goals_by_status": (
        {"user_goals": CUSTOM_GOALS},
        [
            (2, 1, None, "active", 1, 0),
            (1, 1, None, "active", 2, None),
            (3, 1, None, "active", 3, 5),
            (4, 1, None, "future", 1, None),
            (5, 1, None, "past", 1, None),
        ],
    ),
    "custom_goal_progress": (
        {
            "user_goals": CUSTOM_GOALS,
            "activities": make_rows(
                "start_time activity_name duration_min",
                (at(16), "Walk", 5.1),
                (at(17), "Ultra", 1e17),
                (at(18), None, 7.0),
                (at(15, 23, 59), "Walk", 9.0),
            ),
        },
        [
            (1, 1, 5.1, 10.2, at(16), 0.5),
            (2, 1, 1.0, 0.0, at(17), None),
            (3, 1, 3.0, 3.0, at(18), 1.0),
        ],
    ),
    "fitness_age_history": (
        {"health_dumps": FITNESS_AGE_DUMPS},
        [
            (1, june(1), 40, 35.0, 5.0, at(1), None),
            (1, june(2), None, 34.0, None, at(1), None),
            (1, june(3), None, 33.0, None, at(3), 34.0),
            (1, june(4), None, None, None, None, None),
        ],
    ),
    "fitness_age_potential": (
        {"health_dumps": FITNESS_AGE_DUMPS},
        [(1, june(3), 33.0, 30.0, 3.0, june(1), -2.0, "bmi", 25.0, 22.0, 2.5)],
    ),
    "export_schema_drift": (
        {
            "export_files": [
                staged(1, 1, "t.csv", "a,a,b\n1,x,true\n"),
                staged(1, 2, "t.csv", "deliberately broken\n1,2\n"),
                staged(1, 3, "t.csv", "b,a,a\n1,1.5,2025-06-01\n"),
                staged(1, 4, "t.csv", "a,b\n2.5,2\n"),
            ]
        },
        [
            (1, "t.csv", get_run_timestamp(1), "a", 1, None, None, "bigint", "added"),
            (1, "t.csv", get_run_timestamp(1), "a", 2, None, None, "string", "added"),
            (1, "t.csv", get_run_timestamp(1), "b", 1, None, None, "boolean", "added"),
            (
                1,
                "t.csv",
                get_run_timestamp(3),
                "a",
                1,
                get_run_timestamp(1),
                "bigint",
                "double",
                "widened",
            ),
            (
                1,
                "t.csv",
                get_run_timestamp(3),
                "a",
                2,
                get_run_timestamp(1),
                "string",
                "date",
                "narrowed",
            ),
            (
                1,
                "t.csv",
                get_run_timestamp(3),
                "b",
                1,
                get_run_timestamp(1),
                "boolean",
                "bigint",
                "retyped",
            ),
            (
                1,
                "t.csv",
                get_run_timestamp(4),
                "a",
                2,
                get_run_timestamp(3),
                "date",
                None,
                "removed",
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by plan name."""

    def run_example(plan_name: str, input_dir):
        for table_name in SCHEMAS:
            append_stream_file(
                input_dir,
                table_name,
                make_arrow_table(
                    table_name, *EXAMPLES[plan_name][0].get(table_name, [])
                ),
            )
        return PLANS[plan_name](spark, str(input_dir)).toArrow()

    selected_plans = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in selected_plans
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
