"""Schemas for the device service's JSON payloads. Only the fields in use are declared."""

# Candidate field names for a weigh-in's ID and timestamp, in order of precedence.
WEIGH_IN_ID_FIELDS = ("samplePk", "id", "weightPk", "pk", "weightId", "uuid")
WEIGH_IN_TIME_FIELDS = ("timestampGMT", "timestamp", "date")

# These fields can be numbers or strings, so they are parsed as VARIANT until their type is resolved.
_UNTYPED_WEIGH_IN_FIELDS = ", ".join(
    f"`{name}` variant" for name in WEIGH_IN_ID_FIELDS + WEIGH_IN_TIME_FIELDS
)

RESPONSE_SCHEMAS = {
    "user_summary": """struct<
        totalSteps bigint, dailyStepGoal bigint, totalKilocalories bigint, activeKilocalories bigint,
        totalDistanceMeters double>""",
    "hydration": "struct<valueInML double, goalInML bigint>",
    "heart_rates": "struct<restingHeartRate bigint, maxHeartRate bigint>",
    "stress": "struct<avgStressLevel bigint, maxStressLevel bigint>",
    "max_metrics": "struct<vo2Max double>",
    "sleep": "struct<dailySleepDTO struct<sleepTimeSeconds bigint, deepSleepSeconds bigint, sleepScore bigint>>",
    "hrv": "struct<lastNightAvg bigint, status string>",
    "body_battery": "array<struct<charged bigint, drained bigint, date string>>",
    "weigh_ins": f"""struct<dateWeightList array<struct<
        weight double, weightValue double, unitKey string, calendarDate string, {_UNTYPED_WEIGH_IN_FIELDS}>>>""",
    "blood_pressure": """struct<measurementSummaries array<struct<
        startDate string,
        measurements array<struct<
            version bigint, systolic bigint, diastolic bigint, pulse bigint,
            measurementTimestampLocal string, notes string>>>>>""",
    "training_plans": """struct<trainingPlanList array<struct<
        trainingPlanId bigint, name string, trainingPlanCategory string>>>""",
    "device_settings": "struct<timeFormat string, alarmCount bigint>",
    "device_solar": "struct<solarMinutes bigint>",
}

# Heart rate response including the large time series, which other readers of this endpoint skip.
HEART_RATE_SERIES_SCHEMA = (
    "struct<restingHeartRate bigint, heartRateValues array<array<bigint>>>"
)

ACTIVITY_PAGE_SCHEMA = """array<struct<
    activityId bigint, activityName string, startTimeLocal string,
    activityType struct<typeId bigint, typeKey string, parentTypeId bigint>,
    duration double, distance double, calories double, averageHR double,
    vigorousIntensityMinutes bigint, moderateIntensityMinutes bigint,
    hrTimeInZone_1 bigint, hrTimeInZone_2 bigint, hrTimeInZone_3 bigint, hrTimeInZone_4 bigint, hrTimeInZone_5 bigint,
    totalSets bigint, totalReps bigint,
    summarizedExerciseSets array<struct<
        category string, sets bigint, reps bigint, volume double, maxWeight double>>>>"""

# Field definitions for entries in the date-keyed dumps.
BODY_COMP_FIELDS = """dateWeightList array<struct<
    timestampGMT bigint, weight double, bmi double, bodyFat double, bodyWater double,
    boneMass double, muscleMass double>>"""
FITNESS_AGE_FIELDS = "chronologicalAge bigint, fitnessAge double, lastUpdated string"
FITNESS_COMPONENT_FIELDS = """components map<string, struct<
    value double, targetValue double, potentialAge double, priority bigint, stale boolean,
    lastMeasurementDate string>>"""
FITNESS_POTENTIAL_FIELDS = (
    f"fitnessAge double, achievableFitnessAge double, {FITNESS_COMPONENT_FIELDS}"
)
