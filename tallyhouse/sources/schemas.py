"""Explicit schemas for all input tables. Readers never infer types."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_ID = LongType()
_INT = IntegerType()
_REAL = DoubleType()
_TEXT = StringType()
_DATE = DateType()

# The numeric columns of the food catalog. All but the last are per 100 g.
FOOD_NUTRIENTS = (
    "protein_g_per_100g",
    "calories_per_100g",
    "fat_g_per_100g",
    "carbs_g_per_100g",
    "fiber_g_per_100g",
    "vitamin_a_rae",
    "vitamin_c_mg",
    "vitamin_d_ug",
    "vitamin_b12_ug",
    "calcium_mg",
    "iron_mg",
    "magnesium_mg",
    "potassium_mg",
    "zinc_mg",
    "calories_per_gram_protein",
)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "layoffs": _table(
        company=_TEXT,
        location=_TEXT,
        industry=_TEXT,
        total_laid_off=_INT,
        percentage_laid_off=_TEXT,
        layoff_date=_TEXT,
        stage=_TEXT,
        country=_TEXT,
        funds_raised_millions=_INT,
    ),
    "employee_demographics": _table(
        employee_id=_ID,
        first_name=_TEXT,
        last_name=_TEXT,
        age=_INT,
        gender=_TEXT,
        birth_date=_DATE,
    ),
    "employee_salary": _table(
        employee_id=_ID,
        first_name=_TEXT,
        last_name=_TEXT,
        occupation=_TEXT,
        salary=_INT,
        dept_id=_INT,
    ),
    "catalog_files": _table(
        file_id=_ID, file_name=_TEXT, catalog_kind=_TEXT, file_bytes=BinaryType()
    ),
    "dim_users": _table(
        user_id=_ID,
        user_name=_TEXT,
        sex=_TEXT,
        age=_INT,
        height_cm=_REAL,
        start_weight_kg=_REAL,
        start_bodyfat_pct=_REAL,
        training_age_yrs=_REAL,
        tdee_kcal=_INT,
        goal_phase=_TEXT,
        diet_preference=_TEXT,
        preferred_split=_TEXT,
    ),
    "dim_dates": _table(
        date_id=_DATE, year=_INT, month=_INT, day=_INT, week=_INT, day_name=_TEXT
    ),
    "dim_foods": _table(
        food_id=_ID,
        food_name=_TEXT,
        category=_TEXT,
        **dict.fromkeys(FOOD_NUTRIENTS, _REAL)
    ),
    "dim_exercises": _table(
        exercise_id=_ID, exercise_name=_TEXT, muscle_group=_TEXT, base_rating=_REAL
    ),
    "fact_meal_logs": _table(
        meal_log_id=_ID,
        user_id=_ID,
        meal_date=_DATE,
        meal_name=_TEXT,
        food_id=_ID,
        grams=_REAL,
    ),
    "fact_body_metrics": _table(
        metric_id=_ID,
        user_id=_ID,
        metric_date=_DATE,
        weight_kg=_REAL,
        waist_cm=_REAL,
        bodyfat_est_pct=_REAL,
    ),
    "fact_workout_sessions": _table(
        session_id=_ID,
        user_id=_ID,
        session_date=_DATE,
        session_type=_TEXT,
        duration_min=_INT,
        completed=_INT,
    ),
    "fact_workout_sets": _table(
        set_id=_ID,
        session_id=_ID,
        exercise_id=_ID,
        set_number=_INT,
        reps=_INT,
        load_kg=_REAL,
        rpe=_REAL,
        rest_sec=_INT,
    ),
    "fact_exercise_feedback": _table(
        feedback_id=_ID,
        session_id=_ID,
        exercise_id=_ID,
        difficulty_1_10=_REAL,
        mmc_1_10=_REAL,
        discomfort_1_10=_REAL,
    ),
}
