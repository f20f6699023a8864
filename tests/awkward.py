"""Small test tables of dirty but schema-valid data. All values are synthetic.

Column values are sampled from short lists, producing many ties, duplicates, nulls and orphaned
foreign keys, plus one hot key that accounts for about a third of each table.
"""

import random
from collections.abc import Sequence
from datetime import date

from tests.support import date_from_offset, add_sequential_ids

_MAX_INT32 = 2**31 - 1
_FIRST_NAMES = [
    "Lenuva",
    "LENUVÁ",
    "lenuva ",
    "Anne",
    "Ábel",
    "abe",
    "  Bee",
    "",
    "Ж" * 51,
]
_LAST_NAMES = ["Dorn", "DÖRN", "dorn ", "O'Hale", "x" * 50, "y" * 51]
_GENDERS = [
    "Male",
    "male",
    "MÁLE",
    "Male ",
    "Female",
    "fémale",
    "",
    "Prefer not to say",
    None,
]
_USER_IDS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 99]
_DATES = [
    date_from_offset(offset)
    for offset in (-400, -181, -180, -91, -90, -31, -30, -4, -3, -2, -1, 0)
]
_SCORES = [None, 1.0, 4.0, 6.9, 7.0, 7.1, 10.0]


def _generate_random_rows(seed: int, count: int, **choices: Sequence) -> list[dict]:
    rng = random.Random(seed)
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _generate_layoffs() -> list[dict]:
    reports = _generate_random_rows(
        1,
        240,
        company=["Acme", "ACMÉ", " acme", "acme ", "\tAcme", "", None, *"BCDEFGHIJ"],
        location=["Oslin", "ÖSLIN", "Brae", None],
        industry=[
            "Retail",
            "retail",
            "Crypto Mint",
            "CRÝPTO",
            " Crypto",
            "",
            " ",
            None,
            None,
        ],
        total_laid_off=[None, None, 0, 10, 10, 25, _MAX_INT32],
        percentage_laid_off=[
            *(None, None, "1", " 1.0 ", "+1e0", ".5"),
            *("25%", "", "1d", "NaN", "9e999"),
        ],
        layoff_date=[
            *(
                "3/6/2023",
                "03/06/2023",
                "12/31/2022",
                "2/29/2024",
                "1/1/2024",
                "2/30/2023",
            ),
            *("3/6/23", "2023-03-06", " 3/6/2023", "3/6/2023\n", "1/1/0000", "", None),
        ],
        stage=["Seed", "SEED", None],
        country=[
            "United States.",
            " únited states . ",
            "United State.",
            "St. Kel.",
            None,
        ],
        funds_raised_millions=[None, 0, 5, 5, 70],
    )
    uppercase_duplicates = [
        {
            name: value.upper() if isinstance(value, str) else value
            for name, value in report.items()
        }
        for report in reports[:40]
    ]
    return reports + uppercase_duplicates + [reports[3]] * 140


def _staff() -> dict[str, list[dict]]:
    employees = _generate_random_rows(
        2,
        60,
        first_name=[*_FIRST_NAMES, None],
        last_name=[*_LAST_NAMES, None],
        age=[None, -1, 30, 31, 40, 41, 50, 51, 59, 60, _MAX_INT32],
        gender=_GENDERS,
        birth_date=[None, date(1985, 1, 1), date(1985, 1, 2), date(1960, 11, 30)],
    )
    salaries = _generate_random_rows(
        3,
        120,
        employee_id=range(-1, 70),
        first_name=_FIRST_NAMES,
        last_name=_LAST_NAMES,
        occupation=[
            "Site Manager",
            "SITE MANÁGER",
            "manager ",
            "Clerk",
            "z" * 51,
            None,
        ],
        salary=[None, 0, 49_999, 50_000, 50_001, 70_000, 70_001, _MAX_INT32],
        dept_id=[None, -1, 0, 1, 1, 2, 6, 7],
    )
    return {
        "employee_demographics": [
            employee
            for employee in add_sequential_ids("employee_id", employees)
            if employee["employee_id"] % 7
        ],
        "employee_salary": salaries + [{**salaries[0], "employee_id": 1}] * 60,
    }


def _generate_dimension_tables() -> dict[str, list[dict]]:
    users = _generate_random_rows(
        4,
        24,
        user_name=["kim", "Kim", "", 'a "b", c\r\nd', None],
        sex=["M", "F", "m", None],
        age=[None, 20, 45],
        height_cm=[None, 0.0, 160.0, 185.5, 185.5],
        start_weight_kg=[None, 0.0, 40.5, 82.25, 230.0],
        start_bodyfat_pct=[None, 6.1, 20.125, 44.9],
        training_age_yrs=[None, 0.0, 1.0, 3.0, 12.0],
        tdee_kcal=[None, 0, 1700, 2001, 2001],
        goal_phase=[
            "cut",
            "cut",
            "intense_cut",
            "maintain",
            "bulk",
            "intense_bulk",
            "Cut",
            None,
        ],
        diet_preference=[
            "vegetarian",
            "\xa0Vegetarian",
            "CARNIVORE\t",
            "none",
            "*",
            "",
            None,
        ],
        preferred_split=["PPL", "UL", "BRO", "bro", None],
    )
    nutrient_densities = [None, 0.0, -1.0, 12.5, 100.0, 450.0]
    foods = _generate_random_rows(
        5,
        18,
        food_name=["Oat loaf", "Pâté, baked", " "],
        category=["meat", "dairy", "fruit", "grains", "Meat", None],
        **{
            f"{name}_per_100g": nutrient_densities
            for name in ("calories", "protein_g", "carbs_g", "fat_g")
        },
    )
    exercises = _generate_random_rows(
        6,
        20,
        exercise_name=["Press", "press", "Row", "Curl"],
        muscle_group=[
            "Chest",
            " pecs\t",
            "Lateral Delts",
            "Bi/Tri",
            "Hamstrings",
            "Neck",
            None,
        ],
        base_rating=[None, -1.0, 5.0, 9.5, 11.5],
    )
    return {
        "dim_users": add_sequential_ids("user_id", users),
        "dim_foods": add_sequential_ids("food_id", foods),
        "dim_exercises": add_sequential_ids("exercise_id", exercises),
    }


def _generate_fact_tables() -> dict[str, list[dict]]:
    dates = [*_DATES, None]
    meals = add_sequential_ids(
        "meal_log_id",
        _generate_random_rows(
            7,
            200,
            user_id=_USER_IDS,
            meal_date=dates,
            meal_name=["Lunch", "", None],
            food_id=[None, 99, 1, 1, 1, 1, 1, 1, *range(1, 19)],
            grams=[None, 0.0, -20.0, 100.0, 100.0, 333.3, 6000.0],
        ),
    )
    metrics = _generate_random_rows(
        8,
        150,
        user_id=_USER_IDS,
        metric_date=dates,
        weight_kg=[None, 0.0, 80.1, 80.14, 80.35],
        waist_cm=[None, 70.0, 71.5],
        bodyfat_est_pct=[None, None, 18.0],
    )
    sessions = _generate_random_rows(
        9,
        70,
        user_id=_USER_IDS,
        session_date=dates,
        session_type=["Push", "Upper", "Shoulders", "push", None],
    )
    foreign_keys = {
        "session_id": [1] * 30 + [*range(20, 80)],
        "exercise_id": [None, 99, 1, 2, 3, 4, 5],
    }
    sets = _generate_random_rows(
        10, 300, **foreign_keys, reps=[None, 0, 8, 10], load_kg=[None, 0.0, 20.0, 25.0]
    )
    feedback = _generate_random_rows(
        11, 200, **foreign_keys, difficulty_1_10=_SCORES, mmc_1_10=_SCORES
    )
    undated_user_row = {"user_id": 20}
    return {
        "fact_meal_logs": meals
        + [meals[0]] * 100
        + [{"meal_log_id": 0, **undated_user_row}],
        "fact_body_metrics": add_sequential_ids(
            "metric_id", [*metrics, undated_user_row]
        ),
        "fact_workout_sessions": add_sequential_ids(
            "session_id", [*sessions, undated_user_row]
        ),
        "fact_workout_sets": add_sequential_ids("set_id", sets),
        "fact_exercise_feedback": add_sequential_ids("feedback_id", feedback),
    }


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate rows for every input table except the catalog files."""
    return {
        "layoffs": _generate_layoffs(),
        **_staff(),
        **_generate_dimension_tables(),
        **_generate_fact_tables(),
    }
