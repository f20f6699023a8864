"""Tests for catalog jobs, with a line-by-line reference parser based on Python's ``csv`` module."""

import csv
import math
import re
import statistics
from typing import NamedTuple

import pytest

from tallyhouse.plans.catalogs import enrichment
from tallyhouse.sources.schemas import SCHEMAS
from tests.support import (
    make_input_df,
    add_sequential_ids,
    make_records,
    read_source_rows,
    collect_sorted_tuples,
    write_source,
)

DIMENSIONS = {"foods": "dim_foods", "exercises": "dim_exercises"}
ALIASES = {
    "name_food": "food_name",
    "name_exercise": "exercise_name",
    "rating_exercise": "base_rating",
}

# Synthetic test files with deliberate encoding errors and inconsistent field counts.
EDGE_CASE_FILES = {
    "foods": [
        b"",
        b"\xef\xbb\xbf\r\n\n",
        b"name_food,category",
        "\n\r\nname_food;Vitamin_D_µg\r\nPâté – light;1,5\r\n\r\n \r\nOat;2".encode(
            "cp1252"
        ),
        "food_name\tVitamin_B12_Âµg\tcategory\nOat\t9\tX\noat\t1e1\t MEAT\n".encode(
            "utf-8-sig"
        ),
        b"name_food,Calories_per_100g\nA\x81\x96,-1\n\xa0B\t,NaN\nC,1,2\nC\n,5\nname_food,7\n",
        b'"name_food","notes"\n"Say ""hi"", twice","'
        + b'a,"" ' * 20_000
        + b'"\n"",x\n""""\n',
        b"category,notes\nfruit,no name column\n",
    ],
    "exercises": [
        b"exercise_name\nA,B\nA;B\n",
        b'rating_exercise;"a,b";name_exercise\n7.5;;"Row; wide"\n8 g;;Curl\n9;;Curl\r',
        b"exercise_name,base_rating\n"
        + b"".join(b"E%d,%d\n" % (n % 700, n) for n in range(900)),
    ],
}


class ParsedFile(NamedTuple):
    encoding: str
    delimiter: str | None
    header: list[str]
    lines: list[tuple[int, str, list[str]]]


def read_file(content: bytes) -> ParsedFile:
    for codec in ("utf-8-sig", "cp1252", "latin1"):
        if content.decode(codec, "ignore") == content.decode(codec, "replace"):
            break
    encoding = codec.removesuffix("-sig")
    lines = enumerate(re.split("\r?\n", content.decode(codec)), start=1)
    lines = [(line_number, line) for line_number, line in lines if line]
    if not lines:
        return ParsedFile(encoding, None, [], [])
    delimiters = {"semicolon": ";", "comma": ",", "tab": "\t"}
    delimiter_name = max(
        delimiters, key=lambda name: lines[0][1][:4096].count(delimiters[name])
    )
    parsed_lines = [
        (*line, next(csv.reader([line[1]], delimiter=delimiters[delimiter_name])))
        for line in lines
    ]
    return ParsedFile(encoding, delimiter_name, parsed_lines[0][2], parsed_lines[1:])


def cast_value(column, text: str):
    if column.dataType.simpleString() == "string":
        return (text.lower() if column.name == "category" else text) or None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def read_catalog(source: str, kind: str) -> tuple[list[tuple], list[tuple]]:
    """Return the expected dimension rows in ID order, and the rejected lines."""
    columns = SCHEMAS[DIMENSIONS[kind]].fields[1:]
    rows_by_name, rejects = {}, []
    files = [
        file
        for file in read_source_rows(source, "catalog_files")
        if file["catalog_kind"] == kind
    ]
    for file in sorted(files, key=lambda file: file["file_id"]):
        parsed = read_file(file["file_bytes"])
        header = [
            name.replace("Â", "").replace("µ", "u").lower() for name in parsed.header
        ]
        for line_number, line, fields in parsed.lines:
            raw_record = {
                ALIASES.get(name, name): text.strip()
                for name, text in zip(header, fields)
            }
            values = [
                cast_value(column, raw_record.get(column.name, ""))
                for column in columns
            ]
            provenance = (file["file_id"], file["file_name"], line_number, line)
            if len(fields) > len(header):
                rejects.append((*provenance, "too_many_fields"))
            elif values[0] is None:
                rejects.append((*provenance, "no_name"))
            else:
                rows_by_name.setdefault(values[0], values)
    return [
        (row_id, *row) for row_id, row in enumerate(rows_by_name.values(), start=1)
    ], rejects


@pytest.fixture(scope="module", params=["sample", "awkward"])
def source(request, sample, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample
    files = [
        {"file_name": f"{kind}.csv", "catalog_kind": kind, "file_bytes": content}
        for kind, contents in EDGE_CASE_FILES.items()
        for content in contents
    ]
    foods = make_records(
        "food_id food_name zinc_mg", (4, "Oat", 1.0), (9, "Oat", 2.0), (7, "Oat ", 3.0)
    )
    source_dir = tmp_path_factory.mktemp("delivery")
    return write_source(
        source_dir,
        catalog_files=add_sequential_ids("file_id", files)[::-1],
        dim_foods=foods,
    )


@pytest.mark.parametrize("calories", [[None], [0.0, -5.0, 90.0]])
def test_impute_calories_falls_back_to_default_when_median_is_invalid(spark, calories):
    foods = add_sequential_ids(
        "food_id", [{"calories_per_100g": value} for value in calories]
    )
    imputed_df = enrichment.impute_calories(make_input_df(spark, "dim_foods", foods))
    assert collect_sorted_tuples(imputed_df)[0] == (1, 200.0, True)
