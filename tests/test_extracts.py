"""Dated extracts: how their schema and their athletes change, on made-up files."""

from podium.plans import extract_changes, schema_log
from podium.session import run_dir
from podium.sources.landing import infer_types, lines_of_kind, parse_lines
from podium.sources.tables import read_table

FILES = {
    "landing/athlete_bio/2025-01-01/a.csv": ["athlete_id,name,height", "1,a,180", "2,b,170", "2,b,170", ",x,1", ""],
    "landing/athlete_bio/2025-01-01/b.csv": ["athlete_id,name,height", "5,e,160"],
    "landing/athlete_bio/2025-01-08/a.csv": ["name,athlete_id,nickname", "a,1,z", "b,2,", "c,3", "e,5,y"],
    "landing/athlete_bio/2025-01-15/a.csv": ["athlete_id,name,height\r", "1,a,180.5\r", "3,C,\r", '3,"c",\r', "5,e,160\r"],
    "landing/athlete_event_results/2025-01-01/a.csv": ["edition,wind"],
}


def lines(spark, *dates):
    rows = [(path, n, line) for path, text in FILES.items() if any(d in path for d in dates) for n, line in enumerate(text, 1)]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_schema_changes_without_reading_a_file_twice(spark):
    path = f"{run_dir(spark, 'test-schema')}/log"
    schema_log.log_new_files(spark, lines(spark, "2025-01-15"), path)
    schema_log.log_new_files(spark, lines(spark, "2025-01-01", "2025-01-15"), path)
    # Lines of known files no longer matter.
    log = schema_log.log_new_files(spark, lines(spark, "2025-01-08", "2025-01-15").replace("1,a,180.5\r", "x,x,x"), path)
    assert log.count() == log.select("path", "column").distinct().count() == 3 * 4 + 2
    changes = sorted(tuple(r)[1:] for r in schema_log.schema_changes(log).where("kind = 'athlete_bio'").collect())
    assert changes == [
        ("2025-01-01", "athlete_id", "appeared", "int", None),
        ("2025-01-01", "height", "appeared", "int", None),
        ("2025-01-01", "name", "appeared", "string", None),
        ("2025-01-08", "height", "missing", "int", "int"),
        ("2025-01-08", "nickname", "appeared", "string", None),
        ("2025-01-15", "height", "returned", "double", "int"),
        ("2025-01-15", "height", "retyped", "double", "int"),
        ("2025-01-15", "nickname", "missing", "string", "string"),
    ]
    empty = schema_log.schema_changes(log).where("kind = 'athlete_event_results'").collect()
    assert sorted((r.column, r.change, r.type) for r in empty) == [("edition", "appeared", "string"), ("wind", "appeared", "string")]


def test_last_types_equal_inference_over_all_extracts(spark, sf001):
    extracts = read_table(spark, sf001, "landing_extracts")
    log = schema_log.log_new_files(spark, extracts, f"{run_dir(spark, 'test-schema')}/log")
    last = {}
    for r in sorted(schema_log.schema_changes(log).collect(), key=lambda r: r.extract_date):
        last[r.kind, r.column] = r.type
    for kind in ("athlete_bio", "athlete_event_results"):
        inferred = {c.name: c.type for c in infer_types(parse_lines(lines_of_kind(extracts, kind))[0])}
        assert inferred == {column: found for (k, column), found in last.items() if k == kind}


def test_athletes_that_an_extract_changes(spark):
    found = extract_changes.extract_changes(lines(spark, "2025"), "athlete_bio", "athlete_id")
    assert sorted(map(tuple, found.collect())) == [
        ("2025-01-01", "1", "added", None),
        ("2025-01-01", "2", "added", None),
        ("2025-01-01", "5", "added", None),
        ("2025-01-08", "3", "added", None),
        ("2025-01-15", "2", "removed", None),
        ("2025-01-15", "3", "changed", ["name"]),
    ]
    assert extract_changes.extract_changes(lines(spark, "2025").limit(0), "athlete_bio", "athlete_id").count() == 0


def test_additions_less_removals_give_the_number_of_athletes(spark, sf001):
    extracts = read_table(spark, sf001, "landing_extracts")
    rows, columns = extract_changes.extract_rows(lines_of_kind(extracts, "athlete_bio"))
    held = {d: set() for d in columns}
    for r in rows.selectExpr("extract_date", "fields['athlete_id'] AS id").where("id IS NOT NULL").collect():
        held[r.extract_date].add(r.id)
    changes, total = extract_changes.extract_changes(extracts, "athlete_bio", "athlete_id").collect(), 0
    for date in sorted(held):
        kinds = [r.change for r in changes if r.extract_date == date]
        total += kinds.count("added") - kinds.count("removed")
        assert total == len(held[date])
