"""Batch bronze landing: JSON lines round trip, bad lines set aside, files
capped, and silver from landed lines equals silver from the table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from venuelake.functions.parse import run_date
from venuelake.plans import messages, silver, snapshot
from venuelake.sources.bronze import read_bronze_lines, write_bronze
from venuelake.sources.tables import read_bronze_records


def test_bronze_lines_round_trip_to_the_same_silver(spark, sf0001, tmp_path):
    bronze = read_bronze_records(spark, sf0001)
    root = str(tmp_path / "bronze")
    write_bronze(bronze, root, run_date(), max_records=50)
    assert max(len(f.read_text().splitlines()) for f in (tmp_path / "bronze").rglob("*.txt")) <= 50
    records, rejected = read_bronze_lines(spark, root)
    assert rejected.count() == 0
    from_lines = silver.silver_tables_from(silver.latest_listings(records))
    from_table = silver.silver_tables_from(silver.latest_listings(bronze))
    for name in from_table:
        assert sorted(map(tuple, from_lines[name].collect()), key=str) == sorted(
            map(tuple, from_table[name].collect()), key=str
        ), name


def test_bad_lines_are_set_aside(spark, tmp_path):
    folder = tmp_path / "bronze" / "year=2026" / "month=09" / "day=05"
    folder.mkdir(parents=True)
    # Made-up landed lines: one good record, one broken, one JSON array.
    (folder / "part-0.txt").write_text(
        '{"location_id": "7", "scraped_at": "2026-09-05T06:00:00Z"}\n{bad\n[1, 2]\n'
    )
    records, rejected = read_bronze_lines(spark, str(tmp_path / "bronze"), [dt.date(2026, 9, 5)])
    assert [r.location_id for r in records.collect()] == ["7"]
    assert sorted(r.line for r in rejected.collect()) == ["[1, 2]", "{bad"]
    latest = silver.latest_listings(records).where(F.col("location_id").isNull())
    assert latest.count() == 0


def test_landed_lines_give_the_silver_of_the_table(spark, sf0001, tmp_path):
    bronze = read_bronze_records(spark, sf0001)
    landed = tmp_path / "bronze"
    write_bronze(bronze, str(landed), run_date())
    # Made-up bad lines: two on a day with listings, one on a day of its own.
    for day, text in [("09/05", "{bad\n\n"), ("12/24", "[]\n")]:
        month, day = day.split("/")
        folder = landed / "year=2026" / f"month={month}" / f"day={day}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "part-bad.txt").write_text(text)
    counts = snapshot.landed_to_silver_run(spark, str(landed), str(tmp_path / "silver"))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in counts.collect()}
    expected = {tuple(r)[:2]: tuple(r)[2:] for r in snapshot.bronze_to_silver(spark, sf0001).collect()}
    assert {key: n for key, n in found.items() if key in expected} == expected
    rest = {key: n for key, n in found.items() if key not in expected and n != (0, None)}
    eve = dt.date(2026, 12, 24)
    tables = {name for day, name in found if day == eve}
    assert rest == {(dt.date(2026, 9, 5), "bad_lines"): (2, None), (eve, "bad_lines"): (1, None)} | {
        (eve, name): (0, 0) for name in tables - {"bad_lines"}
    }
    assert len(tables) == 7


def test_topic_to_silver_sets_aside_every_bad_message(spark, sf001):
    counts = snapshot.landed_lines_to_silver(spark, sf001)
    n_bad = counts.where("table_name = 'bad_lines'").agg(F.sum("n_rows")).first()[0]
    assert n_bad == messages.quarantine_bad_messages(spark, sf001).count() > 0
    assert counts.groupBy("run_date").count().where("count != 7").isEmpty()
