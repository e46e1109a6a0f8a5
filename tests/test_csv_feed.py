"""CSV files of the application feed. All applications here are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from creditlake import spec
from creditlake.plans import feed_jobs

NOTES = ["plain", " outer spaces ", 'said "yes, later"', "two\nlines", "carriage\r\nreturn", "back\\slash\\", "Größe 中文",
         "\\\"", '"', ",", "A1,A2", "'", "", None, "x" * 70_000]
COLUMNS = ["application_id", "branch_id", "submitted_at", "loaded_at", "landing_file", *spec.APPLICANT_FIELDS, "officer_note"]


def application(i, note):
    fields = {f"A{k}": f"{k}-{i}" for k in range(1, 17)} | {"A2": "00202", "A3": "12,5", "A13": " g ", "A16": "+-?"[i % 3]}
    stamp = "2024-03-31T02:30:00.123456+02:00"
    return {"application_id": i, "branch_id": "x" if i == 3 else i, "submitted_at": "yesterday", "loaded_at": stamp,
            "landing_file": "f", "officer_note": note} | fields


def write(path, rows, columns, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        out = csv.DictWriter(file, columns, lineterminator=end, extrasaction="ignore")
        out.writeheader()
        out.writerows(rows)


def test_columns_are_known_by_name_and_text_survives(spark, scratch_dir):
    rows = [application(i, note) for i, note in enumerate(NOTES)]
    os.mkdir(f"{scratch_dir}/later")
    write(f"{scratch_dir}/a.csv", rows[:5], COLUMNS)
    write(f"{scratch_dir}/b.csv", rows[5:10], COLUMNS[::-1], "\r\n")
    write(f"{scratch_dir}/later/c.csv", rows[10:], sorted(COLUMNS))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        facts = feed_jobs.ingest_csv_files(spark, scratch_dir).withColumn("micros", F.unix_micros("loaded_at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    found = {r.application_id: r for r in facts}
    assert len(facts) == len(found) == len(rows) == len({r.row_id for r in facts})
    instant = dt.datetime(2024, 3, 31, 0, 30, 0, 123456, dt.timezone.utc)
    for i, note in enumerate(NOTES):
        r = found[i]
        assert r.officer_note == (note or None)
        assert (r.A1, r.A2, r.A3, r.A13, r.A12) == (f"1-{i}", 202.0, None, " g ", f"12-{i}")
        assert (r.target, r.branch_id, r.submitted_at) == ((1, 0, None)[i % 3], None if i == 3 else i, None)
        assert r.micros == round(instant.timestamp() * 1e6)
        assert r.source_file.endswith(("a.csv", "b.csv", "later/c.csv")[min(i // 5, 2)])


def test_a_file_without_a_required_column_stops_the_job(spark, scratch_dir):
    write(f"{scratch_dir}/a.csv", [application(0, "")], COLUMNS)
    write(f"{scratch_dir}/b.csv", [application(1, "")], [c for c in COLUMNS if c not in ("A4", "A16")])
    with pytest.raises(ValueError, match="'A4', 'A16'"):
        feed_jobs.ingest_csv_files(spark, scratch_dir)


def test_feed_format_setting_reads_csv(spark, scratch_dir):
    os.mkdir(f"{scratch_dir}/credit_applications.csv")
    write(f"{scratch_dir}/credit_applications.csv/a.csv", [application(i, "") for i in range(6)], COLUMNS)
    spark.conf.set("spark.creditlake.feed.format", "csv")
    try:
        counts = feed_jobs.class_counts(spark, scratch_dir).where("not is_total").collect()
    finally:
        spark.conf.unset("spark.creditlake.feed.format")
    assert sorted((str(r.target), r.records) for r in counts) == [("0", 2), ("1", 2), ("None", 2)]
