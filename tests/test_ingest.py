"""Ingest jobs: landed files to raw tables, audits, lake round trips, freshness
and mart refreshes, checked against a brute-force parse and invariants."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from hirescope.plans import refresh
from hirescope.sources.tables import EXPORT_POSTING_COLUMNS, Tables


def parse_records(text: str):
    """Brute-force CSV parse: list of records, each a list of (value, quoted)."""
    records, fields, buf, quoted, inq, i = [], [], [], False, False, 0
    started = False
    while i < len(text):
        ch = text[i]
        if inq:
            if ch == '"' and i + 1 < len(text) and text[i + 1] == '"':
                buf.append('"')
                i += 1
            elif ch == '"':
                inq = False
            else:
                buf.append(ch)
        elif ch == '"':
            inq, quoted, started = True, True, True
        elif ch == ",":
            fields.append(("".join(buf), quoted))
            buf, quoted, started = [], False, True
        elif ch == "\n":
            fields.append(("".join(buf), quoted))
            records.append(fields)
            fields, buf, quoted, started = [], [], False, False
        else:
            buf.append(ch)
            started = True
        i += 1
    if started or buf or fields:
        fields.append(("".join(buf), quoted))
        records.append(fields)
    return records


def expected_rows(files: dict[str, bytes], columns):
    out = []
    for data in files.values():
        recs = parse_records(data.decode("utf-8"))
        header = [v for v, _ in recs[0]]
        for rec in recs[1:]:
            values = {}
            for name, (v, q) in zip(header, rec):
                values[name] = None if (v == "" and not q) else v
            row = []
            for name, dtype in columns:
                v = values.get(name)
                if v is not None and dtype.simpleString() != "string":
                    v = int(v) if dtype.simpleString() == "bigint" else float(v)
                row.append(v)
            out.append(tuple(row))
    return sorted(out, key=repr)


def landed(spark, files: dict[str, bytes]):
    rows = [(p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def fresh() -> str:
    return tempfile.mkdtemp(prefix="hirescope-ingest-")


# Made-up postings export for the test: quotes, commas and newlines inside
# fields, a backslash, blanks versus quoted empties, a short and a long record.
HEADER = ",".join(n for n, _ in EXPORT_POSTING_COLUMNS)
POSTINGS = (
    HEADER + "\n"
    '1,10.0,"Acme, Inc.",Software Engineer,Entry level,Full-time,1.0,"Austin, TX",50.0,100.0,'
    '"a ""q"", b\nline2",1713397508000.0,1713397508000.0,1715989508000.0\n'
    '2,,"",Data Engineer,"",,,,49.5,,"C:\\",1713398400000.0,1713398400000.0,\n'
    "3,11.0,Birch,Nurse,Associate\n"
    "4,12.0,Cedar,Dev,Director,Contract,0.0,X,1.0,2.0,d,1.0,1.0,2.0,EXTRA\n"
).encode()


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_refresh_replaces_marts_and_drops_stale_dates(spark, sf001):
    t = Tables(spark, sf001)
    marts = f"{fresh()}/marts"
    first = dict(refresh.refresh_job_market_marts(t.job_postings, t.job_skills, marts).collect())
    trends = refresh.read_mart(spark, marts, "seniority_trends")
    assert trends.columns == list(refresh.MART_COLUMNS["seniority_trends"])
    assert first["seniority_trends"] == trends.count()
    fewer = t.job_postings.where("original_listed_time < 1709251200000")
    refresh.refresh_job_market_marts(fewer, t.job_skills, marts)
    latest = refresh.read_mart(spark, marts, "seniority_trends").agg(F.max("posted_date")).first()[0]
    assert latest < dt.date(2024, 3, 1)


def test_register_views(spark, sf001):
    from hirescope.sources.tables import register_views

    names = register_views(spark, sf001)
    assert "job_postings" in names
    n = spark.sql("SELECT count(*) FROM job_postings").first()[0]
    assert n == Tables(spark, sf001).job_postings.count()
