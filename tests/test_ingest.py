"""Ingest: the line rules, numbered lines, the CSV reader, headers, archives, URIs."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from countwise.sources.archives import read_archives, zip_fact_rows
from countwise.sources.csv import read_csv_under_own_header, read_fact_csv
from countwise.sources.uri import object_uri, scan_object, split_location
from countwise.tables import EXPECTED_HEADER

# Data lines following a valid header, with what the line rules make of them:
# None when accepted, else the rejection reason.
LINE_CASES = [
    ("a,b,c,d,1,2001,1", None),
    ("a,b,c,d,+1,2001,13", None),
    ("a,b,c,d,-1,2001,1", None),
    ("a, b ,c,d,1,2001,1", None),
    ("a,,c,d,1,2001,1", None),
    ("a,b,c,d,1,2001,1,x", None),
    ("a,b,c,d,1,2001,1,", None),
    ('a,"b",c,d,1,2001,1', None),
    ("a,b,c,d,1,2001,1\r", None),
    ('a,"b,x",c,d,1,2001,1', "bad_integer"),
    ("a,b,c,d,1,2001", "too_few_fields"),
    ("a,b,c,d,,2001,1", "bad_integer"),
    ("a,b,c,d, 1,2001,1", "bad_integer"),
    ("a,b,c,d,1.0,2001,1", "bad_integer"),
    ("a,b,c,d,2147483648,2001,1", "bad_integer"),
    ("a,b,c,d,-2147483649,2001,1", "bad_integer"),
    ("a,b,c,d,1,2001,1\r\r", "bad_integer"),
    ("", "too_few_fields"),
    ("\r", "too_few_fields"),
    (EXPECTED_HEADER, "bad_integer"),
]


def landed(spark, lines, file_name="f.csv"):
    rows = [(i + 1, file_name, i + 1, line) for i, line in enumerate([EXPECTED_HEADER] + lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


CSV_CASES = [
    ("a,b,c,d,1,2001,1", ("a", "b", "c", "d", 1, 2001, 1)),
    ("a,b,c,d,+1,2001,13", ("a", "b", "c", "d", 1, 2001, 13)),
    ("a, b ,c,d,1,2001,1", ("a", " b ", "c", "d", 1, 2001, 1)),
    ("a,,c,d,1,2001,1", ("a", "", "c", "d", 1, 2001, 1)),
    ('a,"b",c,d,1,2001,1', ("a", "b", "c", "d", 1, 2001, 1)),
    ('a,"b,x",c,d,1,2001,1', ("a", "b,x", "c", "d", 1, 2001, 1)),
    ("", None),
    ("a,b,c,d,1,2001,1,x", "fail"),
    ("a,b,c,d,1,2001,1,", "fail"),
    ("a,b,c,d,1,2001", "fail"),
    ("a,b,c,d,,2001,1", "fail"),
    ("a,b,c,d, 1,2001,1", "fail"),
    ("a,b,c,d,1.0,2001,1", "fail"),
    ("a,b,c,d,2147483648,2001,1", "fail"),
]


@pytest.mark.parametrize("line,expected", CSV_CASES)
def test_csv_reader_cases(spark, scratch, line, expected):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w") as out:
        out.write(EXPECTED_HEADER + "\n" + line + "\n")
    df = read_fact_csv(spark, path)
    if expected == "fail":
        with pytest.raises(Exception):
            df.collect()
    else:
        assert [tuple(r) for r in df.collect()] == ([] if expected is None else [expected])


def test_csv_reader_fails_on_extra_fields_under_pruning(spark, scratch):
    path = os.path.join(scratch, "extra.csv")
    with open(path, "w") as out:
        out.write(EXPECTED_HEADER + "\na,b,c,d,1,2001,1\na,b,c,d,1,2001,1,x\n")
    with pytest.raises(Exception):
        read_fact_csv(spark, path).select("borough").collect()


def test_csv_reader_skips_every_header(spark, scratch):
    for i in range(3):
        with open(os.path.join(scratch, f"part{i}.csv"), "w") as out:
            out.write(EXPECTED_HEADER + f"\nq{i},b,c,d,{i},2001,1\n")
    assert sorted(r.lsoa_code for r in read_fact_csv(spark, scratch).collect()) == ["q0", "q1", "q2"]


def test_renamed_header_keeps_its_names(spark, scratch):
    with open(os.path.join(scratch, "r.csv"), "w") as out:
        out.write("area,district,major,minor,n,y,m\nq,b,c,d,1,2001,1\n")
    df = read_csv_under_own_header(spark, scratch)
    assert df.columns == ["area", "district", "major", "minor", "n", "y", "m"]
    assert [tuple(r) for r in df.collect()] == [("q", "b", "c", "d", 1, 2001, 1)]


def _zip(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("data/", "")
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _archives(spark, contents):
    return spark.createDataFrame(list(contents.items()), "path string, content binary")


def test_zip_members_every_line_once(spark):
    one = _zip({
        "a.csv": EXPECTED_HEADER + "\nq1,b,c,d,1,2001,1\nq2,b,c,d,2,2001,2\n",
        "data/b.csv": EXPECTED_HEADER + "\nq3,b,c,d,3,2001,3",
        "README.txt": "not data\n",
    })
    two = _zip({"c.csv": EXPECTED_HEADER + "\nq1,b,c,d,1,2001,1\n"})
    rows = zip_fact_rows(_archives(spark, {"s3a://x/1.zip": one, "s3a://x/2.zip": two})).collect()
    got = sorted((r.path, r.member, r.line_no, r.lsoa_code, r.value) for r in rows)
    assert got == [
        ("s3a://x/1.zip", "a.csv", 2, "q1", 1), ("s3a://x/1.zip", "a.csv", 3, "q2", 2),
        ("s3a://x/1.zip", "data/b.csv", 2, "q3", 3), ("s3a://x/2.zip", "c.csv", 2, "q1", 1),
    ]


def test_zip_bad_line_fails(spark):
    bad = _zip({"a.csv": EXPECTED_HEADER + "\nq1,b,c,d,x,2001,1\n"})
    with pytest.raises(Exception, match="line rules"):
        zip_fact_rows(_archives(spark, {"p.zip": bad})).collect()


def _python_rows(archives):
    """Every data line of every CSV member, parsed in plain Python."""
    rows = []
    for row in archives.select("path", "content").toLocalIterator():
        with zipfile.ZipFile(io.BytesIO(row.content)) as archive:
            for name in archive.namelist():
                if not name.endswith(".csv"):
                    continue
                lines = archive.read(name).decode().split("\n")
                if lines and lines[-1] == "":
                    lines.pop()
                for number, line in enumerate(lines[1:], start=2):
                    f = line.removesuffix("\r").split(",")
                    rows.append((row.path, name, number, f[0], f[1], f[2], f[3], int(f[4]), int(f[5]), int(f[6])))
    return rows


def test_zip_table_matches_python_parse(spark, root):
    from countwise.tables import load_table

    archives = load_table(spark, root, "incident_archives")
    expected = _python_rows(archives)
    got = [tuple(r) for r in zip_fact_rows(archives).collect()]
    assert sorted(got) == sorted(expected)


def test_archive_export_counts_match_direct_reports(spark, small_root):
    from countwise import jobs
    from countwise.plans import reports as R
    from countwise.tables import FACT_COLUMNS, load_table

    facts = zip_fact_rows(load_table(spark, small_root, "incident_archives")).select(*FACT_COLUMNS)
    counts = {(r.report, r.format): r.row_count for r in jobs.archive_report_suite(spark, small_root).collect()}
    for report in R.SUITE_REPORTS:
        n = report.build(facts).count()
        assert counts[(report.stem, "csv")] == counts[(report.stem, "parquet")] == n
    years = [r.year for r in facts.select("year").distinct().collect()]
    for year in years:
        n = facts.where(F.col("year") == year).select("major_category").distinct().count()
        assert counts[(f"crime_percentage_{year}", "parquet")] == n


def test_locations_and_object_scan(spark, scratch):
    assert split_location("bucket/a/b.csv") == ("bucket", "a/b.csv")
    assert object_uri("s3a://", "bucket/k.zip") == "s3a://bucket/k.zip"
    store = "file://" + scratch
    os.makedirs(os.path.join(scratch, "bkt", "in"))
    with open(os.path.join(scratch, "bkt", "in", "f.csv"), "w") as out:
        out.write(EXPECTED_HEADER + "\nq,b,c,d,1,2001,1\n\nq,b,c,d,2,2002,2\r\n")
    with open(os.path.join(scratch, "bkt", "in", "f.zip"), "wb") as out:
        out.write(_zip({"m.csv": EXPECTED_HEADER + "\nz,b,c,d,5,2001,1\n"}))
    rows = [tuple(r) for r in scan_object(spark, store, "bkt/in/f.csv").orderBy("line_no").collect()]
    assert rows == [(None, 2, "q", "b", "c", "d", 1, 2001, 1), (None, 4, "q", "b", "c", "d", 2, 2002, 2)]
    zipped = [tuple(r) for r in scan_object(spark, store, "bkt/in/f.zip").collect()]
    assert zipped == [("m.csv", 2, "z", "b", "c", "d", 5, 2001, 1)]
    assert read_archives(spark, store + "/bkt/in/f.zip").count() == 1
    # The folder also holds f.csv; only the archive is read.
    assert [r.path.endswith("f.zip") for r in read_archives(spark, store + "/bkt/in").collect()] == [True]


def _python_reason(line: str):
    """The line rules written out in plain Python, for comparison."""
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split(",")
    if len(fields) < 7:
        return "too_few_fields"
    for text in fields[4:7]:
        body = text[1:] if text[:1] in "+-" else text
        if not body or any(ch not in "0123456789" for ch in body):
            return "bad_integer"
        if not -(2**31) <= int(text) <= 2**31 - 1:
            return "bad_integer"
    return None


def test_line_breaks_in_quoted_text_need_multi_line(spark, scratch):
    from countwise.sources.csv import read_fact_csv
    from countwise.tables import EXPECTED_HEADER

    path = os.path.join(scratch, "breaks.csv")
    with open(path, "w") as out:
        out.write(EXPECTED_HEADER + '\nq,"North\nside",c,d,1,2001,1\n')
    assert [r.borough for r in read_fact_csv(spark, path, multi_line=True).collect()] == ["North\nside"]
    with pytest.raises(Exception):
        read_fact_csv(spark, path).collect()


def test_invalid_utf8_in_an_archive_fails_the_job(spark):
    import io
    import zipfile

    from countwise.sources.archives import zip_fact_rows
    from countwise.tables import EXPECTED_HEADER

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        # The byte is broken on purpose.
        archive.writestr("a.csv", EXPECTED_HEADER.encode() + b"\nq,N\xff,c,d,1,2001,1\n")
    archives = spark.createDataFrame([("x.zip", buffer.getvalue())], "path string, content binary")
    with pytest.raises(Exception, match="UnicodeDecodeError|invalid start byte"):
        zip_fact_rows(archives).collect()
