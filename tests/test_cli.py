"""The command-line export on each input format."""

from __future__ import annotations

import os

import pytest

from countwise.cli import main
from countwise.tables import EXPECTED_HEADER, load_facts


def test_export_from_parquet_and_resume(spark, small_root, scratch, capsys):
    destination = os.path.join(scratch, "out")
    source = os.path.join(small_root, "incident_counts.parquet")
    assert main(["export", "--input", source, "--destination", destination, "--files", "2"], spark) == 0
    printed = capsys.readouterr().out.splitlines()
    counts = {tuple(line.split("\t")[:2]): int(line.split("\t")[2]) for line in printed}
    boroughs = load_facts(spark, small_root).select("borough").distinct().count()
    assert counts[("borough", "csv")] == counts[("borough", "parquet")] == boroughs
    assert main(["export", "--input", source, "--destination", destination, "--resume"], spark) == 0


def _counts(text):
    return {(l.split("\t")[0], l.split("\t")[1]): int(l.split("\t")[2]) for l in text.splitlines()}


def test_export_from_zip_archives_and_csv_files(spark, scratch, capsys):
    import io
    import zipfile

    drop = os.path.join(scratch, "drop")
    os.makedirs(drop)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("data/a.csv", EXPECTED_HEADER + "\nq,N,c,d,1,2001,1\nr,S,c,d,2,2001,2\n")
        archive.writestr("README.txt", "not data\n")
    with open(os.path.join(drop, "batch.zip"), "wb") as out:
        out.write(buffer.getvalue())
    assert main(["export", "--input", os.path.join(drop, "batch.zip"),
                 "--destination", os.path.join(scratch, "from_zip")], spark) == 0
    assert _counts(capsys.readouterr().out)[("borough", "parquet")] == 2

    with open(os.path.join(drop, "plain.csv"), "w") as out:
        out.write(EXPECTED_HEADER + '\nq,"N, north",c,d,1,2001,1\n')
    assert main(["export", "--input", os.path.join(drop, "plain.csv"),
                 "--destination", os.path.join(scratch, "from_csv")], spark) == 0
    assert _counts(capsys.readouterr().out)[("total_crimes_by_borough", "csv")] == 1
