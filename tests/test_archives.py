"""Unpacking zipped log archives on executors."""

from __future__ import annotations

import io
import zipfile

from loglens.sources.archives import archive_problems, one_archive_per_batch, unpack_log_archives

HEADER = "ip,date,time,zone,cik,accession,extention,code,size,idx,norefer,noagent,find,crawler,browser"
# Made-up log lines in the raw log's shape.
LINE_A = "1.2.3.abc,2017-06-24,00:00:01,0.0,1200.0,0001-17-000001,-index.htm,200.0,10.0,1.0,0.0,0.0,9.0,0.0,"
LINE_B = "4.5.6.xyz,2017-06-24,00:00:02,0.0,,0001-17-000002,x.htm,404.0,,0.0,0.0,0.0,,1.0,"


def zipped(member: str, text: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(member, text)
    return buf.getvalue()


def test_unpack_skips_headers_and_reports_problems(spark):
    good = zipped("log20170624.csv", "\n".join([HEADER, LINE_A, HEADER, LINE_B, LINE_A]) + "\n")
    rows = [
        ("https://h/a/log20170624.zip", "/x/1", good),
        ("https://h/a/log20170624.zip", "/x/2", good),
        ("https://h/a/log20170625.zip", "/x/3", good[:40]),
        ("https://h/a/log20170626.zip", "/x/4", zipped("other.csv", HEADER + "\n" + LINE_A)),
    ]
    listing = spark.createDataFrame(rows, "url string, path string, content binary")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    with one_archive_per_batch(spark):
        out = unpack_log_archives(listing).collect()
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
    assert len(out) == 3
    assert sorted(r.ip for r in out) == ["1.2.3.abc", "1.2.3.abc", "4.5.6.xyz"]
    b = [r for r in out if r.ip == "4.5.6.xyz"][0]
    assert (b.cik, b.code, b.browser, b.crawler) == (None, "404.0", None, "1.0")
    problems = sorted((r.url.rsplit("/", 1)[1], r.problem) for r in archive_problems(listing).collect())
    assert problems == [("log20170625.zip", "unreadable_archive"), ("log20170626.zip", "missing_member")]


def test_ingest_equals_plain_unzip_of_real_archives(spark, data_dir):
    import pyarrow.parquet as pq

    from loglens.plans.landing import ingest_log_archives

    root = data_dir / "sf0.001"
    listing = pq.read_table(root / "log_archives.parquet").to_pylist()
    expected = []
    for url in sorted({r["url"] for r in listing}):
        row = min((r for r in listing if r["url"] == url), key=lambda r: r["path"])
        member = url.rsplit("/", 1)[1].split(".", 1)[0] + ".csv"
        try:
            with zipfile.ZipFile(io.BytesIO(row["content"])) as zf:
                if member not in zf.namelist():
                    continue
                lines = zf.read(member).decode("utf-8").splitlines()
        except zipfile.BadZipFile:
            continue
        for line in lines[1:]:
            if line == lines[0]:
                continue
            fields = [f if f != "" else None for f in line.split(",")][:15]
            expected.append((url, *(fields + [None] * (15 - len(fields)))))
    got = [tuple(r) for r in ingest_log_archives(spark, str(root)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
