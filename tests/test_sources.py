import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from podium.plans.landing_quality import landing_bad_lines, landing_row_counts
from podium.session import run_dir
from podium.sources.jdbc import AppendTable, JdbcTable, range_read_options
from podium.sources.landing import parse_landed, read_csv_files
from podium.sources.remote import remote_ingest
from podium.sources.snapshots import VersionedTable, latest_per_key
from podium.sources.topics import Topic, kafka_options


def test_kafka_options_build_plain_login():
    # Made-up broker address and credentials for the test.
    options = kafka_options("broker:9092", "SASL_PLAINTEXT", "PLAIN", "user", 'pa"ss')
    assert options["kafka.bootstrap.servers"] == "broker:9092"
    assert options["kafka.security.protocol"] == "SASL_PLAINTEXT"
    assert 'username="user"' in options["kafka.sasl.jaas.config"]
    assert 'password="pa\\"ss"' in options["kafka.sasl.jaas.config"]


def test_jdbc_range_options_and_table_options():
    options = range_read_options("athlete_id", 1, 1000, 8)
    assert options["partitionColumn"] == "athlete_id"
    assert options["numPartitions"] == "8"
    with pytest.raises(ValueError):
        range_read_options("athlete_id", 10, 1, 2)
    # Made-up connection details for the test.
    table = JdbcTable("jdbc:mysql://db/x", "athlete_bio", {"user": "u"})
    assert table.options() == {"url": "jdbc:mysql://db/x", "dbtable": "athlete_bio", "user": "u"}


def test_topic_publish_appends_with_increasing_offsets(spark):
    topic = Topic("t", path=f"{run_dir(spark, 'test-topic')}/t")
    first = spark.createDataFrame([('{"a":1}',), ('{"a":2}',)], "value string")
    topic.publish(first)
    topic.publish(spark.createDataFrame([('{"a":3}',)], "value string"))
    rows = topic.read(spark).orderBy("offset").collect()
    assert [json.loads(bytes(r.value))["a"] for r in rows][-1] == 3
    assert len(rows) == 3 and len({r.offset for r in rows}) == 3
    assert all(r.key is None and r.topic == "t" for r in rows)
    assert max(r.offset for r in rows[:2]) < rows[2].offset


def test_append_table_keeps_earlier_rows(spark):
    table = AppendTable(path=f"{run_dir(spark, 'test-append')}/t")
    rows = spark.createDataFrame([(1,)], "x int")
    table.append(rows)
    table.append(rows)
    assert table.read(spark).count() == 2


def test_versioned_table_upserts_with_null_keys(spark):
    table = VersionedTable(f"{run_dir(spark, 'test-keyed')}/k", ("g",))
    table.merge(spark, spark.createDataFrame([(None, 1.0), ("a", 2.0)], "g string, v double"), 0)
    table.merge(spark, spark.createDataFrame([(None, 5.0)], "g string, v double"), 1)
    got = {r.g: r.v for r in table.read(spark).collect()}
    assert got == {None: 5.0, "a": 2.0}
    assert table.versions(spark) == [0, 1]


def test_latest_per_key_takes_largest_order(spark):
    df = spark.createDataFrame([(None, 1, 1.0), (None, 2, 2.0), ("x", 1, 3.0)], "g string, b long, v double")
    assert {(r.g, r.v) for r in latest_per_key(df, ["g"], "b").collect()} == {(None, 2.0), ("x", 3.0)}


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_landed_lines_parse_leniently(spark):
    # Made-up extract lines: short, long, quoted, carriage return, empty.
    rows = [
        ("landing/k/a.csv", 1, "id,name,score,flag"),
        ("landing/k/a.csv", 2, '1,"Smith, J",1.5,True'),
        ("landing/k/a.csv", 3, "2,Lee\r"),
        ("landing/k/a.csv", 4, ""),
        ("landing/k/a.csv", 5, "3,Kim,NaN,false,extra"),
        ("landing/k/b.csv", 1, "id,name,score,flag"),
        ("landing/k/b.csv", 2, "4, Ode ,,"),
        ("landing/other/c.csv", 1, "x"),
        ("landing/other/c.csv", 2, "y"),
    ]
    typed, columns = parse_landed(_lines(spark, rows), "k")
    assert [(c.name, c.type) for c in columns] == [
        ("id", "int"),
        ("name", "string"),
        ("score", "double"),
        ("flag", "boolean"),
    ]
    got = sorted(typed.collect(), key=lambda r: r.id)
    assert [tuple(r) for r in got][0] == (1, "Smith, J", 1.5, True)
    assert tuple(got[1]) == (2, "Lee", None, None)
    assert got[2].id == 3 and got[2].flag is False
    assert tuple(got[3]) == (4, " Ode ", None, None)

    counts = {r.path: tuple(r)[1:] for r in landing_row_counts(_lines(spark, rows)).collect()}
    assert counts["landing/k/a.csv"] == (5, 3, 1, 1)
    bad = {(r.path, r.line_no): (r.fields, r.expected) for r in landing_bad_lines(_lines(spark, rows)).collect()}
    assert bad == {("landing/k/a.csv", 3): (2, 4), ("landing/k/a.csv", 4): (0, 4), ("landing/k/a.csv", 5): (5, 4)}


def test_csv_files_scan(spark):
    folder = tempfile.mkdtemp(prefix="podium-csv-")
    with open(os.path.join(folder, "a.csv"), "w") as out:
        out.write("id,w\n1,70\n2,70-75\n")
    df = read_csv_files(spark, folder)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "string"]
    assert read_csv_files(spark, folder, schema="id long, w string").count() == 2


def test_remote_ingest_copies_files_and_fails_on_missing(spark):
    source = tempfile.mkdtemp(prefix="podium-remote-")
    with open(os.path.join(source, "athlete_bio.csv"), "w") as out:
        out.write("athlete_id\n1\n")
    base = run_dir(spark, "test-ingest")
    manifest = spark.createDataFrame([("athlete_bio", f"file://{source}/athlete_bio.csv")], "table string, url string")
    report = remote_ingest(spark, manifest, f"{base}/landing", f"{base}/report").collect()
    assert report[0].bytes == os.path.getsize(os.path.join(source, "athlete_bio.csv"))
    assert open(report[0].path).read() == "athlete_id\n1\n"
    missing = spark.createDataFrame([("athlete_bio", f"file://{source}/nope.csv")], "table string, url string")
    with pytest.raises(Exception):
        remote_ingest(spark, missing, f"{base}/landing2", f"{base}/report2")


def test_topic_reads_one_segment_of_a_folder(spark, sf001):
    topic = Topic("athlete_event_results", path=sf001, segment_glob="result_messages.parquet")
    assert topic.read(spark).count() == spark.read.parquet(os.path.join(sf001, "result_messages.parquet")).count()
    assert topic.read(spark).where(F.col("value").isNull()).count() >= 0


def test_versioned_table_expires_its_own_old_versions(spark):
    table = VersionedTable(f"{run_dir(spark, 'test-expire')}/k", ("g",))
    for version in range(4):
        table.merge(spark, spark.createDataFrame([("a", float(version))], "g string, v double"), version)
    assert table.versions(spark) == [2, 3]
    assert table.read(spark).first().v == 3.0


def test_kafka_topic_options():
    # Made-up broker address for the test.
    topic = Topic("t", bootstrap_servers="b:9092", client_options={"kafka.security.protocol": "SSL"}, min_read_partitions=64)
    options = topic._kafka()
    assert options == {"kafka.bootstrap.servers": "b:9092", "kafka.security.protocol": "SSL", "minPartitions": "64"}
    assert topic.is_kafka and not Topic("t", path="/x").is_kafka


class _FakeResponse:
    """A made-up HTTP response for the download tests."""

    def __init__(self, status, body=b"a,b\n1,2\n"):
        self.status = status
        self._body = [body]

    def read(self, size=-1):
        return self._body.pop() if self._body else b""

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_fetch_accepts_only_status_200(tmp_path, monkeypatch):
    from podium.sources import remote

    target = tmp_path / "landing" / "t.csv"
    monkeypatch.setattr(remote.urllib.request, "urlopen", lambda url, timeout: _FakeResponse(200))
    assert remote.fetch("https://example.invalid/t.csv", str(target), 5) == 8
    assert target.read_bytes() == b"a,b\n1,2\n"
    assert [p.name for p in target.parent.iterdir()] == ["t.csv"]
    for status in (204, 302, 500):
        monkeypatch.setattr(remote.urllib.request, "urlopen", lambda url, timeout, s=status: _FakeResponse(s))
        with pytest.raises(RuntimeError):
            remote.fetch("https://example.invalid/t.csv", str(tmp_path / "other.csv"), 5)
    assert not (tmp_path / "other.csv").exists()


def test_topic_over_a_folder_or_a_single_file(spark, sf001):
    from podium.sources.topics import topic_over_table

    single = topic_over_table(spark, "t", os.path.join(sf001, "result_messages.parquet"))
    assert single.segment_glob == "result_messages.parquet"
    folder = f"{run_dir(spark, 'test-topic-folder')}/result_messages.parquet"
    single.read(spark).write.parquet(folder)
    as_folder = topic_over_table(spark, "t", folder)
    assert as_folder.segment_glob is None
    assert as_folder.read(spark).count() == single.read(spark).count()


def test_header_byte_order_mark_is_dropped():
    from podium.sources.landing import split_header

    assert split_header("\ufeffathlete_id,name\r") == ["athlete_id", "name"]
    assert split_header('a,"b,c"') == ["a", "b,c"]
