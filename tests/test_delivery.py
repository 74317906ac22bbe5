"""Sending from streams: every record once, also after a restart or a repeated batch."""

import json
import os
import uuid

from pyspark.sql import functions as F

from eventworks.plans.sensors import sensor_documents
from eventworks.streaming.delivery import deliver_stream
from eventworks.streaming.jobs import ingest_landing_files


class Recorder:
    """Keeps what it is sent in a file of its own for each connection."""

    def __init__(self, folder):
        self.out = open(os.path.join(folder, uuid.uuid4().hex), "w")

    def send(self, records):
        self.out.writelines(json.dumps(r) + "\n" for r in records)

    def close(self):
        self.out.close()


def test_a_client_gets_every_record_once(spark, sf_small, tmp_path):
    readings = spark.read.parquet(f"{sf_small}/sensor_readings.parquet")
    src, box = str(tmp_path / "src"), str(tmp_path / "box")
    os.mkdir(box)
    for piece in range(3):
        readings.where(F.col("arrival_seq") % 3 == piece).repartition(2).write.mode("append").parquet(src)
        for _ in range(2):
            stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).parquet(src)
            deliver_stream(stream, sensor_documents, str(tmp_path / "out"), lambda: Recorder(box))
    got = [json.loads(line) for name in os.listdir(box) for line in open(os.path.join(box, name))]
    want = [r.asDict() for r in sensor_documents(readings).collect()]
    assert sorted(got, key=lambda r: int(r["doc_id"])) == sorted(want, key=lambda r: int(r["doc_id"]))
    assert spark.read.parquet(str(tmp_path / "out" / "sent")).count() == len(want)


def test_lines_of_a_file_read_in_many_parts(spark, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    lines = [f"line {i} " + "x" * (i % 50) if i % 9 else "" for i in range(3000)]
    (src / "big.log").write_text("".join(line + "\n" for line in lines))
    (src / "big.log.tmp").write_text("half a li")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        for _ in range(2):
            ingest_landing_files(spark, str(src), str(tmp_path / "table"), str(tmp_path / "ckpt"))
            (src / "late.log").write_text("a\r\nb\n")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    table = spark.read.parquet(str(tmp_path / "table"))
    got = {(r["file_path"], r["line_no"]): r["line"] for r in table.collect()}
    assert got == {**{("/big.log", i): line for i, line in enumerate(lines, 1)}, ("/late.log", 1): "a\r", ("/late.log", 2): "b"}
