"""The streaming panel survives a stop and restart and equals the batch panel."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orglink.plans import panel as P
from orglink.sources.extracts import Extracts
from orglink.streaming import directory as S


def test_stream_with_restart_equals_batch(spark, data_dir, scratch):
    x = Extracts(spark, os.path.join(data_dir, "sf0.001"))
    lines = x.directory()
    source, table, ck = (os.path.join(scratch, p) for p in ("source", "table", "ck"))
    cut = lines.select(F.percentile_approx("line_no", 0.5)).first()[0]
    halves = [lines.where(F.col("line_no") <= cut), lines.where(F.col("line_no") > cut)]
    rollup_table, rollup_ck = os.path.join(scratch, "rollup"), os.path.join(scratch, "rollup_ck")
    for i, part in enumerate(halves):
        # The second arrival repeats some lines of the first: they must count once.
        part = part if i == 0 else part.unionByName(lines.where(F.col("line_no") <= cut).limit(50))
        part.write.mode("append").parquet(os.path.join(source, f"arrival={i}"))
        stream = spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true").parquet(source)
        S.start_panel_sink(S.panel_stream(stream, x.layouts()), table, ck).awaitTermination()
        stream = spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true").parquet(source)
        rollup = S.person_rollup(S.tagged_stream(stream, x.layouts(), x.registry(), extra=["loaded_at"]))
        S.start_rollup_sink(rollup, rollup_table, rollup_ck).awaitTermination()
    got = spark.read.parquet(table).select(*P.PANEL_COLUMNS)
    want = P.build_directory_panel(lines, x.layouts())
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    lines_per_person = {r.npi: r.lines for r in S.read_rollup(spark, rollup_table).collect()}
    want_lines = {r.npi: r["count"] for r in want.where("npi IS NOT NULL").groupBy("npi").count().collect()}
    assert lines_per_person == want_lines


def test_rollup_publishes_only_changed_people_and_survives_a_replay(spark, scratch):
    source, table, ck = (os.path.join(scratch, p) for p in ("source", "table", "ck"))
    schema = "npi string, nonprofit_hosp int, nonprofit_pgp int, loaded_at timestamp"
    arrivals = [[("1", 0, 0, 1), ("2", 1, 0, 2)], [("1", 0, 1, 3), (None, 1, 1, 3)], [("3", 0, 0, 4), ("1", 0, 0, 2)]]
    for rows in arrivals:
        part = spark.createDataFrame(rows, "npi string, nonprofit_hosp int, nonprofit_pgp int, t long")
        part.withColumn("loaded_at", F.timestamp_seconds("t")).drop("t").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        S.start_rollup_sink(S.person_rollup(stream), table, ck).awaitTermination()
    published = spark.read.parquet(table)
    per_batch = [{r.npi for r in published.where(F.col("batch") == b.batch).collect()}
                 for b in published.select("batch").distinct().orderBy("batch").collect()]
    assert per_batch == [{"1", "2"}, {"1"}, {"1", "3"}]
    want = {("1", 0, 1, 3, 3), ("2", 1, 0, 1, 2), ("3", 0, 0, 1, 4)}

    def state():
        rows = S.read_rollup(spark, table).withColumn("t", F.unix_timestamp("last_loaded_at")).collect()
        return {(r.npi, r.nonprofit_hosp, r.nonprofit_pgp, r.lines, r.t) for r in rows}

    assert state() == want
    # A stop between publishing and committing replays the last batch: forget its commit.
    last = max(int(n) for n in os.listdir(os.path.join(ck, "commits")) if n.isdigit())
    for marker in (str(last), f".{last}.crc"):
        os.remove(os.path.join(ck, "commits", marker))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    S.start_rollup_sink(S.person_rollup(stream), table, ck).awaitTermination()
    assert state() == want
