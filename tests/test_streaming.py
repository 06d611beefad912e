"""Streams fed in shuffled arrival files, stopped and restarted, end equal to the batch jobs."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from conftest import as_rows
from histoframe.plans import evaluation, history, images, labels
from histoframe.sources.tables import read_table
from histoframe.streaming import jobs as J


def arrivals(src_root: str, table: str, parts: int, seed: int) -> list[tuple[str, object]]:
    """Slices of a table in a shuffled order, as (file name, arrow table)."""
    t = pq.read_table(f"{src_root}/{table}.parquet")
    idx = list(range(t.num_rows))
    random.Random(seed).shuffle(idx)
    step = max(1, -(-len(idx) // parts))
    return [(f"{table}-{i:03d}.parquet", t.take(idx[s:s + step]))
            for i, s in enumerate(range(0, len(idx), step))]


def land(folder: str, files) -> None:
    for name, tbl in files:
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        pq.write_table(tbl, f"{folder}/{name}")


def two_waves(tmp_path, src, tables, run, in_folders: bool = False):
    """Deliver half the files, run; deliver the rest, run again on the same progress.

    With ``in_folders`` each table is a folder of part files, as Spark writes it.
    """
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    files = [(f"{t}.parquet/part-{name}" if in_folders else name, rows)
             for t in tables for name, rows in arrivals(src, t, 6, seed=11)]
    random.Random(5).shuffle(files)
    land(landing, files[: len(files) // 2])
    run(landing, out)
    land(landing, files[len(files) // 2:])
    return run(landing, out)


def test_history_stream_matches_batch(spark, sf001, tmp_path):
    got = two_waves(tmp_path, sf001, ["epoch_log"],
                    lambda f, o: J.history_stream(spark, f, o, files_per_batch=1))
    assert as_rows(got.collect()) == as_rows(history.history_compaction(spark, sf001).collect())


def test_label_stream_matches_batch(spark, sf001, tmp_path):
    types, out = read_table(spark, sf001, "cell_types"), []

    def stream(folder, target):
        out.append(target)
        return J.label_stream(spark, folder, target, types, files_per_batch=2)

    got = two_waves(tmp_path, sf001, ["cell_labels", "extra_labels"], stream)
    assert as_rows(got.collect()) == as_rows(labels.label_ingest(spark, sf001).collect())
    rejected = J.stream_quarantine(spark, out[-1])
    want = labels.label_quarantine(spark, sf001)
    assert want.where("reason = 'conflict'").count() > 0
    assert as_rows(rejected.select(*want.columns).collect()) == as_rows(want.collect())


def test_score_stream_matches_batch(spark, sf001, tmp_path):
    got = two_waves(tmp_path, sf001, ["model_scores"],
                    lambda f, o: J.score_stream(spark, f, o, files_per_batch=2))
    assert as_rows(got.collect()) == as_rows(evaluation.macro_metrics(spark, sf001).collect())


def test_image_stream_decodes_each_file_once(spark, sf001, tmp_path):
    got = two_waves(tmp_path, sf001, ["image_files"],
                    lambda f, o: J.image_stream(spark, f, o, files_per_batch=2))
    want = images.image_decode(spark, sf001)
    assert got.count() == want.count() == got.select("path").distinct().count()
    assert as_rows(got.select("path", "resized", "pixels").collect()) == \
        as_rows(want.select("path", "resized", "pixels").collect())


def test_image_stream_reads_a_table_of_part_files(spark, sf0001, tmp_path):
    got = two_waves(tmp_path, sf0001, ["image_files"], lambda f, o: J.image_stream(spark, f, o), in_folders=True)
    want = images.image_decode(spark, sf0001)
    assert as_rows(got.select("path", "pixels").collect()) == as_rows(want.select("path", "pixels").collect())


def test_history_stream_reads_a_table_of_part_files(spark, sf001, tmp_path):
    got = two_waves(tmp_path, sf001, ["epoch_log"], lambda f, o: J.history_stream(spark, f, o), in_folders=True)
    assert as_rows(got.collect()) == as_rows(history.history_compaction(spark, sf001).collect())


def test_score_stream_reads_a_table_of_part_files(spark, sf001, tmp_path):
    got = two_waves(tmp_path, sf001, ["model_scores"], lambda f, o: J.score_stream(spark, f, o), in_folders=True)
    assert as_rows(got.collect()) == as_rows(evaluation.macro_metrics(spark, sf001).collect())


def test_label_stream_reads_tables_of_part_files(spark, sf001, tmp_path):
    types, out = read_table(spark, sf001, "cell_types"), str(tmp_path / "out")
    got = two_waves(tmp_path, sf001, ["cell_labels", "extra_labels"],
                    lambda f, o: J.label_stream(spark, f, o, types), in_folders=True)
    assert as_rows(got.collect()) == as_rows(labels.label_ingest(spark, sf001).collect())
    want = labels.label_quarantine(spark, sf001)
    assert as_rows(J.stream_quarantine(spark, out).select(*want.columns).collect()) == as_rows(want.collect())


def test_label_stream_runs_without_extra_labels(spark, sf0001, tmp_path):
    types = read_table(spark, sf0001, "cell_types")
    got = two_waves(tmp_path, sf0001, ["cell_labels"], lambda f, o: J.label_stream(spark, f, o, types))
    assert {r["source"] for r in got.select("source").distinct().collect()} == {"main"}
