"""Label files as CSV: columns by header name, malformed numbers, an absent optional file."""

from __future__ import annotations

import os
import tempfile

from histoframe.operators import labels as L
from histoframe.sources.tables import (CELL_LABELS, EXTRA_LABELS, read_label_file,
                                       read_optional_label_file)


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_labels_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="labels-csv-")
    # made-up label rows: columns out of order, one malformed id and one malformed type
    main = _write(folder, "main.csv",
                  "patient_id,instance_id,image_name,is_cancerous,cell_type,cell_type_name\n"
                  "1,10,10.png,1,2,epithelial\n"
                  "1,11,11.png,0,0,fibroblast\n"
                  "2,x12,12.png,0,1,inflammatory\n"
                  "2,13,13.png,0,seven,others\n")
    extra = _write(folder, "extra.csv",
                   "instance_id,patient_id,image_name,is_cancerous\n"
                   "20,3,20.png,1\n")
    m = read_label_file(spark, main, CELL_LABELS)
    assert m.columns == ["instance_id", "patient_id", "image_name", "cell_type_name",
                         "cell_type", "is_cancerous"]
    rows = {r.image_name: r for r in m.collect()}
    assert rows["10.png"].instance_id == 10 and rows["10.png"].cell_type == 2
    assert rows["12.png"].instance_id is None
    assert rows["13.png"].cell_type is None
    e = read_optional_label_file(spark, extra, EXTRA_LABELS)
    assert e.count() == 1
    assert read_optional_label_file(spark, os.path.join(folder, "absent.csv"), EXTRA_LABELS) is None
    types = spark.createDataFrame(
        [(0, "fibroblast"), (1, "inflammatory"), (2, "epithelial"), (3, "others")],
        "cell_type int, cell_type_name string")
    merged = {r.instance_id: r for r in L.ingest_labels(m, e, types).collect()}
    assert merged[10].source == "main" and merged[20].source == "extra"
    assert merged[20].cell_type is None
    assert 13 not in merged
