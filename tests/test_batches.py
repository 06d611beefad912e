"""Wide rows pass through tasks in small slices, and none is lost."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from histoframe.operators import features, images, networks
from histoframe.session import ship_package

ROWS = 1500


def wide(**columns) -> pa.RecordBatch:
    values = np.random.default_rng(0).random((ROWS, images.FEATURES), np.float32)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(ROWS + 1, dtype=np.int32) * images.FEATURES), pa.array(values.reshape(-1)))
    return pa.RecordBatch.from_pydict({"instance_id": np.arange(ROWS), "features": lists, "z": lists, "x": lists, **columns})


def check_slices(found) -> None:
    found = list(found)
    assert max(b.num_rows for b in found) <= 1024
    assert np.concatenate([b.column("instance_id").to_numpy() for b in found]).tolist() == list(range(ROWS))


def test_standardising():
    check_slices(images._standardise_batches([wide()], 0.5, 2.0, ["instance_id"]))


def test_projection():
    check_slices(features._project_batches([wide()], 0.5, np.ones((images.FEATURES, 2)), ["instance_id"]))


def test_network_scores():
    sizes = [images.FEATURES, 4, 2]
    check_slices(networks._predict_batches([wide()], networks.flatten(networks.init_mlp(sizes, 0)), sizes, ["instance_id"], "x"))


def test_python_gets_few_bytes_at_once(spark):
    ship_package(spark)
    rows = spark.range(0, 2000, 1, 1).select(F.array_repeat(F.lit(1.0), images.FEATURES).alias("x"))
    sizes = [r.n for r in rows.mapInArrow(
        lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long").collect()]
    assert sum(sizes) == 2000 and max(sizes) * images.FEATURES * 8 <= 5 << 20
