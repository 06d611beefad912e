"""Tables that batches are merged into by key.

A table is a folder. Its rows lie in buckets of their key's hash below ``rows/``, and each file in
``versions/`` names the folder of every bucket at one time. A merge rewrites the buckets that its batch
touches into new folders and then adds one version file. Until that file is there, readers see the table as
it was, so a merge that stops halfway changes nothing. Older versions stay readable. Of two merges at the same
time, the later one finds its number taken and starts over from the other's result.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import run_folder


def merge_rows(batch: DataFrame, path: str, key: list[str], newest: Callable[[DataFrame], DataFrame],
               buckets: int = 64) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` and return the whole table as it then stands.

    ``newest`` picks the row to keep of those with equal ``key`` and may drop rows for good. It gets old and
    new rows together, with equal columns. ``buckets`` counts when the table is made: a merge hands each
    bucket to one task. Merging a batch twice changes nothing if ``newest`` doesn't mind repeated rows.
    """
    spark = batch.sparkSession
    incoming = run_folder(spark, "merge")
    picked = newest(batch)
    picked.write.parquet(incoming)
    batch = spark.read.schema(picked.schema).parquet(incoming)
    while True:
        number, state = _latest(spark, path)
        state = state or {"buckets": buckets, "schema": picked.schema.jsonValue(), "folders": {}}
        bucket = F.pmod(F.xxhash64(*key), F.lit(state["buckets"])).cast("int")
        touched = [str(r[0]) for r in batch.select(bucket).distinct().collect()]  # one of ``buckets`` each
        if touched:
            old = _rows(spark, path, state, touched)
            name = uuid.uuid4().hex[:12]
            (newest(old.unionByName(batch.select(*old.columns))).withColumn("bucket", bucket).repartition("bucket")
             .write.partitionBy("bucket").parquet(f"{path}/rows/{name}"))
            state["folders"].update({b: f"{name}/bucket={b}" for b in touched})
        if _add_version(spark, path, number + 1, state):
            return _rows(spark, path, state)


def read_merged(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table at ``path`` as its last merge left it, or as its ``version`` th one did."""
    state = _latest(spark, path)[1] if version is None else _version(spark, path, version)
    if state is None:
        raise FileNotFoundError(f"no merged table at {path}")
    return _rows(spark, path, state)


def _rows(spark: SparkSession, path: str, state: dict, some: list[str] | None = None) -> DataFrame:
    schema = StructType.fromJson(state["schema"])
    folders = [f"{path}/rows/{f}" for b, f in state["folders"].items() if some is None or b in some]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _files(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _latest(spark: SparkSession, path: str) -> tuple[int, dict | None]:
    _, folder, fs = _files(spark, f"{path}/versions")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    number = max((int(n[:-5]) for n in names if n.endswith(".json")), default=0)
    return number, _version(spark, path, number) if number else None


def _version(spark: SparkSession, path: str, number: int) -> dict:
    text = spark.read.text(f"{path}/versions/{number:08d}.json", wholetext=True).first()[0]
    return json.loads(text)


def _add_version(spark: SparkSession, path: str, number: int, state: dict) -> bool:
    """Write the version file in full under another name, then rename it; false if the number is taken."""
    jvm, draft, fs = _files(spark, f"{path}/drafts/{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(json.dumps(state).encode())
    out.close()
    final = jvm.org.apache.hadoop.fs.Path(f"{path}/versions/{number:08d}.json")
    fs.mkdirs(final.getParent())
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(draft, final, spark.sparkContext._gateway.new_array(rename, 0))
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True
