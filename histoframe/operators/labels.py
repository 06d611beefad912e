"""Label ingest, validation and profiling.

The main label file carries cell types; the extra file carries only the
cancer flag. Both are tagged with their cohort, unioned by name and
validated. Each cell id keeps exactly one row or is quarantined whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import md5_order_key
from ..functions.lookup import literal_map, lookup

MERGED_COLUMNS = ["instance_id", "patient_id", "image_name", "source", "cell_type",
                  "cell_type_name", "is_cancerous"]
# Columns that must agree for two raw rows of one cell id to be the same row.
COMPARED = ["patient_id", "image_name", "cell_type", "is_cancerous", "source"]
BINARY_NAMES = {0: "non-cancerous", 1: "cancerous"}

QUARANTINE_COLUMNS = ["instance_id", "patient_id", "source", "image_name", "cell_type", "is_cancerous", "reason"]


def tag_cohorts(main: DataFrame, extra: DataFrame | None) -> DataFrame:
    """Union of both label files with a ``source`` column; raw names dropped."""
    rows = main.select("instance_id", "patient_id", "image_name",
                       F.col("cell_type").cast("int").alias("cell_type"),
                       F.col("is_cancerous").cast("int").alias("is_cancerous"),
                       F.lit("main").alias("source"))
    if extra is not None:
        rows = rows.unionByName(
            extra.select("instance_id", "patient_id", "image_name",
                         F.lit(None).cast("int").alias("cell_type"),
                         F.col("is_cancerous").cast("int").alias("is_cancerous"),
                         F.lit("extra").alias("source")))
    return rows


def rejection_reason(cell_type: Column, is_cancerous: Column, source: Column) -> Column:
    """Row-level reason ('bad_flag', 'bad_type') or null for a row that may stay."""
    bad_flag = is_cancerous.isNull() | ~is_cancerous.isin(0, 1)
    bad_type = (source == "main") & (cell_type.isNull() | ~cell_type.between(0, 3))
    return (F.when(bad_flag, F.lit("bad_flag"))
            .when(bad_type, F.lit("bad_type")))


def _per_id(rows: DataFrame) -> DataFrame:
    """One row per cell id: the smallest and largest compared row.

    They are equal exactly when all of the id's rows agree, so one
    aggregation (partial on the map side) decides merge or conflict.
    """
    cand = rows.where(F.col("reason").isNull())
    return cand.groupBy("instance_id").agg(
        F.min(F.struct(*COMPARED)).alias("lo"),
        F.max(F.struct(*COMPARED)).alias("hi"))


def ingest_labels(main: DataFrame, extra: DataFrame | None, cell_types: DataFrame) -> DataFrame:
    """Merged, validated label table: one row per accepted cell id."""
    rows = tag_cohorts(main, extra).withColumn(
        "reason", rejection_reason(F.col("cell_type"), F.col("is_cancerous"), F.col("source")))
    per_id = _per_id(rows)
    names = literal_map(cell_types, "cell_type", "cell_type_name")
    return (per_id.where(F.col("lo").eqNullSafe(F.col("hi")))
            .select("instance_id", "lo.*")
            .withColumn("cell_type_name", lookup(names, F.col("cell_type")))
            .select(*MERGED_COLUMNS))


def quarantine_labels(main: DataFrame, extra: DataFrame | None) -> DataFrame:
    """Rejected raw rows with their reason, one row per distinct raw row."""
    rows = tag_cohorts(main, extra).withColumn(
        "reason", rejection_reason(F.col("cell_type"), F.col("is_cancerous"), F.col("source")))
    per_id = _per_id(rows)
    conflict_ids = per_id.where(~F.col("lo").eqNullSafe(F.col("hi"))).select("instance_id")
    conflicts = (rows.where(F.col("reason").isNull())
                 .join(conflict_ids, "instance_id", "left_semi")
                 .withColumn("reason", F.lit("conflict")))
    return rows.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).unionByName(
        conflicts.select(*QUARANTINE_COLUMNS)).distinct()


def preview(merged: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` merged rows by cell id, with a 1-based rank."""
    top = merged.orderBy("instance_id").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("instance_id")).cast("int").alias("rank"),
        *MERGED_COLUMNS)


def profile(merged: DataFrame) -> DataFrame:
    """Rows, patients and typed/untyped cells per cohort and overall."""
    agg = merged.rollup("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("patient_id").alias("patients"),
        F.count("cell_type").alias("typed"),
        F.grouping("source").alias("g"))
    return agg.select(
        F.when(F.col("g") == 1, F.lit("all")).otherwise(F.col("source")).alias("scope"),
        "rows", "patients", "typed", (F.col("rows") - F.col("typed")).alias("untyped"))


def class_distribution(merged: DataFrame, cell_types: DataFrame) -> DataFrame:
    """Cells per class for the binary and four-class tasks, with names and share."""
    stacked = merged.select(F.explode(F.array(
        F.struct(F.lit("binary").alias("task"), F.col("is_cancerous").alias("class")),
        F.struct(F.lit("multiclass").alias("task"), F.col("cell_type").alias("class"))
    )).alias("t")).select("t.*").where(F.col("class").isNotNull())
    counts = stacked.groupBy("task", "class").count()
    type_names = literal_map(cell_types, "cell_type", "cell_type_name")
    binary_names = F.create_map(*[x for k, v in BINARY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    total = F.sum("count").over(Window.partitionBy("task"))
    return counts.select(
        "task", F.col("class").cast("int").alias("class"),
        F.when(F.col("task") == "binary", lookup(binary_names, F.col("class")))
         .otherwise(lookup(type_names, F.col("class"))).alias("class_name"),
        "count",
        F.bround(F.col("count") / total, 4).alias("share"))


def type_cancer_crosstab(merged: DataFrame) -> DataFrame:
    """Type x cancer-flag counts in long form, zero-filled, with 'All' margins."""
    rows = merged.where(F.col("cell_type").isNotNull() & F.col("is_cancerous").isNotNull())
    cube = rows.cube("cell_type", "is_cancerous").agg(
        F.count(F.lit(1)).alias("count"),
        F.grouping("cell_type").alias("gt"), F.grouping("is_cancerous").alias("gf"))
    cells = cube.where((F.col("gt") == 0) & (F.col("gf") == 0)).select(
        "cell_type", "is_cancerous", "count")
    margins = cube.where((F.col("gt") == 1) | (F.col("gf") == 1))
    # Present values are bounded: validated types are 0-3 and flags 0/1.
    grid = (rows.agg(F.collect_set("cell_type").alias("t"), F.collect_set("is_cancerous").alias("f"))
            .select(F.explode("t").alias("cell_type"), "f")
            .select("cell_type", F.explode("f").alias("is_cancerous")))
    filled = grid.join(cells, ["cell_type", "is_cancerous"], "left").select(
        F.col("cell_type").cast("string"), F.col("is_cancerous").cast("string"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    marg = margins.select(
        F.when(F.col("gt") == 1, F.lit("All")).otherwise(F.col("cell_type").cast("string")).alias("cell_type"),
        F.when(F.col("gf") == 1, F.lit("All")).otherwise(F.col("is_cancerous").cast("string")).alias("is_cancerous"),
        F.col("count").cast("bigint"))
    return filled.unionByName(marg)


def per_class_sample(merged: DataFrame, n: int = 6, seed: int = 42) -> DataFrame:
    """Up to ``n`` cells per cell type in seeded-hash order.

    Planned as a window group limit: each partition keeps its own top ``n``
    per type before the shuffle, so a large class never moves whole.
    """
    typed = merged.where(F.col("cell_type").isNotNull())
    w = Window.partitionBy("cell_type").orderBy(md5_order_key(F.lit(seed), F.col("instance_id")),
                                                "instance_id")
    return (typed.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("cell_type", "cell_type_name", "instance_id", "image_name",
                    F.col("rank").cast("int")))


def file_names(files: DataFrame) -> DataFrame:
    """``files`` with ``image_name`` = the part of ``path`` after the last '/'."""
    return files.withColumn("image_name", F.substring_index(F.col("path"), "/", -1))


def missing_image_audit(merged: DataFrame, files: DataFrame) -> DataFrame:
    """Per cohort and overall: labelled cells, cells with a file, and missing."""
    names = file_names(files.select("path")).select("image_name").distinct() \
        .withColumn("has_file", F.lit(1))
    marked = merged.select("source", "image_name").join(names, "image_name", "left")
    agg = marked.rollup("source").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count("has_file").alias("with_file"),
        F.grouping("source").alias("g"))
    return agg.select(
        F.when(F.col("g") == 1, F.lit("all")).otherwise(F.col("source")).alias("source"),
        "labels", "with_file", (F.col("labels") - F.col("with_file")).alias("missing"))


def orphan_image_files(files: DataFrame, main: DataFrame, extra: DataFrame | None) -> DataFrame:
    """Files whose name no raw label row (valid or not) refers to."""
    referenced = main.select("image_name")
    if extra is not None:
        referenced = referenced.unionByName(extra.select("image_name"))
    return (file_names(files.select("path", "modification_time", "length"))
            .join(referenced, "image_name", "left_anti")
            .select("path", "image_name", "modification_time", "length"))


def image_owners(main: DataFrame, extra: DataFrame | None) -> DataFrame:
    """The cohort and patient of each labelled image_name, from valid and invalid rows: main first, then the lowest patient."""
    rows = main.select("image_name", F.struct(F.lit(0).alias("rank"), F.col("patient_id")).alias("o"))
    if extra is not None:
        rows = rows.unionByName(extra.select(
            "image_name", F.struct(F.lit(1).alias("rank"), F.col("patient_id")).alias("o")))
    return rows.groupBy("image_name").agg(F.min("o").alias("o")).select(
        "image_name", F.when(F.col("o.rank") == 0, "main").otherwise("extra").alias("cohort"), "o.patient_id")


def labelled_image_paths(merged: DataFrame, files: DataFrame) -> DataFrame:
    """Merged label rows that have a file, with its path (the first of several)."""
    paths = file_names(files.select("path")).groupBy("image_name").agg(F.min("path").alias("path"))
    return merged.join(paths, "image_name").select(*merged.columns, "path")
