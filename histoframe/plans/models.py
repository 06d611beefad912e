"""Model jobs: classical families, tuning, networks, scoring and the ensemble.

Fits read only 'train' rows; choices read only 'val' rows; 'test' rows are
scored last. Every job writes its intermediate tables below a fresh folder
of the shared checkpoint root.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import argmax
from ..operators import images as I
from ..operators import augment as A
from ..operators import labels as L
from ..operators import metrics as M
from ..operators import models as MD
from ..operators import networks as N
from ..operators import scores as S
from ..operators import splits as SP
from ..operators.features import stored
from ..session import checkpoint_root, run_folder
from ..sources.merged_table import merge_rows
from ..sources.tables import read_table
from .common import assignment, label_inputs, merged_labels, written
from .images import features, stored_features

OUTPUT = ["instance_id", "task", "split", "label", "probability", "prediction"]


def inputs(spark: SparkSession, root: str) -> DataFrame:
    return MD.model_input(stored_features(spark, root))


def _family(spark: SparkSession, root: str, family: str, value=None) -> DataFrame:
    return MD.classify(inputs(spark, root), family, value=value).select(*OUTPUT)


def logistic_regression(spark: SparkSession, root: str, C: float = 1.0) -> DataFrame:
    """Class-balanced L2 logistic regression scores for val and test cells."""
    return _family(spark, root, "logreg", C)


def rbf_svm(spark: SparkSession, root: str, C: float = 1.0) -> DataFrame:
    """Class-balanced RBF-kernel SVM (Fourier-feature approximation), calibrated."""
    return _family(spark, root, "svm_rbf", C)


def random_forest(spark: SparkSession, root: str, max_depth: int | None = None) -> DataFrame:
    """Class-balanced random forest of 300 trees."""
    return _family(spark, root, "random_forest", max_depth)


def boosted_trees(spark: SparkSession, root: str, max_depth: int = 5) -> DataFrame:
    """Gradient-boosted trees, 400 rounds at rate 0.1 with 0.8 row and feature sampling."""
    return _family(spark, root, "grad_boost", max_depth)


def mlp_classifier(spark: SparkSession, root: str, hidden=(256, 128)) -> DataFrame:
    """Multilayer perceptron with ReLU hidden layers and L2 penalty 0.001."""
    return _family(spark, root, "mlp", tuple(hidden))


def classical_tuning(spark: SparkSession, root: str, families=None) -> DataFrame:
    """Hold-out grid search of the five classical families on both tasks; trials and best models are written."""
    return write_tuning(spark, root, run_folder(spark, "tuning"), families)


def write_tuning(spark: SparkSession, root: str, out: str, families=None) -> DataFrame:
    """Write all trials of the grid search and each family's best fitted model below ``out``; returns the trials."""
    cells = inputs(spark, root)
    found, winners = MD.tune(cells, families=families)
    trials = written(found, f"{out}/trials")
    MD.save_winners(winners, trials, cells, f"{out}/models")
    return trials


def new_patch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score the image files that no label refers to with the saved winners of the grid search."""
    out = run_folder(spark, "tuning")
    write_tuning(spark, root, out)
    return score_new_patches(spark, root, f"{out}/models")


def score_new_patches(spark: SparkSession, root: str, saved: str) -> DataFrame:
    """Probabilities of unlabelled image files from the models that ``write_tuning`` saved in ``saved``."""
    main, extra, _types = label_inputs(spark, root)
    files = read_table(spark, root, "image_files")
    new = files.join(L.orphan_image_files(files, main, extra).select("path"), "path", "left_semi")
    images = stored(I.image_table(I.decode_files(new)).withColumnRenamed("pixels", "features"), "new-patches")
    return MD.score_images(images, saved)


def cohort_transfer(spark: SparkSession, root: str) -> DataFrame:
    """Train the cancer model on one cohort and test it on the other: did it learn cancer or a cohort's shortcut?"""
    cells = stored_features(spark, root)
    flags = cells.where("split = 'train'").groupBy("source", "is_cancerous").count().collect()  # at most four rows
    cohorts = {"main": ["main"], "extra": ["extra"], "all": ["main", "extra"]}
    counts = {name: [r for r in flags if r["source"] in of] for name, of in cohorts.items()}
    usable = [name for name, rows in counts.items() if len({r["is_cancerous"] for r in rows}) == 2]

    def tested(name: str) -> DataFrame:
        own = cells.where((F.col("split") == "test") | (F.col("split") == "train") & F.col("source").isin(cohorts[name]))
        return MD.classify(MD.model_input(own), "logreg", tasks=("binary",), value=1.0).select(
            F.lit(name).alias("train_cohort"), F.lit(sum(r["count"] for r in counts[name])).cast("long").alias("train_cells"),
            F.col("source").alias("test_cohort"), "label", "prediction")

    schema = "train_cohort string, train_cells long, test_cohort string, label int, prediction int"
    with ThreadPoolExecutor(max_workers=MD.at_once(3, sum(r["count"] for r in flags))) as pool:
        rows = reduce(DataFrame.unionByName, pool.map(tested, usable), spark.createDataFrame([], schema))
    by = ["train_cohort", "test_cohort", "train_cells"]
    return M.macro_from_confusion(M.confusion(rows, by), by).select(
        "train_cohort", "test_cohort", "train_cells", F.col("rows").alias("test_cells"), "accuracy", "f1_macro", "positive_recall")


def patient_cross_validation(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Test every patient once by models that never saw it; a steadier estimate than one split of few patients."""
    return write_cross_validation(spark, root, run_folder(spark, "cross-validation"), folds)


def write_cross_validation(spark: SparkSession, root: str, out: str, folds: int = 5) -> DataFrame:
    """Write every cell's held-out prediction with its fold, and the figures per fold, below ``out``."""
    dealt = SP.patient_folds(merged_labels(spark, root), folds)
    cells = written(stored_features(spark, root).join(dealt, "patient_id"), f"{out}/features")
    sizes = cells.groupBy("fold").agg(*[F.count(c).alias(t) for t, (c, _k) in MD.TASKS.items()]).collect()

    def held_out(fold: int) -> DataFrame | None:
        tasks = [t for t in MD.TASKS if any(r[t] for r in sizes if r["fold"] == fold)
                 and any(r[t] for r in sizes if r["fold"] != fold)]
        if not tasks:
            return None
        parted = cells.withColumn("split", F.when(F.col("fold") == fold, "test").otherwise("train"))
        return MD.classify(MD.model_input(parted), "logreg", tasks=tasks, value=1.0).withColumn("fold", F.lit(fold))

    with ThreadPoolExecutor(max_workers=MD.at_once(folds, sum(r[t] for r in sizes for t in MD.TASKS))) as pool:
        parts = [p for p in pool.map(held_out, range(folds)) if p is not None]
    if not parts:
        raise ValueError("no patients to hold out")
    rows = written(reduce(DataFrame.unionByName, parts), f"{out}/predictions")
    by = ["task", "fold"]
    patients = rows.groupBy(*by).agg(F.countDistinct("patient_id").alias("patients"))
    return written(M.macro_from_confusion(M.confusion(rows, by), by).join(patients, by).select(
        *by, "patients", F.col("rows").alias("cells"), "accuracy", "f1_macro"), f"{out}/folds")


# ----------------------------------------------------------------- networks

def _task_tensors(spark: SparkSession, root: str, task: str, cells: DataFrame | None = None):
    """Network inputs of a task from the feature table ``cells``, which is built if none is given."""
    f = cells if cells is not None else stored_features(spark, root)
    stats = I.norm_stats(f)
    stats = spark.createDataFrame(stats.collect(), stats.schema)  # one row per channel, read once
    tensors = I.network_tensors(f, stats)
    label = "label_binary" if task == "binary" else "label_multiclass"
    merged = merged_labels(spark, root)
    weights = SP.class_weights(merged, assignment(spark, root, merged)) \
        .where(F.col("task") == task).orderBy("class").collect()
    return f, stats, tensors.where(F.col(label).isNotNull()).withColumn("label", F.col(label)), \
        [r["weight"] for r in weights], label


def network_run(spark: SparkSession, root: str, task: str = "multiclass", lr: float = 1e-3,
                augment: bool = False, seed: int = 0, out: str | None = None,
                epochs: int = 30, cells: DataFrame | None = None) -> DataFrame:
    """One training run of the image network on the feature table ``cells``; returns its epoch log."""
    f, stats, tensors, weights, label = _task_tensors(spark, root, task, cells)
    run = f"net-{task}-lr{lr:g}-{'aug' if augment else 'plain'}-s{seed}"
    out = out or run_folder(spark, run)
    if augment:
        known = F.col("is_cancerous" if task == "binary" else "cell_type").isNotNull()
        images = stored(N.dealt(f.where(known & (F.col("split") == "train")), seed), "training-images")

    def fresh(epoch: int) -> DataFrame:
        return A.prepare_epoch(images, stats, seed, epoch).select(
            "instance_id", "split", F.col(label).cast("int").alias("y"), F.col("tensor").alias("x"))

    return N.train_network(tensors, task, run, out, weights, lr=lr, seed=seed,
                           epochs=epochs, augment=fresh if augment else None)


def network_training(spark: SparkSession, root: str, epochs: int = 30) -> DataFrame:
    """Train the multiclass image network and return every logged epoch.

    A call after a stop goes on behind the last completed epoch if labels, image files and settings are the
    same; a finished run is left alone and the next call trains anew. Only one such call may run at a time.
    """
    # Both tables have unique keys, so no two equal hashes cancel out.
    seen = [rows.agg(F.bit_xor(F.xxhash64(*cols)), F.count(F.lit(1))).first() for rows, cols in (
        (merged_labels(spark, root), ["instance_id", "patient_id", "image_name", "source", "cell_type", "is_cancerous"]),
        (read_table(spark, root, "image_files"), ["path", "length", "modification_time"]))]
    key = hashlib.sha256(repr((epochs, [tuple(s) for s in seen])).encode()).hexdigest()[:16]
    runs = (f"{checkpoint_root(spark)}/network-training-{key}/{i}" for i in count(1))
    out = next(run for run in runs if not N.path_exists(spark, f"{run}/finished"))
    log = network_run(spark, root, "multiclass", out=out, epochs=epochs)
    return written(log, f"{out}/finished")


def _peaks(log: DataFrame) -> dict:
    rows = sorted(log.collect(), key=lambda r: r["epoch"])
    best = max(rows, key=lambda r: (r["val_f1"] if r["val_f1"] is not None else -1, -r["epoch"]))
    return {"peak_val_f1": best["val_f1"], "best_epoch": best["epoch"], "epochs": len(rows)}


def lr_sweep(spark: SparkSession, root: str, rates=(1e-2, 1e-3, 1e-4), epochs: int = 30) -> DataFrame:
    """Retrain at three learning rates from one seed; flag the best peak val F1.

    The runs are independent, so they train as concurrent Spark jobs.
    """
    cells = stored_features(spark, root)
    with ThreadPoolExecutor(max_workers=len(rates)) as pool:
        peaks = list(pool.map(
            lambda lr: _peaks(network_run(spark, root, "multiclass", lr=lr, epochs=epochs, cells=cells)), rates))
    rows = [(lr, *pk.values()) for lr, pk in zip(rates, peaks)]
    best = max(rows, key=lambda r: (r[1], -r[0]))
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r is best) for r in rows],
        "learning_rate double, peak_val_f1 double, best_epoch int, epochs int, is_best boolean")


def augmentation_ablation(spark: SparkSession, root: str, epochs: int = 30) -> DataFrame:
    """Retrain with and without training-time augmentation; compare peak val F1.

    Both runs train as concurrent Spark jobs.
    """
    settings = (True, False)
    cells = stored_features(spark, root)
    with ThreadPoolExecutor(max_workers=len(settings)) as pool:
        peaks = list(pool.map(
            lambda aug: _peaks(network_run(spark, root, "multiclass", augment=aug, epochs=epochs, cells=cells)), settings))
    rows = [(aug, *pk.values()) for aug, pk in zip(settings, peaks)]
    return spark.createDataFrame(
        rows, "augment boolean, peak_val_f1 double, best_epoch int, epochs int")


def network_scores(spark: SparkSession, root: str, task: str, out: str, model: str,
                   cells: DataFrame | None = None, epochs: int = 30) -> DataFrame:
    """Score val and test cells with the best weights of a run that is trained, and logged, in ``out``."""
    _f, _stats, tensors, weights, _label = _task_tensors(spark, root, task, cells)
    N.train_network(tensors, task, model, out, weights, epochs=epochs)
    flat = N.load_weights(spark, f"{out}/weights/best")
    width = len(tensors.select("tensor").first()[0])
    sizes = [width, 256, 128, len(weights)]
    rows = tensors.where(F.col("split").isin("val", "test")).select(
        "instance_id", "split", F.col("label").cast("int").alias("label"),
        F.col("tensor").alias("x"))
    return N.predict(rows, flat, sizes).withColumn("task", F.lit(task)).withColumn(
        "prediction", argmax(F.col("probability")))


# ----------------------------------------------------------------- conv networks

def cnn_scoring(spark: SparkSession, root: str, tasks=("binary", "multiclass"), layers=None,
                seed: int = 0, cells: DataFrame | None = None, out: str | None = None, epochs: int = 30) -> DataFrame:
    """Score val and test cells with a small conv network (five 3x3 layers 32-32-64-64-128,
    two max-pools, global mean) and a softmax head per task trained on train cells.

    ``layers`` supplies conv weights; without them the conv body is seeded
    He-initialised, so only the heads are learned. Their training logs and weights lie below ``out``.
    """
    body = layers or N.conv_layers(seed)
    cells = cells if cells is not None else stored_features(spark, root)
    out = out or run_folder(spark, "cnn-heads")
    parts = []
    for task in tasks:
        _f, _stats, tensors, weights, _label = _task_tensors(spark, root, task, cells)
        emb = N.conv_embed(tensors.select("instance_id", "split", "label", "tensor"), body, 27)
        head = stored(emb, "cnn-embedding").withColumnRenamed("embedding", "tensor")
        N.train_network(head, task, "cnn-head", f"{out}/cnn-{task}", weights, hidden=(), seed=seed, epochs=epochs)
        flat = N.load_weights(spark, f"{out}/cnn-{task}/weights/best")
        width = len(head.select("tensor").first()[0])
        rows = head.where(F.col("split").isin("val", "test")).select(
            "instance_id", "split", F.col("label").cast("int").alias("label"),
            F.col("tensor").alias("x"))
        parts.append(N.predict(rows, flat, [width, len(weights)]).select(
            "instance_id", F.lit(task).alias("task"), "split", "label", "probability",
            argmax(F.col("probability")).alias("prediction")))
    return reduce(DataFrame.unionByName, parts)


# ImageNet channel means and standard deviations used to normalise backbone input.
IMAGENET_MEAN = np.array([0.485, 0.456, 0.406])
IMAGENET_STD = np.array([0.229, 0.224, 0.225])


def transfer_features(spark: SparkSession, root: str, layers=None, seed: int = 0) -> DataFrame:
    """Backbone feature vector per labelled cell from the 64x64 upscaled patch.

    Patches are upscaled bilinearly, normalised with ImageNet statistics
    and passed through the conv backbone (``layers``; seeded weights when
    none are supplied). The vectors feed a new classification head.
    """
    def prepared(pixels: np.ndarray) -> np.ndarray:
        images = (I.upscaled(pixels) - IMAGENET_MEAN) / IMAGENET_STD
        return images.transpose(0, 3, 1, 2).astype(np.float32)

    cells = features(spark, root).select("instance_id", "split", "is_cancerous", "cell_type", "features")
    return N.conv_embed(cells, layers or N.conv_layers(seed), 64, in_col="features", prepare=prepared)


# ----------------------------------------------------------------- scoring and ensemble

SCORED = ["instance_id", "patient_id", "source", "split", "task", "model", "label", "probability"]


def _network_member(spark: SparkSession, root: str, cells: DataFrame, task: str, out: str, epochs: int) -> DataFrame:
    scores = network_scores(spark, root, task, f"{out}/net-{task}", "small_net", cells, epochs)
    return scores.join(cells.select("instance_id", "patient_id", "source"), "instance_id").withColumn(
        "model", F.lit("small_net")).select(*SCORED)


def _winner_member(inp: DataFrame, winners: dict, task: str, family: str) -> DataFrame:
    """Scores of a family's best grid point, as the search fitted it."""
    rows = MD.task_rows(inp, task, "z" if MD.FAMILIES[family][3] else "features").where(F.col("split").isin("val", "test"))
    return MD.score_split(winners[(task, family)], rows, task).withColumn("model", F.lit(family)).select(*SCORED)


def _at_once(parts: list[DataFrame], path: str) -> DataFrame:
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return written(reduce(DataFrame.unionByName, parts).withColumn("scored_at", F.lit(now).cast("timestamp")), path)


def score_cells(spark: SparkSession, root: str, families=None, networks: bool = True, table: str | None = None,
                epochs: int = 30) -> DataFrame:
    """Rows shaped like the score table for val and test cells of fitted models.

    The models are each classical family's winner of the hold-out search, as fitted there, and a dense
    network per task. The rows are merged into the score table in the folder ``table``, where a later run
    replaces the scores of an earlier one by cell, task and model. Without a name it is one table for each
    ``root``, below the checkpoint folder. Returns this run's rows.
    """
    out = run_folder(spark, "scoring")
    cells = stored_features(spark, root)
    inp = MD.model_input(cells)
    tasks = ("binary", "multiclass") if networks else ()
    with ThreadPoolExecutor(max_workers=1 + len(tasks)) as pool:
        search = pool.submit(MD.tune, inp, families=families)
        parts = list(pool.map(lambda task: _network_member(spark, root, cells, task, out, epochs), tasks))
        _trials, winners = search.result()
    scores = _at_once(parts + [_winner_member(inp, winners, *key) for key in winners], f"{out}/scores")
    name = hashlib.sha256(root.encode()).hexdigest()[:12]
    merge_rows(scores, table or f"{checkpoint_root(spark)}/cell-scores-{name}", S.KEY, S.current_scores)
    return scores


def member_scores(spark: SparkSession, root: str, out: str, cells: DataFrame | None = None, inp: DataFrame | None = None,
                  trials: DataFrame | None = None, winners: dict | None = None, families=None, epochs: int = 30) -> DataFrame:
    """Score table of the ensemble members for 'val' and 'test' cells, written below ``out`` with the training logs.

    Binary: RBF SVM, boosted trees and the small dense network. Multiclass: the best classical family of the
    hold-out search, the dense network and the conv network's head. Classical members are the search's
    winners as fitted there. ``trials`` and ``winners`` are a finished search over ``inp``; without them one is run
    over ``families``, for the binary task only over those that the ensemble uses.
    """
    cells = cells if cells is not None else stored_features(spark, root)
    inp = inp if inp is not None else MD.model_input(cells)
    binary = [f for f in ("svm_rbf", "grad_boost") if families is None or f in families]

    def classical(task: str) -> list[DataFrame]:
        found, best = (trials, winners) if winners is not None else MD.tune(
            inp, tasks=(task,), families=binary if task == "binary" else families)
        if task == "binary":
            chosen = [f for f in binary if (task, f) in best]
        else:
            top = found.where((F.col("task") == task) & F.col("is_best")).orderBy(F.desc("val_f1"), "model").first()
            chosen = [top["model"]] if top else []
        return [_winner_member(inp, best, task, family) for family in chosen]

    def conv() -> list[DataFrame]:
        scores = cnn_scoring(spark, root, ("multiclass",), cells=cells, out=f"{out}/training", epochs=epochs)
        return [scores.join(cells.select("instance_id", "patient_id", "source"), "instance_id")
                .withColumn("model", F.lit("small_cnn")).select(*SCORED)]

    network = lambda task: [_network_member(spark, root, cells, task, f"{out}/training", epochs)]
    # every member is fitted independently: run the fits as concurrent Spark jobs
    members = [lambda: classical("binary"), lambda: classical("multiclass"), lambda: network("binary"),
               lambda: network("multiclass"), conv]
    with ThreadPoolExecutor(max_workers=len(members)) as pool:
        parts = [part for some in pool.map(lambda fit: fit(), members) for part in some]
    return _at_once(parts, f"{out}/scores")


def ensemble_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Fit the members per task and combine them by equal-weight soft vote."""
    return S.soft_vote(S.current_scores(member_scores(spark, root, run_folder(spark, "ensemble")))).select(*OUTPUT)
