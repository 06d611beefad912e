"""Neural networks on image tensors: training rounds, scoring and feature extraction.

Training is data-parallel by model averaging (McMahan et al. 2017): each
round broadcasts the weights, every partition runs mini-batch Adam steps
over its own rows, and the new weights are the row-weighted average of the
partitions' results. Partial weight vectors are summed by chunk with a
Spark aggregation, so the driver only ever holds one copy of the model.
Rows are dealt over partitions and put into a seeded random order once, when
they are stored; each round mixes them anew inside its tasks, batch by batch.
No round moves a training row between tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import argmax
from ..functions.batches import small
from ..session import run_folder, ship_package
from .features import stored

CHUNK = 1 << 16


# ----------------------------------------------------------------- dense network

def init_mlp(sizes: list[int], seed: int) -> list[np.ndarray]:
    """He-initialised weights and zero biases for layer sizes [in, *hidden, out]."""
    rng = np.random.default_rng(seed)
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        params.append(rng.normal(0.0, math.sqrt(2.0 / a), (a, b)))
        params.append(np.zeros(b))
    return params


def flatten(params: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([p.reshape(-1) for p in params])


def unflatten(flat: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    out, pos = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        out.append(flat[pos:pos + a * b].reshape(a, b))
        pos += a * b
        out.append(flat[pos:pos + b])
        pos += b
    return out


def forward(params: list[np.ndarray], x: np.ndarray):
    """Activations of every layer; ReLU hidden layers, softmax output."""
    acts = [x]
    h = x
    n_layers = len(params) // 2
    for i in range(n_layers):
        z = h @ params[2 * i] + params[2 * i + 1]
        h = np.maximum(z, 0.0) if i < n_layers - 1 else z
        acts.append(h)
    logits = acts[-1]
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return acts, e / e.sum(axis=1, keepdims=True)


def smoothed_ce(p: np.ndarray, y: np.ndarray, w: np.ndarray, eps: float):
    """Per-row smoothed, class-weighted loss terms and the logit gradient (unnormalised)."""
    k = p.shape[1]
    a = np.zeros_like(p)
    a[np.arange(len(y)), y] = (1 - eps) * w[y]
    a += (eps / k) * w[None, :]
    logp = np.log(np.maximum(p, 1e-12))
    loss = -(a * logp).sum(axis=1)
    grad = p * a.sum(axis=1, keepdims=True) - a
    return loss, grad


def backward(params, acts, grad_logits):
    grads = [None] * len(params)
    g = grad_logits
    n_layers = len(params) // 2
    for i in reversed(range(n_layers)):
        grads[2 * i] = acts[i].T @ g
        grads[2 * i + 1] = g.sum(axis=0)
        if i > 0:
            g = (g @ params[2 * i].T) * (acts[i] > 0)
    return grads


# ----------------------------------------------------------------- training rounds

#: Weights updated at once, so that their moments and gradients stay in the processor's cache.
ADAM_CHUNK = 1 << 14


def _adam_step(param, grad, m, v, step: int, lr: float, l2: float = 0.0, decay: float = 0.0) -> None:
    """One Adam step on a weight array with its moments ``m`` and ``v``, all changed in place."""
    b1, b2 = 0.9, 0.999
    whole = [a.reshape(-1) for a in (param, grad, m, v)]
    for start in range(0, param.size, ADAM_CHUNK):
        p, g, m, v = (a[start:start + ADAM_CHUNK] for a in whole)
        if l2:
            g += l2 * p
        m *= b1
        m += (1 - b1) * g
        g *= g
        g *= 1 - b2
        v *= b2
        v += g
        if decay:
            p -= lr * decay * p
        scale = v / (1 - b2 ** step)
        np.sqrt(scale, out=scale)
        scale += 1e-8
        move = m / (1 - b1 ** step)
        move *= lr
        move /= scale
        p -= move


def _round_batches(batches, flat, cfg):
    sizes = cfg["sizes"]
    params = unflatten(flat.copy(), sizes)
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    weights = np.asarray(cfg["class_weights"], dtype=np.float64)
    step, n, loss_sum, correct = 0, 0, 0.0, 0
    context = TaskContext.get()
    mixed = np.random.default_rng([*cfg["order"], context.partitionId() if context else 0])
    bs = cfg["batch_size"]
    for batch in batches:
        cnt = batch.num_rows
        if cnt == 0:
            continue
        x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(cnt, sizes[0])
        y = batch.column("y").to_numpy(zero_copy_only=False).astype(np.int64)
        order = mixed.permutation(cnt)
        for s in range(0, cnt, bs):
            xb, yb = x[order[s:s + bs]].astype(np.float64), y[order[s:s + bs]]
            acts, p = forward(params, xb)
            loss, g = smoothed_ce(p, yb, weights, cfg["eps"])
            denom = weights[yb].sum()
            loss_sum += loss.sum() / denom * len(yb)
            correct += int((p.argmax(axis=1) == yb).sum())
            n += len(yb)
            grads = backward(params, acts, g / denom)
            step += 1
            for j in range(len(params)):
                penalty = (cfg["l2"] / len(yb), cfg["weight_decay"]) if j % 2 == 0 else (0.0, 0.0)  # none on biases
                _adam_step(params[j], grads[j], m[j], v[j], step, cfg["lr"], *penalty)
    if n == 0:
        return
    out = flatten(params) * n
    chunks = [out[i:i + CHUNK] for i in range(0, len(out), CHUNK)]
    ids = list(range(len(chunks))) + [-1]
    vals = chunks + [np.array([n, loss_sum, correct], dtype=np.float64)]
    lengths = np.array([len(c) for c in vals])
    offsets = np.zeros(len(vals) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.array(ids, dtype=np.int32)),
         pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(vals)))],
        names=["chunk", "vals"])


def train_round(rows: DataFrame, flat: np.ndarray, cfg: dict) -> tuple[np.ndarray, dict]:
    """One round: local Adam epochs per partition, then the row-weighted average.

    ``rows`` has ``x`` (array<float|double>) and ``y`` (int); ``cfg["order"]`` seeds the order in which each
    task takes the rows of an Arrow batch. Returns the new
    flat weights and the round's training figures (mean loss and accuracy
    measured during the local steps).
    """
    parts = rows.select("x", "y").mapInArrow(lambda it: _round_batches(it, flat, cfg),
                                             "chunk int, vals array<double>")
    summed = parts.groupBy("chunk").agg(Summarizer.sum(array_to_vector("vals")).alias("s")) \
        .collect()
    by_chunk = {r["chunk"]: r["s"].toArray() for r in summed}
    n, loss_sum, correct = by_chunk.pop(-1)
    new = np.concatenate([by_chunk[i] for i in sorted(by_chunk)]) / n
    return new, {"train_loss": loss_sum / n, "train_acc": correct / n, "rows": int(n)}


def _predict_batches(batches, flat, sizes, keep, in_col):
    params = unflatten(flat, sizes)
    for batch in small(batches, 1024):
        cnt = batch.num_rows
        x = batch.column(in_col).flatten().to_numpy(zero_copy_only=False).astype(np.float64) \
            .reshape(cnt, sizes[0])
        _, p = forward(params, x) if cnt else (None, np.zeros((0, sizes[-1])))
        offsets = np.arange(cnt + 1, dtype=np.int32) * sizes[-1]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in keep]
            + [pa.ListArray.from_arrays(pa.array(offsets), pa.array(p.reshape(-1)))],
            names=list(keep) + ["probability"])


def predict(rows: DataFrame, flat: np.ndarray, sizes: list[int], in_col: str = "x") -> DataFrame:
    """Class probabilities of every row under the given weights."""
    ship_package(rows.sparkSession)
    keep = [c for c in rows.columns if c != in_col]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in rows.select(*keep).schema.fields) + ", probability array<double>"
    return rows.mapInArrow(lambda it: _predict_batches(it, flat, sizes, keep, in_col), schema)


def dealt(rows: DataFrame, seed: int) -> DataFrame:
    """Rows dealt over partitions by cell and put into a seeded random order, to be stored once.

    Training reads the stored rows partition by partition and only mixes them anew inside its tasks.
    """
    return rows.repartition("instance_id").sortWithinPartitions(F.xxhash64(F.lit(seed), F.col("instance_id")))


def _config(sizes, lr, eps, weights, l2=0.0, weight_decay=0.0, batch_size=64):
    return {"sizes": sizes, "lr": lr, "eps": eps, "class_weights": list(weights), "l2": l2,
            "weight_decay": weight_decay, "batch_size": batch_size, "order": (0, 0)}


def fit_mlp(train: DataFrame, k: int, hidden=(256, 128), alpha: float = 1e-3,
            max_rounds: int = 300, patience: int = 12, tol: float = 1e-4, lr: float = 1e-3,
            seed: int = 0):
    """Multilayer perceptron (ReLU hidden layers, L2 ``alpha``, no class weights).

    Stops after ``patience`` rounds without the training loss improving by
    ``tol``; returns the flat weights and the layer sizes.
    """
    ship_package(train.sparkSession)
    rows = stored(dealt(train.select("instance_id", vector_to_array("features").alias("x"),
                                     F.col("label").cast("int").alias("y")), seed), "mlp-train")
    width = len(rows.select("x").first()[0])
    sizes = [width, *hidden, k]
    flat = flatten(init_mlp(sizes, seed))
    cfg = _config(sizes, lr, 0.0, np.ones(k), l2=alpha)
    best, wait = math.inf, 0
    for r in range(max_rounds):
        flat, stats = train_round(rows, flat, cfg | {"order": (seed, r)})
        if stats["train_loss"] < best - tol:
            best, wait = stats["train_loss"], 0
        else:
            wait += 1
            if wait >= patience:
                break
    return flat, sizes


# ----------------------------------------------------------------- epoch trainer

def cosine_rate(base: float, epoch: int, epochs: int) -> float:
    """Rate for 1-based ``epoch`` under cosine decay from ``base`` over ``epochs``."""
    return base * 0.5 * (1 + math.cos(math.pi * (epoch - 1) / epochs))


def _epoch_figures(pred: DataFrame, k: int, eps: float, weights) -> dict:
    """Loss, accuracy and macro-F1 per split from prediction rows (label y).

    One pass: the rows are reduced to a (split, label, prediction) table of
    counts and loss sums, at most splits x k x k rows, from which every
    figure follows. Macro-F1 averages 2*tp / (support + predicted) over the
    classes seen in truth or prediction.
    """
    wmap = F.create_map(*[x for i, w in enumerate(weights) for x in (F.lit(i), F.lit(float(w)))])
    p = F.col("probability")
    logs = F.transform(p, lambda q: F.ln(F.greatest(q, F.lit(1e-12))))
    wy = F.element_at(wmap, F.col("label"))
    wlogs = F.aggregate(F.zip_with(logs, F.array(*[F.lit(float(w)) for w in weights]),
                                   lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    row_loss = -(1 - eps) * wy * F.element_at(logs, F.col("label") + 1) - (eps / k) * wlogs
    cells = pred.withColumn("prediction", argmax(p)).groupBy("split", "label", "prediction").agg(
        F.count(F.lit(1)).alias("n"), F.sum(row_loss).alias("loss"), F.sum(wy).alias("w")) \
        .collect()
    out: dict = {}
    for split in {r["split"] for r in cells}:
        rows = [r for r in cells if r["split"] == split]
        n = sum(r["n"] for r in rows)
        tp = {c: 0 for c in range(k)}
        support = dict(tp)
        predicted = dict(tp)
        for r in rows:
            support[r["label"]] = support.get(r["label"], 0) + r["n"]
            predicted[r["prediction"]] = predicted.get(r["prediction"], 0) + r["n"]
            if r["label"] == r["prediction"]:
                tp[r["label"]] = tp.get(r["label"], 0) + r["n"]
        seen = [c for c in support if support[c] + predicted.get(c, 0) > 0]
        f1 = sum(2 * tp.get(c, 0) / (support[c] + predicted.get(c, 0)) for c in seen) / len(seen)
        w = sum(r["w"] for r in rows)
        out[split] = {"loss": sum(r["loss"] for r in rows) / w if w else None,
                      "acc": sum(tp.values()) / n, "f1": f1}
    return out


def train_network(tensors: DataFrame, task: str, run: str, out: str, class_weights,
                  hidden=(256, 128), epochs: int = 30, lr: float = 1e-3,
                  weight_decay: float = 1e-4, eps: float = 0.05, patience: int = 8,
                  seed: int = 0, augment=None) -> DataFrame:
    """Train an image classifier and log every epoch below ``out``.

    ``tensors`` holds (instance_id, split, label, tensor). Each epoch runs
    one averaging round with AdamW at a cosine-decayed rate, then scores
    'train' and 'val' with the new weights. Only a strictly higher val
    macro-F1 resets the wait; training stops once it reaches ``patience``.
    The log and the weights of the last and the best epoch are written after
    every epoch, and a rerun with the same ``out`` resumes after the last
    completed epoch. ``augment(epoch) -> DataFrame`` may supply fresh
    training rows per epoch. Rows are shuffled once, when they are stored. Returns the logged history.
    """
    spark = tensors.sparkSession
    ship_package(spark)
    k = len(class_weights)
    if not path_exists(spark, f"{out}/input/_SUCCESS"):
        dealt(tensors.select("instance_id", "split", F.col("label").cast("int").alias("y"),
                             F.col("tensor").alias("x")), seed).write.mode("overwrite").parquet(f"{out}/input")
    data = spark.read.parquet(f"{out}/input")
    width = len(data.select("x").first()[0])
    sizes = [width, *hidden, k]
    cfg = _config(sizes, lr, eps, class_weights, weight_decay=weight_decay)
    start, flat, best_f1, best_epoch, wait = 1, flatten(init_mlp(sizes, seed)), -math.inf, 0, 0
    if path_exists(spark, f"{out}/log"):
        hist = spark.read.parquet(f"{out}/log").orderBy("epoch").collect()
        for r in hist:
            if r["val_f1"] is not None and r["val_f1"] > best_f1:
                best_f1, best_epoch, wait = r["val_f1"], r["epoch"], 0
            else:
                wait += 1
        if hist:
            start = hist[-1]["epoch"] + 1
            flat = load_weights(spark, f"{out}/weights/epoch={start - 1:04d}")
    for epoch in range(start, epochs + 1):
        if wait >= patience:
            break
        cfg |= {"lr": cosine_rate(lr, epoch, epochs), "order": (seed, epoch)}
        train = data.where(F.col("split") == "train")
        if augment is not None:
            train = augment(epoch)
        flat, _ = train_round(train, flat, cfg)
        scored = predict(data.where(F.col("split").isin("train", "val")).withColumnRenamed(
            "y", "label"), flat, sizes)
        fig = _epoch_figures(scored, k, eps, class_weights)
        row = (run, epoch, fig["train"]["loss"], fig.get("val", {}).get("loss"),
               fig["train"]["acc"], fig.get("val", {}).get("acc"), fig.get("val", {}).get("f1"))
        save_weights(spark, flat, f"{out}/weights/epoch={epoch:04d}")
        f1 = row[6] if row[6] is not None else -math.inf
        if f1 > best_f1:
            best_f1, best_epoch, wait = f1, epoch, 0
            save_weights(spark, flat, f"{out}/weights/best")
        else:
            wait += 1
        # Logged last: an epoch that is in the log has its weights.
        spark.createDataFrame([row], HISTORY_SCHEMA).write.mode("overwrite").parquet(
            f"{out}/log/epoch={epoch:04d}")
    return spark.read.parquet(f"{out}/log").select(*[c.split(" ")[0] for c in
                                                      HISTORY_SCHEMA.split(", ")])


HISTORY_SCHEMA = ("run string, epoch int, train_loss double, val_loss double, train_acc double, "
                  "val_acc double, val_f1 double")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def save_weights(spark: SparkSession, flat: np.ndarray, path: str) -> None:
    """Weights as a small Parquet table of (chunk, values), readable on any file system."""
    rows = [(i // CHUNK, flat[i:i + CHUNK].tolist()) for i in range(0, len(flat), CHUNK)]
    spark.createDataFrame(rows, "chunk int, vals array<double>").write.mode("overwrite") \
        .parquet(path)


def load_weights(spark: SparkSession, path: str) -> np.ndarray:
    rows = sorted(spark.read.parquet(path).collect())
    return np.concatenate([np.array(r["vals"]) for r in rows])


# ----------------------------------------------------------------- convolutional scoring

def conv_layers(seed: int, channels=(32, 32, 64, 64, 128), in_ch: int = 3) -> list[dict]:
    """Seeded He-initialised 3x3 conv layers with batch norm folded in (scale 1, shift 0)."""
    rng = np.random.default_rng(seed)
    layers, c = [], in_ch
    for out_c in channels:
        layers.append({"w": rng.normal(0, math.sqrt(2.0 / (9 * c)), (out_c, c, 3, 3)),
                       "b": np.zeros(out_c)})
        c = out_c
    return layers


def _conv3x3(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Zero-padded 3x3 convolution of (image, row, column, channel); ``w`` is (out, in, 3, 3).

    Every pixel is laid beside its left and right neighbours once. A kernel row is then one matrix product
    over consecutive memory, shifted by one image row for the next kernel row.
    """
    n, h, wd, c = x.shape
    kernel = w.transpose(2, 3, 1, 0).reshape(3, 3 * c, len(w))
    out = np.empty((n, h, wd, len(w)), x.dtype)
    wide = np.zeros((h + 2, wd, 3, c), x.dtype)
    rows = wide.reshape(-1, 3 * c)
    for image, found in zip(x, out.reshape(n, h * wd, len(w))):
        wide[1:-1, 1:, 0], wide[1:-1, :, 1], wide[1:-1, :-1, 2] = image[:, :-1], image, image[:, 1:]
        np.matmul(rows[:h * wd], kernel[0], out=found)
        found += rows[wd:wd + h * wd] @ kernel[1]
        found += rows[2 * wd:] @ kernel[2]
        found += b
    return out


def _pool2(x: np.ndarray) -> np.ndarray:
    n, h, w, c = x.shape
    h2, w2 = h // 2, w // 2
    return x[:, :h2 * 2, :w2 * 2].reshape(n, h2, 2, w2, 2, c).max(axis=(2, 4))


def conv_features(x: np.ndarray, layers: list[dict], pool_after=(1, 3)) -> np.ndarray:
    """Conv + ReLU stack with 2x2 max-pools after the given layers, then a global mean; images are channel-first."""
    h = np.ascontiguousarray(x.transpose(0, 2, 3, 1))
    for i, layer in enumerate(layers):
        h = _conv3x3(h, layer["w"], layer["b"])
        np.maximum(h, 0.0, out=h)
        if i in pool_after:
            h = _pool2(h)
    return h.mean(axis=(1, 2))


#: Images taken through the conv layers at once; a 64x64 image needs about 5 MB in one layer.
CONV_ROWS = 16


def _conv_batches(batches, layers, size, channels, keep, in_col, prepare=None):
    layers = [{k: np.asarray(v, np.float32) for k, v in layer.items()} for layer in layers]
    width = layers[-1]["w"].shape[0]
    for batch in batches:
        found = [np.zeros((0, width), np.float32)]
        for start in range(0, batch.num_rows, CONV_ROWS):
            x = batch.column(in_col).slice(start, CONV_ROWS)
            images = x.flatten().to_numpy(zero_copy_only=False).astype(np.float32)
            images = prepare(images.reshape(len(x), -1)) if prepare else images.reshape(len(x), channels, size, size)
            found.append(conv_features(images, layers))
        f = np.concatenate(found).astype(np.float64)
        offsets = np.arange(len(f) + 1, dtype=np.int32) * width
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in keep]
            + [pa.ListArray.from_arrays(pa.array(offsets), pa.array(f.reshape(-1)))],
            names=list(keep) + ["embedding"])


def conv_embed(rows: DataFrame, layers: list[dict], size: int, in_col: str = "tensor",
               channels: int = 3, prepare=None) -> DataFrame:
    """Global-pooled conv features of the images in ``in_col``.

    They are channel-first, ``size`` wide and high, unless ``prepare`` makes such images of the flat rows.
    """
    ship_package(rows.sparkSession)
    keep = [c for c in rows.columns if c != in_col]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in rows.select(*keep).schema.fields) + ", embedding array<double>"
    return rows.mapInArrow(lambda it: _conv_batches(it, layers, size, channels, keep, in_col, prepare),
                           schema)
