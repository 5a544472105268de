"""Image features computed on executors in Arrow batches.

Image bytes cross into Python once per stored file, in the same stage as the scan
(``mapInArrow``, no shuffle of the bytes); only the small feature rows leave the stage
and are joined to the feed rows by path.
"""

from __future__ import annotations

from typing import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolake.operators.png import UndecodableImage, decode_png
from astrolake.operators.resample import perceptual_hash, resize
from astrolake.session import ship_with_tasks

ship_with_tasks()

FEATURE_COLUMNS = ["average_color_r", "average_color_g", "average_color_b", "image_hash",
                   "classification", "classification_confidence", "image_width",
                   "image_height"]

FEATURES_SCHEMA = (
    "path string, image_width int, image_height int, average_color_r int, "
    "average_color_g int, average_color_b int, image_hash string, classification string, "
    "classification_confidence double, reason string")

# Input preparation of the image classifier: short side to 256, central 224 crop,
# per-channel normalisation with these means and standard deviations.
CLASSIFIER_RESIZE = 256
CLASSIFIER_CROP = 224
CLASSIFIER_MEAN = (0.485, 0.456, 0.406)
CLASSIFIER_STD = (0.229, 0.224, 0.225)


class ImageClassifier:
    """A classifier run on executors: ``labels`` plus a model factory.

    ``factory()`` is called at most once per Python worker and must return a callable
    mapping a float32 batch ``(n, 3, 224, 224)`` to logits ``(n, len(labels))``. Only the
    factory is shipped to executors, so it should be cheap to pickle (a path, not a
    loaded model).
    """

    def __init__(self, factory: Callable[[], Callable[[np.ndarray], np.ndarray]],
                 labels: Sequence[str], batch_size: int = 32):
        self.factory = factory
        self.labels = list(labels)
        self.batch_size = batch_size
        self._model = None

    def __getstate__(self):
        state = dict(self.__dict__)
        state["_model"] = None
        return state

    def model(self):
        if self._model is None:
            self._model = self.factory()
        return self._model


def onnx_classifier(model_path: str, labels: Sequence[str]) -> ImageClassifier:
    """An :class:`ImageClassifier` backed by an ONNX model file read on each worker."""
    def factory():
        import onnxruntime as ort

        session = ort.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        name = session.get_inputs()[0].name
        return lambda batch: session.run(None, {name: batch})[0]

    return ImageClassifier(factory, labels)


def classifier_input(rgb: np.ndarray) -> np.ndarray:
    """Resize the short side to 256 (bilinear), crop the central 224 square, scale to
    [0, 1] and normalise per channel; returns ``(3, 224, 224)`` float32."""
    h, w = rgb.shape[:2]
    if w <= h:
        nw, nh = CLASSIFIER_RESIZE, max(1, int(CLASSIFIER_RESIZE * h / w))
    else:
        nh, nw = CLASSIFIER_RESIZE, max(1, int(CLASSIFIER_RESIZE * w / h))
    img = resize(rgb, nw, nh, "bilinear")
    top = int(round((nh - CLASSIFIER_CROP) / 2.0))
    left = int(round((nw - CLASSIFIER_CROP) / 2.0))
    crop = img[top:top + CLASSIFIER_CROP, left:left + CLASSIFIER_CROP].astype(np.float32) / 255.0
    crop = (crop - np.asarray(CLASSIFIER_MEAN, np.float32)) / np.asarray(CLASSIFIER_STD, np.float32)
    return crop.transpose(2, 0, 1)


def top_class(logits: np.ndarray, labels: Sequence[str]) -> tuple[list, list]:
    """Softmax over each row of logits; the most probable label and its probability."""
    z = logits - logits.max(axis=1, keepdims=True)
    p = np.exp(z)
    p /= p.sum(axis=1, keepdims=True)
    best = p.argmax(axis=1)
    return [labels[i] for i in best], [float(p[r, i]) for r, i in enumerate(best)]


def _classify(waiting: dict[int, np.ndarray], classifier: ImageClassifier, labels: list, confs: list) -> None:
    """Classify the decoded images in ``waiting`` (by row) and let go of them."""
    try:
        batch = np.stack([classifier_input(image) for image in waiting.values()])
        got_l, got_c = top_class(np.asarray(classifier.model()(batch)), classifier.labels)
    except Exception:
        got_l, got_c = (), ()  # a classifier failure blanks only the class
    for i, lab, conf in zip(waiting, got_l, got_c):
        labels[i], confs[i] = lab, conf
    waiting.clear()


def _feature_batches(batches: Iterable[pa.RecordBatch], with_hash: bool,
                     classifier: ImageClassifier | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column(0).to_pylist()
        contents = batch.column(1).to_pylist()
        n = len(paths)
        width, height = [None] * n, [None] * n
        r, g, b = [None] * n, [None] * n, [None] * n
        hashes, reasons = [None] * n, [None] * n
        labels, confs = [None] * n, [None] * n
        waiting: dict[int, np.ndarray] = {}
        for i, data in enumerate(contents):
            if not data:
                reasons[i] = "empty"
                continue
            try:
                rgb = decode_png(data)
            except (UndecodableImage, ValueError, IndexError):
                reasons[i] = "undecodable"
                continue
            h, w = rgb.shape[:2]
            height[i], width[i] = h, w
            sums = rgb.reshape(-1, 3).sum(axis=0, dtype=np.int64) // (h * w)
            r[i], g[i], b[i] = (int(x) for x in sums)
            if with_hash:
                hashes[i] = perceptual_hash(rgb)
            if classifier is not None:
                waiting[i] = rgb
                if len(waiting) == classifier.batch_size:
                    _classify(waiting, classifier, labels, confs)
        if waiting:
            _classify(waiting, classifier, labels, confs)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(width, pa.int32()),
             pa.array(height, pa.int32()), pa.array(r, pa.int32()), pa.array(g, pa.int32()),
             pa.array(b, pa.int32()), pa.array(hashes, pa.string()),
             pa.array(labels, pa.string()), pa.array(confs, pa.float64()),
             pa.array(reasons, pa.string())],
            schema=pa.schema([("path", pa.string()), ("image_width", pa.int32()),
                              ("image_height", pa.int32()), ("average_color_r", pa.int32()),
                              ("average_color_g", pa.int32()), ("average_color_b", pa.int32()),
                              ("image_hash", pa.string()), ("classification", pa.string()),
                              ("classification_confidence", pa.float64()),
                              ("reason", pa.string())]))


def image_features(files: DataFrame, classifier: ImageClassifier | None = None,
                   with_hash: bool = True, path: str = "path", content: str = "content"
                   ) -> DataFrame:
    """One row per stored file: size, average colour (per-channel sum floor-divided by
    the pixel count at full resolution), perceptual hash and, with a classifier, the top
    class and its probability. Empty or undecodable content gives NULL features and a
    ``reason`` (``empty`` or ``undecodable``); the row is kept."""
    def run(batches):
        return _feature_batches(batches, with_hash, classifier)

    return files.select(F.col(path).alias("path"), F.col(content).alias("content")
                        ).mapInArrow(run, FEATURES_SCHEMA)


def undecodable(files: DataFrame) -> DataFrame:
    """Stored files whose bytes are empty or not a complete, decodable image."""
    feats = image_features(files, with_hash=False)
    return (feats.where(F.col("reason").isNotNull())
            .join(files.select("path", "length"), "path")
            .select("path", "length", "reason"))


def attach_features(rows: DataFrame, features: DataFrame, ref: str) -> DataFrame:
    """Left-join the eight features of the file whose path equals column ``ref``.

    Rows without a reference keep NULL features and never meet the join: their key is
    replaced by a spread-out value no path can equal, so they do not all land in one
    shuffle partition.
    """
    feats = features.select(F.col("path").alias("_fpath"), *FEATURE_COLUMNS)
    key = F.coalesce(F.col(ref), F.concat(F.lit("\u0000unreferenced:"),
                                          F.xxhash64(*[F.col(c) for c in rows.columns]).cast("string")))
    return (rows.withColumn("_ref_key", key)
            .join(feats, F.col("_ref_key") == F.col("_fpath"), "left")
            .drop("_ref_key", "_fpath"))


def without_features(rows: DataFrame, features: DataFrame, ref: str) -> DataFrame:
    """The rows that :func:`attach_features` leaves without features, and why, as ``error``:
    ``no_reference``, ``not_found`` (no such file), ``empty`` or ``undecodable``."""
    files = features.select(F.col("path").alias("_fpath"), "reason", F.col("average_color_r").isNotNull().alias("_good"))
    referring = rows.where(F.col(ref).isNotNull()).join(files, F.col(ref) == F.col("_fpath"), "left")
    error = F.when(F.col("_fpath").isNull(), F.lit("not_found")).otherwise(F.col("reason"))
    return (referring.where(~F.coalesce("_good", F.lit(False))).select(*rows.columns, error.alias("error"))
            .unionByName(rows.where(F.col(ref).isNull()).withColumn("error", F.lit("no_reference"))))
