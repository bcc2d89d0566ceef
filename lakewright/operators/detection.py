"""Batch object detection on images."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from lakewright.operators.python_stages import make_model_udf
from lakewright.sources.images import GREY_PNG, ImageFormat

BOX_SCHEMA = "struct<x1:int,y1:int,x2:int,y2:int,confidence:double,class_id:int>"


class Box(NamedTuple):
    """A detected bounding box from (x1, y1) inclusive to (x2, y2) exclusive, where x is the column and y the row."""

    x1: int
    y1: int
    x2: int
    y2: int
    confidence: float
    class_id: int


Detector = Callable[[np.ndarray], Iterable[Box]]


def _label_connected_components(mask: np.ndarray) -> np.ndarray:
    """Return the 4-connected component label of each foreground pixel, in row-major order."""
    run_ids = np.cumsum(mask & ~np.pad(mask, ((0, 0), (1, 0)))[:, :-1]).reshape(
        mask.shape
    )
    is_connected_below = mask[:-1] & mask[1:]
    upper_runs = run_ids[:-1][is_connected_below]
    lower_runs = run_ids[1:][is_connected_below]
    labels = np.arange(run_ids[-1, -1] + 1)
    while (labels[upper_runs] != labels[lower_runs]).any():
        edges = np.sort([labels[upper_runs], labels[lower_runs]], axis=0)
        np.minimum.at(labels, edges[1], edges[0])
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels[run_ids[mask]]


def bright_regions(picture: np.ndarray, threshold: int = 64) -> Iterable[Box]:
    """Yield a bounding box for each connected region with intensity at or above ``threshold`` (the default detector).

    Confidence is the region's mean brightness in [0, 1]. The class is 0 if the box is wider than it is tall, else 1.
    """
    mask = picture >= threshold
    if not mask.any():
        return
    labels = _label_connected_components(mask)
    order = np.argsort(labels)
    for ys, xs in np.split(
        np.array(np.nonzero(mask))[:, order],
        np.flatnonzero(np.diff(labels[order])) + 1,
        axis=1,
    ):
        x1 = int(xs.min())
        y1 = int(ys.min())
        x2 = int(xs.max()) + 1
        y2 = int(ys.max()) + 1
        yield Box(
            x1, y1, x2, y2, float(picture[ys, xs].mean()) / 255, int(x2 - x1 <= y2 - y1)
        )


def load_default_detector() -> Detector:
    """Return the built-in detector. Use this loader when no trained model is available."""
    return bright_regions


def detect_boxes(
    content: Column,
    load_detector: Callable[[], Detector],
    min_confidence: float,
    image_format: ImageFormat = GREY_PNG,
) -> Column:
    """Return each image's boxes that meet ``min_confidence``, or null if the image cannot be decoded.

    The detector is loaded once per worker.
    """

    def load_predict_fn() -> Callable[[pa.Array], list]:
        detector = load_detector()

        def detect_and_filter(picture: np.ndarray | None) -> list[tuple] | None:
            return (
                None
                if picture is None
                else [
                    box for box in detector(picture) if box.confidence >= min_confidence
                ]
            )

        return lambda contents: list(
            map(detect_and_filter, image_format.decode(contents.to_pylist()))
        )

    return make_model_udf(load_predict_fn, f"array<{BOX_SCHEMA}>", batch_size=128)(
        content
    )
