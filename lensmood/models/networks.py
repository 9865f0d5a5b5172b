"""Labeller and scorer adapters for user-supplied neural networks.

A network is a function from named NumPy inputs to a matrix of logits, one row per example. Jobs
take a loader that is called once per task, so executors read the weights directly from storage.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, exp, lit, zip_with

from lensmood.functions import pictures
from lensmood.functions.labels import label_struct
from lensmood.functions.sentiment import CLASSES, score_struct
from lensmood.operators.images import decode_error
from lensmood.sources import files

Network = Callable[[dict[str, np.ndarray]], np.ndarray]
Loader = Callable[[], Network]


def onnx_loader(model_path: str) -> Loader:
    """Return a loader for an ONNX file on shared storage. Requires `onnxruntime` on the executors.

    A single-input model receives the first input regardless of its name. Otherwise, inputs are matched by name.
    """

    def load() -> Network:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(files.read(model_path), options)
        input_names = [model_input.name for model_input in session.get_inputs()]

        def predict(inputs: dict[str, np.ndarray]) -> np.ndarray:
            values = (
                inputs.values()
                if len(input_names) == 1
                else [inputs[name] for name in input_names]
            )
            return session.run(None, dict(zip(input_names, values)))[0]

        return predict

    return load


@dataclass(frozen=True)
class VisionLabeller:
    """Labels images with a network that takes `pixel_values` in NCHW layout.

    Images are decoded and resized to `size` in the JVM, ignoring aspect ratio, so Python receives only small,
    fixed-size tensors. Pixels are scaled to [0, 1] and standardised. Each logit gives an independent sigmoid score.
    """

    load: Loader
    label_names: Sequence[str]
    size: tuple[int, int] = (224, 224)
    mean: tuple[float, float, float] = (0.485, 0.456, 0.406)
    std: tuple[float, float, float] = (0.229, 0.224, 0.225)
    batch_size: int = 64

    def __call__(self, objects: DataFrame) -> DataFrame:
        logits_udf = _make_image_logits_udf(
            self.load,
            len(self.label_names),
            self.size,
            self.mean,
            self.std,
            self.batch_size,
        )
        names = lit(list(self.label_names))
        scores = zip_with(
            names,
            "_logits",
            lambda name, logit: label_struct(name, 100 / (1 + exp(-logit))),
        )
        return (
            pictures.with_image_column(
                objects, "_pixels", pictures.rgb_pixels("content_bytes", *self.size)
            )
            .withColumn("error", decode_error("_pixels"))
            .withColumn("_logits", logits_udf("_pixels"))
            .withColumn("scores", scores)
            .drop("_pixels", "_logits")
        )


def _make_image_logits_udf(
    loader: Loader,
    n_labels: int,
    size: tuple[int, int],
    mean: Sequence[float],
    std: Sequence[float],
    batch_size: int,
) -> Callable[[str], Column]:
    def predict(network: Network, pixels: pa.Array) -> Iterator[np.ndarray]:
        for start in range(0, len(pixels), batch_size):
            raw_pixels = np.frombuffer(
                b"".join(pixels.slice(start, batch_size).to_pylist()), np.uint8
            )
            tensor = (
                raw_pixels.reshape(-1, size[1], size[0], 3)
                .transpose(0, 3, 1, 2)
                .astype(np.float32, order="C")
            )
            tensor -= 255 * np.float32(mean)[:, None, None]
            tensor /= 255 * np.float32(std)[:, None, None]
            logits = network({"pixel_values": tensor})
            if logits.shape[1:] != (n_labels,):
                raise ValueError(
                    f"The network gives {logits.shape[1:]} scores for {n_labels} names."
                )
            yield from logits.astype(np.float64)

    @arrow_udf("array<double>")
    def image_logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = loader()
        for pixels in batches:
            predictions = predict(network, pixels.drop_null())
            valid_mask = pixels.is_valid().to_pylist()
            yield pa.array(
                [
                    next(predictions) if has_pixels else None
                    for has_pixels in valid_mask
                ],
                pa.list_(pa.float64()),
            )

    return image_logits.asNondeterministic()


@dataclass(frozen=True)
class LanguageScorer:
    """Scores texts with a network that takes token ids and returns one logit for each of `classes`.

    `tokenizer` is the path to a `tokenizer.json`, read with the `tokenizers` package. A text longer than
    `max_tokens` is scored in consecutive windows, whose probabilities are combined in a length-weighted average.
    """

    load: Loader
    tokenizer: str
    classes: Sequence[str] = CLASSES
    max_tokens: int = 256
    batch_size: int = 64

    def __call__(self, texts: DataFrame) -> DataFrame:
        probabilities_udf = _make_text_probabilities_udf(
            self.load, self.tokenizer, self.max_tokens, self.batch_size
        )
        scores = score_struct(
            lambda name: col("scores")[self.classes.index(name.upper())]
        )
        return texts.withColumn("scores", probabilities_udf("tweet")).withColumn(
            "scores", scores
        )


def _make_text_probabilities_udf(
    loader: Loader, tokenizer_file: str, max_tokens: int, batch_size: int
) -> Callable[[str], Column]:
    @arrow_udf("array<double>")
    def text_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        network = loader()
        tokenizer = Tokenizer.from_buffer(files.read(tokenizer_file))
        tokenizer.no_padding()
        # Truncated tokens are not dropped: they are returned as additional windows in `overflowing`.
        tokenizer.enable_truncation(max_tokens)
        for batch in batches:
            encodings = map(tokenizer.encode, batch.to_pylist())
            windows = [
                (row_idx, window.ids)
                for row_idx, encoding in enumerate(encodings)
                for window in (encoding, *encoding.overflowing)
            ]
            yield pa.array(
                list(_pool_windows(network, windows, len(batch), batch_size)),
                pa.list_(pa.float64()),
            )

    return text_probabilities.asNondeterministic()


def _pool_windows(
    network: Network,
    windows: list[tuple[int, list[int]]],
    n_texts: int,
    batch_size: int,
) -> np.ndarray:
    """Return length-weighted mean probabilities per text, batching windows of similar length to minimise padding."""
    totals = np.zeros((n_texts, len(CLASSES)))
    windows.sort(key=lambda window: len(window[1]))
    for start in range(0, len(windows), batch_size):
        row_indices, tokens = zip(*windows[start : start + batch_size])
        lengths = np.array([len(ids) for ids in tokens])
        mask = np.arange(max(1, lengths.max())) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(tokens)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        logits = network(inputs).astype(np.float64)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        np.add.at(
            totals,
            list(row_indices),
            exp_logits * (np.maximum(lengths, 1) / exp_logits.sum(axis=1))[:, None],
        )
    return totals / totals.sum(axis=1, keepdims=True)
