"""Tests for the adapters for user-supplied neural networks, using minimal NumPy stubs."""

import numpy as np
import pytest
from onnxruntime.datasets import get_example
from tokenizers import Tokenizer, models, pre_tokenizers

from lensmood.models.networks import LanguageScorer, VisionLabeller, onnx_loader
from tests.builders import stored, to_sorted_tuples, tweet
from tests.picture_files import png


def test_vision_labeller_passes_normalized_channels_first_input(table):
    def load_model():
        return lambda inputs: inputs["pixel_values"][:, :, 0, -1]

    pixels = np.zeros((2, 4, 3), int)
    objects = [stored("broken", png(pixels)[:-1])]
    for red in range(5):
        pixels[0, -1] = (50 * red, 51, 255)
        objects.append(stored(str(red), png(pixels)))
    labeller = VisionLabeller(
        load_model,
        ["R", "G", "B"],
        size=(4, 2),
        mean=(0, 0.2, 0.5),
        std=(1, 1, 0.25),
        batch_size=2,
    )
    rows = {
        row["object_key"]: row
        for row in labeller(table("stored_objects", objects).coalesce(1)).collect()
    }
    assert (rows["broken"]["scores"], rows["broken"]["error"]) == (None, "undecodable")
    for red in range(5):
        expected = dict(zip("RGB", 100 / (1 + np.exp([-50 * red / 255, 0, -2]))))
        assert dict(rows[str(red)]["scores"]) == pytest.approx(expected, abs=1e-4)


def test_language_scorer_scores_long_text_without_truncation(table, tmp_path):
    def load_model():
        def predict(inputs):
            token_ids = np.where(inputs["attention_mask"] == 1, inputs["input_ids"], -1)
            return 50.0 * np.stack(
                [(token_ids == token).any(axis=1) for token in (0, 1, 2, 3)], axis=1
            )

        return predict

    tokenizer = Tokenizer(
        models.WordLevel({"bad": 0, "good": 1, "[UNK]": 2}, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    classes = ["NEGATIVE", "POSITIVE", "NEUTRAL", "MIXED"]
    scorer = LanguageScorer(
        load_model,
        str(tmp_path / "tokenizer.json"),
        classes,
        max_tokens=4,
        batch_size=3,
    )
    tweets_df = table(
        "tweets", [tweet(1, "good"), tweet(2, "good " * 8 + "bad bad"), tweet(3, " ")]
    ).coalesce(1)
    expected = [(1, 1, 0, 0, 0), (2, 0.8, 0.2, 0, 0), (3, 0.25, 0.25, 0.25, 0.25)]
    assert np.allclose(
        to_sorted_tuples(scorer(tweets_df), "tweet_id", "scores.*"), expected
    )


def test_single_input_onnx_model_accepts_any_input_name():
    sigmoid = onnx_loader(get_example("sigmoid.onnx"))()
    assert np.allclose(sigmoid({"pixel_values": np.zeros((3, 4, 5), np.float32)}), 0.5)
