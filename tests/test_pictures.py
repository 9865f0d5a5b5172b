"""Tests for decoding, measuring, resizing and cropping images."""

import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lensmood.functions import pictures
from lensmood.operators import images
from lensmood.plans.images.resizing import image_resize, image_size_screen
from tests.builders import stored, to_sorted_tuples
from tests.comparison import fetch_sql_rows
from tests.picture_files import (
    converted,
    make_solid_png,
    png,
    compute_quadrant_means,
    read_png,
)

RNG = np.random.default_rng(0)
PALETTE = [(255, 0, 0), (0, 0, 255), (10, 200, 30)]
CHECKERBOARD = np.indices((700, 901)).sum(axis=0)[..., None] % 2
PNGS = {
    "dot": make_solid_png((9, 99, 199), 1, 1),
    "strip": png(RNG.integers(0, 256, (1, 700, 3))),
    "four pixels": png(np.array([[[0], [255]], [[255], [0]]])),
    "sharp quarters": png(
        np.kron([[0, 255], [255, 0]], np.ones((8, 8), int))[..., None]
    ),
    "same size": png(RNG.integers(0, 256, (300, 300, 3))),
    "grey": png(RNG.integers(0, 120, (33, 21, 1))),
    "grey with alpha": png(RNG.integers(0, 256, (20, 20, 2))),
    "invisible": make_solid_png((200, 100, 50, 0), 20, 20),
    "opaque alpha": make_solid_png((200, 100, 50, 255), 20, 20),
    "palette": png(RNG.integers(0, 3, (17, 23, 1)), PALETTE),
    "checkerboard": png(CHECKERBOARD, [(0, 0, 0), (255, 255, 255)]),
}


@pytest.fixture(scope="module")
def one_of_each(spark):
    source = make_solid_png((200, 100, 50), 40, 30)
    return {"PNG": source} | {
        name: converted(spark, source, name) for name in ("JPEG", "GIF", "BMP")
    }


@pytest.fixture
def objects(table):
    return lambda contents: table(
        "stored_objects",
        [stored(str(key), content) for key, content in contents.items()],
    )


def evaluate_by_key(objects_df, expression):
    result_df = pictures.with_image_column(objects_df, "value", expression).select(
        "object_key", "value"
    )
    return dict(result_df.collect())


def test_resize_preserves_quadrant_means_and_transparency(objects):
    for name, content in evaluate_by_key(
        objects(PNGS), pictures.resized("content_bytes", 300, 300)
    ).items():
        before = read_png(PNGS[name])
        after = read_png(content)
        assert after.shape == (300, 300, 4), name
        tolerance = 6 if min(before.shape[:2]) >= 16 else 35
        assert compute_quadrant_means(after) == pytest.approx(
            compute_quadrant_means(before), abs=tolerance
        ), name
        assert (after[..., 3] < 255).any() == (before[..., 3] < 255).any(), name


def test_resize_to_same_size_preserves_pixels(objects):
    resized = evaluate_by_key(
        objects(PNGS), pictures.resized("content_bytes", 300, 300)
    )
    assert np.array_equal(read_png(resized["same size"]), read_png(PNGS["same size"]))


def test_downscaling_preserves_single_nearly_opaque_pixel(objects):
    pixels = np.full((900, 900, 4), 255)
    pixels[5, 5, 3] = 254
    (content,) = evaluate_by_key(
        objects({"large": png(pixels)}), pictures.resized("content_bytes", 30, 20)
    ).values()
    assert (read_png(content)[..., 3] < 255).sum() == 1


def test_resize_preserves_format_and_colour(objects, one_of_each):
    resized_df = images.resize_images(objects(one_of_each), (64, 20))
    metadata = to_sorted_tuples(
        images.describe_images(resized_df),
        "object_key",
        "image_format",
        "width",
        "height",
        "has_alpha",
    )
    assert metadata == [(name, name, 64, 20, False) for name in sorted(one_of_each)]
    for name, grid in evaluate_by_key(
        resized_df, pictures.colour_grid("content_bytes", 1, tuple(one_of_each))
    ).items():
        assert grid["colours"] == pytest.approx([200, 100, 50], abs=3), name


@pytest.mark.parametrize("side", [20, 400])
@pytest.mark.parametrize("image_format", ["PNG", "GIF"])
def test_resize_preserves_palette_transparency(spark, objects, image_format, side):
    palette_indices = np.arange(side * side).reshape(side, side, 1) * 2 // side**2
    source = converted(
        spark, png(palette_indices, [(0, 0, 0, 0), (90, 120, 150, 255)]), image_format
    )
    row = images.describe_images(
        images.resize_images(objects({"picture": source}))
    ).first()
    assert (row["image_format"], row["has_alpha"]) == (image_format, True)
    assert row["bottom_right"] == pytest.approx(120, abs=1)


def test_progressive_jpeg_requires_final_scan_to_decode(spark, objects):
    jvm = spark._jvm
    output = spark._jvm.java.io.ByteArrayOutputStream()
    writer = jvm.javax.imageio.ImageIO.getImageWritersByFormatName("JPEG").next()
    write_param = writer.getDefaultWriteParam()
    stream = jvm.javax.imageio.stream.MemoryCacheImageOutputStream(output)
    write_param.setProgressiveMode(jvm.javax.imageio.ImageWriteParam.MODE_DEFAULT)
    image = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(make_solid_png((200, 100, 50), 40, 30))
    )
    writer.setOutput(stream)
    writer.write(None, jvm.javax.imageio.IIOImage(image, None, None), write_param)
    stream.close()
    jpeg = bytes(output.toByteArray())
    objects_df = objects({"whole": jpeg, "cut": jpeg[: jpeg.rindex(b"\xff\xda")]})
    grids = evaluate_by_key(objects_df, pictures.colour_grid("content_bytes", 1))
    assert grids["cut"] is None and grids["whole"]["colours"] == pytest.approx(
        [200, 100, 50], abs=3
    )
    assert (
        to_sorted_tuples(images.check_image_sizes(objects_df), "width", "height")
        == [(40, 30)] * 2
    )


def test_file_truncated_at_any_offset_is_undecodable(objects, one_of_each):
    truncated = {
        (name, end): content[:end]
        for name, content in one_of_each.items()
        for end in range(len(content))
    }
    assert (
        images.resize_images(objects(truncated))
        .filter("error IS NULL OR content_bytes IS NOT NULL")
        .isEmpty()
    )


def test_trailing_bytes_after_end_marker_are_ignored(objects, one_of_each):
    padded_df = objects(
        {name: content + b"\0padding" for name, content in one_of_each.items()}
    )
    assert to_sorted_tuples(images.resize_images(padded_df), "error") == [(None,)] * 4


def test_corrupt_files_do_not_fail_the_job(objects, one_of_each):
    # Synthetic corrupt files with randomly overwritten bytes.
    corrupted = {}
    for name, content in one_of_each.items():
        for trial in range(150):
            data = np.frombuffer(content, np.uint8).copy()
            data[RNG.integers(2, min(len(data), 700), 3)] = RNG.integers(0, 256, 3)
            corrupted[name, trial] = data.tobytes()
    results = images.resize_images(objects(corrupted), (8, 8)).collect()
    assert all(
        (row["error"] is None) != (row["content_bytes"] is None) for row in results
    )
    assert (
        images.check_image_sizes(objects(corrupted))
        .filter("width < 1 OR height < 1")
        .isEmpty()
    )


def test_image_with_oversized_header_dimensions_is_flagged_but_not_decoded(objects):
    oversized_df = objects(
        {
            "huge": PNGS["dot"][:16]
            + struct.pack(">II", 40_000, 30_000)
            + PNGS["dot"][24:]
        }
    )
    assert to_sorted_tuples(
        images.check_image_sizes(oversized_df), "oversized", "enlarged"
    ) == [(True, False)]
    assert to_sorted_tuples(images.resize_images(oversized_df), "error") == [
        ("undecodable",)
    ]


def test_108_megapixel_image_is_resized_measured_and_cropped_in_strips(objects):
    row_values = (np.arange(9000) // 36).astype(np.uint8)
    large_df = objects(
        {"large": png(np.broadcast_to(row_values[:, None, None], (9000, 12_000, 1)))}
    )
    multi_strip_boxes = expr("array(struct(0D, 0.125D, 0.0001D, 0.25D))")
    expressions = [
        pictures.resized("content_bytes", 2, 250),
        pictures.colour_grid("content_bytes", 1),
    ]
    resized, grid, (crop,) = evaluate_by_key(
        large_df,
        F.struct(*expressions, pictures.crops("content_bytes", multi_strip_boxes)),
    )["large"]
    assert read_png(resized)[:, 0, 0].tolist() == list(range(250))
    assert grid["colours"] == pytest.approx([124.5] * 3)
    assert np.array_equal(read_png(crop)[:, 0, 0], row_values[1125:2250])


@pytest.mark.parametrize("image_format", ["JPEG", "GIF", "BMP"])
def test_decoded_strips_are_contiguous_in_every_format(spark, objects, image_format):
    row_values = np.repeat(np.arange(20, 240, 40, dtype=np.uint8), 1000)
    source = converted(
        spark,
        png(np.broadcast_to(row_values[:, None, None], (6000, 5000, 1))),
        image_format,
    )
    grid = evaluate_by_key(
        objects({"large": source}),
        pictures.colour_grid("content_bytes", 6, (image_format,)),
    )["large"]
    assert grid["colours"][::18] == pytest.approx(row_values[::1000], abs=1)


def test_resize_preserves_bmp_transparency(objects):
    header = struct.pack(
        "<IiiHHI20x4I52x", 108, 2, 2, 1, 32, 3, 0xFF0000, 0xFF00, 0xFF, 0xFF000000
    )
    pixels = bytes([30, 30, 30, 255] * 2 + [90, 90, 90, 128] * 2)
    source_df = objects(
        {"faint": b"BM" + struct.pack("<I4xI", 138, 122) + header + pixels}
    )
    resized_df = images.resize_images(source_df, (2, 2))
    assert to_sorted_tuples(
        images.describe_images(resized_df), "image_format", "has_alpha", "top_left"
    ) == [("BMP", True, 90)]
    digest = pictures.pixel_sha256("content_bytes")
    assert evaluate_by_key(resized_df, digest) == evaluate_by_key(source_df, digest)


def test_resize_preserves_gif_frame_offset_on_logical_screen(spark, objects):
    gif = bytearray(converted(spark, make_solid_png((90, 90, 90), 20, 20), "GIF"))
    struct.pack_into("<HH", gif, 6, 40, 40)
    struct.pack_into("<H", gif, gif.index(b",\0\0\0\0\x14\0\x14\0") + 1, 20)
    row = images.describe_images(
        images.resize_images(objects({"corner": bytes(gif)}))
    ).first()
    assert row["has_alpha"] and row[-4:] == pytest.approx((0, 90, 0, 0), abs=6)


def test_truncated_jpeg_with_end_marker_is_undecodable(spark, objects):
    jpeg = converted(spark, PNGS["same size"], "JPEG")
    truncated_df = objects({"half": jpeg[: len(jpeg) // 2] + b"\xff\xd9"})
    assert to_sorted_tuples(images.resize_images(truncated_df), "error") == [
        ("undecodable",)
    ]


def test_size_check_requires_only_a_complete_header(objects, one_of_each):
    header_ends = {
        "PNG": 33,
        "GIF": 13,
        "BMP": 54,
        "JPEG": one_of_each["JPEG"].index(b"\xff\xc0") + 19,
    }
    truncated = {
        (name, n_missing): one_of_each[name][: end - n_missing]
        for name, end in header_ends.items()
        for n_missing in (0, 1)
    }
    sizes = to_sorted_tuples(
        images.check_image_sizes(objects(truncated)),
        "object_key",
        "width",
        "height",
        "distortion",
    )
    assert sizes == [(str((name, 0)), 40, 30, 4 / 3) for name in sorted(header_ends)]


def test_mean_colours_use_raw_sample_values(objects):
    pngs_16_bit = {"deep grey": png(np.full((3, 3, 1), 100 * 257), depth=16)}
    grids = evaluate_by_key(
        objects(PNGS | pngs_16_bit), pictures.colour_grid("content_bytes", 1)
    )
    assert grids["deep grey"]["colours"] == pytest.approx([100] * 3)
    for name, content in PNGS.items():
        assert grids[name]["colours"] == pytest.approx(
            read_png(content)[..., :3].mean(axis=(0, 1)), rel=1e-9
        ), name


def test_crops_preserve_pixels(objects):
    boxes = expr("array(struct(0.26D, -1D, 0.51D, 0.5D), struct(1D, 0D, 2D, 1D))")
    for name, (inside, outside) in evaluate_by_key(
        objects(PNGS), pictures.crops("content_bytes", boxes)
    ).items():
        pixels = read_png(PNGS[name])
        height, width = pixels.shape[:2]
        expected = pixels[
            : int(np.ceil(height / 2)), int(0.26 * width) : int(np.ceil(0.51 * width))
        ]
        assert np.array_equal(read_png(inside), expected), name
        assert outside is None


def test_sample_images_are_size_checked_and_resized(spark, sample_dir):
    resized = {row[:2]: row for row in image_resize(spark, sample_dir).collect()}
    size_checks = {
        row[:2]: row for row in image_size_screen(spark, sample_dir).collect()
    }
    sources = fetch_sql_rows(
        sample_dir,
        "SELECT bucket_name, object_key, real_format, is_whole, content_bytes FROM objects",
    )
    assert len(resized) == len(sources)
    for bucket, key, image_format, is_complete, content in sources:
        row = resized[bucket, key]
        assert row[2:6] == (
            (True, image_format, 300, 300) if is_complete else (False, None, None, None)
        )
        if is_complete and image_format == "PNG":
            pixels = read_png(content)
            assert (
                size_checks[bucket, key]["height"],
                size_checks[bucket, key]["width"],
            ) == pixels.shape[:2]
            assert row["has_alpha"] == (pixels[..., 3] < 255).any()
            assert row[7:] == pytest.approx(compute_quadrant_means(pixels), abs=6)
