"""Image file builders for tests, and a PNG decoder that is independent of the code under test."""

import struct
import zlib

import numpy as np
from pyspark.sql import SparkSession

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
BANDS_BY_COLOUR_TYPE = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def png(
    samples: np.ndarray, palette: list[tuple[int, ...]] | None = None, depth: int = 8
) -> bytes:
    """Encode (row, column, band) samples as a PNG: greyscale, greyscale with alpha, RGB, RGBA or palette-indexed."""
    height, width, bands = samples.shape
    colour_type = 3 if palette else {1: 0, 2: 4, 3: 2, 4: 6}[bands]
    scanlines = b"".join(
        b"\0" + row.astype(f">u{depth // 8}").tobytes() for row in samples
    )
    return (
        PNG_SIGNATURE
        + _encode_chunk(
            b"IHDR", struct.pack(">IIBBBBB", width, height, depth, colour_type, 0, 0, 0)
        )
        + (
            _encode_chunk(
                b"PLTE", bytes(value for colour in palette for value in colour[:3])
            )
            if palette
            else b""
        )
        + (
            _encode_chunk(b"tRNS", bytes(colour[3] for colour in palette))
            if palette and len(palette[0]) == 4
            else b""
        )
        + _encode_chunk(b"IDAT", zlib.compress(scanlines))
        + _encode_chunk(b"IEND", b"")
    )


def make_solid_png(colour: tuple[int, ...], width: int = 8, height: int = 6) -> bytes:
    return png(np.full((height, width, len(colour)), colour))


def converted(spark: SparkSession, content: bytes, image_format: str) -> bytes:
    """Re-encode an image as JPEG, GIF or BMP."""
    jvm = spark._jvm
    output = jvm.java.io.ByteArrayOutputStream()
    image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(content))
    assert jvm.javax.imageio.ImageIO.write(image, image_format, output)
    return bytes(output.toByteArray())


def read_png(content: bytes) -> np.ndarray:
    """Decode a non-interlaced 8-bit PNG into (row, column, RGBA) samples."""
    chunks, offset = {}, len(PNG_SIGNATURE)
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + content[offset + 8 : offset + 8 + length]
        )
        offset += length + 12
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    bands = BANDS_BY_COLOUR_TYPE[colour_type]
    scanlines = (
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        .reshape(height, -1)
        .astype(int)
    )
    samples = _unfilter_scanlines(scanlines, bands).reshape(height, width, bands)
    alpha = samples[..., -1:] if bands in (2, 4) else np.full((height, width, 1), 255)
    if colour_type == 3:
        return np.dstack(
            [
                np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
                    samples[..., 0]
                ],
                alpha,
            ]
        )
    return np.dstack(
        [samples[..., :3] if bands > 2 else samples[..., [0, 0, 0]], alpha]
    )


def _unfilter_scanlines(scanlines: np.ndarray, bands: int) -> np.ndarray:
    decoded = np.zeros((len(scanlines) + 1, scanlines.shape[1] - 1 + bands), int)
    for y, (filter_type, *values) in enumerate(scanlines.tolist(), 1):
        decoded[y, bands:] = values
        for x in range(bands, decoded.shape[1] if filter_type else 0):
            left, above, upper_left = (
                decoded[y, x - bands],
                decoded[y - 1, x],
                decoded[y - 1, x - bands],
            )
            paeth_predictor = min(
                (left, above, upper_left),
                key=lambda value: abs(left + above - upper_left - value),
            )
            decoded[y, x] = (
                decoded[y, x]
                + (0, left, above, (left + above) // 2, paeth_predictor)[filter_type]
            ) % 256
    return decoded[1:, bands:]


def compute_quadrant_means(samples: np.ndarray) -> list[float]:
    """Return the mean RGB intensity of each of the image's four equal-area quadrants."""
    height, width = samples.shape[:2]
    upsampled = samples[..., :3].mean(axis=2).repeat(2, axis=0).repeat(2, axis=1)
    return upsampled.reshape(2, height, 2, width).mean(axis=(1, 3)).ravel().tolist()
