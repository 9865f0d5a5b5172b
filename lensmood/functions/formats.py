"""Image format detection from magic bytes and file extensions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from lensmood.functions.keys import is_image_key

# Magic bytes for each format, as regexes over the hex-encoded file header.
SIGNATURES = {
    "JPEG": "FFD8FF",
    "PNG": "89504E470D0A1A0A",
    "GIF": "474946383[79]61",
    "BMP": "424D",
    "WEBP": "52494646.{8}57454250",
}
LABELLED_FORMATS = ("JPEG", "PNG")
RESIZED_FORMATS = ("JPEG", "PNG", "GIF", "BMP")


def real_format(content: str, formats: tuple[str, ...] = tuple(SIGNATURES)) -> Column:
    """Detect the image format from its magic bytes, returning null if it is not one of `formats`."""
    cases = (
        f"WHEN hex(substr({content}, 1, 12)) RLIKE '^{SIGNATURES[name]}' THEN '{name}'"
        for name in formats
    )
    return expr(f"CASE {' '.join(cases)} END")


def named_format(key: Column | str) -> Column:
    """Return JPEG or PNG based on the key's extension, or null for any other extension."""
    return when(is_image_key(key, (".jpg", ".jpeg")), "JPEG").when(
        is_image_key(key, (".png",)), "PNG"
    )


def infer_content_type(content: str) -> Column:
    """Infer the content type from magic bytes, for images stored without one."""
    map_entries = ", ".join(f"'{name}', 'image/{name.lower()}'" for name in SIGNATURES)
    return expr(f"map({map_entries})")[real_format(content)]
