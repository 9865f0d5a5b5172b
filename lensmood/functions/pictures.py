"""Column expressions for encoded images, implemented as Java UDFs that use the JDK's codecs on the executors.

Each takes a file's bytes and returns null unless they are a complete, decodable image in a supported
format. Add them to a DataFrame with `with_image_column`.

The Java sources next to this module are compiled on first use by Janino, which ships with Spark.
There is no build step, and neither a JDK nor an imaging package is needed on any machine.
"""

import io
import zipfile
from importlib import resources

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, lit, lower, struct

from lensmood.functions.documents import once
from lensmood.functions.formats import LABELLED_FORMATS, RESIZED_FORMATS, real_format
from lensmood.sources import files
from lensmood.workspace import new_folder

_RETURN_TYPES = {
    "StatedSize": "struct<width: int, height: int>",
    "Resize": "binary",
    "RgbPixels": "binary",
    "ColourGrid": "struct<width: int, height: int, has_alpha: boolean, colours: array<double>>",
    "Crops": "array<binary>",
    "PixelDigest": "binary",
}
_JAR_CONFIG_KEY = "lensmood.pictures.jar"
_jar_cache: dict[str, str] = {}


def with_image_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Register the image UDFs and add a column that uses them, evaluated once per row."""
    register(df.sparkSession)
    return df.withColumn(name, once(value))


def read_header_dimensions(content: str) -> Column:
    """Read `width` and `height` from a complete header, even if the rest of the file is truncated."""
    return _call_java_udf("StatedSize", content, RESIZED_FORMATS)


def resized(content: str, width: int, height: int) -> Column:
    """Resize the image to exactly this size, ignoring aspect ratio, and re-encode it in its original format."""
    return _call_java_udf(
        "Resize", content, RESIZED_FORMATS, _size_struct(width, height)
    )


def colour_grid(
    content: str, grid_size: int, formats: tuple[str, ...] = LABELLED_FORMATS
) -> Column:
    """Return `width`, `height`, `has_alpha` and the mean `colours` of a `grid_size` x `grid_size` grid.

    `colours` is in row-major order, with RGB values from 0 to 255 for each cell. These are raw sample
    values: palettes are resolved, greyscale is replicated across channels, and alpha and gamma are ignored.
    """
    return _call_java_udf(
        "ColourGrid", content, formats, _size_struct(grid_size, grid_size)
    )


def rgb_pixels(content: str, width: int, height: int) -> Column:
    """Resize a JPEG or PNG to this size and return its pixels as row-major RGB, one byte per channel."""
    return _call_java_udf(
        "RgbPixels", content, LABELLED_FORMATS, _size_struct(width, height)
    )


def crops(content: str, boxes: Column) -> Column:
    """Crop a JPEG or PNG losslessly into one PNG per bounding box, with null for a box that covers no pixels.

    Each box is a struct of left, top, right and bottom edges in normalized coordinates. It is
    rounded outward to whole pixels and clipped to the image bounds.
    """
    return _call_java_udf("Crops", content, LABELLED_FORMATS, boxes)


def as_png(content: str) -> Column:
    """Convert the image to PNG, preserving its size, pixels and transparency."""
    return _call_java_udf(
        "Crops", content, RESIZED_FORMATS, expr("array(struct(0D, 0D, 1D, 1D))")
    )[0]


def pixel_sha256(content: str) -> Column:
    """Return the hex SHA-256 of the row-major RGBA bytes, with fully transparent pixels zeroed."""
    return lower(
        F.hex(_call_java_udf("PixelDigest", content, RESIZED_FORMATS, lit("SHA-256")))
    )


def _size_struct(width: int, height: int) -> Column:
    if width < 1 or height < 1:
        raise ValueError(f"A picture cannot be {width} x {height} pixels.")
    return struct(lit(width), lit(height))


def _call_java_udf(
    name: str, content: str, formats: tuple[str, ...], *args: Column
) -> Column:
    return call_function(
        f"lensmood_{name}", content, real_format(content, formats), *args
    )


def register(spark: SparkSession) -> None:
    """Register the image UDFs with a session. Streaming queries started afterwards inherit them."""
    if spark.conf.get(_JAR_CONFIG_KEY, None):
        return
    app_id = spark.sparkContext.applicationId
    if app_id not in _jar_cache:
        _jar_cache[app_id] = f"{new_folder(spark, 'functions')}/lensmood-pictures.jar"
    jar_path = _jar_cache[app_id]
    if not files.is_file(jar_path):
        files.write(
            jar_path,
            _compile_jar(spark.sparkContext),
            staging=jar_path.rpartition("/")[0],
        )
    spark.sql(f'ADD JAR "{jar_path}"')
    # `registerJavaFunction` requires generic signatures, which Janino does not emit, so register instances instead.
    class_loader = spark._jsparkSession.sharedState().jarClassLoader()
    for name, return_type in _RETURN_TYPES.items():
        java_udf = class_loader.loadClass(
            f"lensmood.PictureFunctions${name}"
        ).newInstance()
        java_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(return_type)
        spark._jsparkSession.udf().register(f"lensmood_{name}", java_udf, java_type)
    spark.conf.set(_JAR_CONFIG_KEY, jar_path)


def _compile_jar(sc: SparkContext) -> bytes:
    """Compile the Java sources into an in-memory JAR."""
    jvm = sc._jvm
    resource_package = jvm.org.codehaus.commons.compiler.util.resource
    sources = [
        path
        for path in resources.files(__package__).joinpath("java").iterdir()
        if path.name.endswith(".java")
    ]
    compilation_units = sc._gateway.new_array(resource_package.Resource, len(sources))
    for index, source in enumerate(sources):
        compilation_units[index] = resource_package.StringResource(
            f"lensmood/{source.name}", source.read_text(encoding="utf-8")
        )
    classes = jvm.java.util.HashMap()
    compiler = jvm.org.codehaus.janino.Compiler()
    compiler.setIClassLoader(jvm.org.codehaus.janino.ClassLoaderIClassLoader())
    compiler.setClassFileCreator(resource_package.MapResourceCreator(classes))
    compiler.compile(compilation_units)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as jar:
        for name in classes:
            jar.writestr(name, bytes(classes[name]))
    return buffer.getvalue()
