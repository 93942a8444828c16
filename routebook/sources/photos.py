"""Screening of uploaded visit photos by size and content signature.

Files are read with Spark's ``binaryFile`` source (path, length, content);
the checks are column expressions on the first bytes, so no image is decoded
and the work stays in the JVM: 1 byte to 5 MiB inclusive, a JPEG, PNG or
WebP signature, and the stored extension follows the detected type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_PHOTO_BYTES = 5 * 1024 * 1024

# Leading bytes (hex) of the accepted image types, and the extension each takes.
JPEG_SIGNATURE = "FFD8FF"
PNG_SIGNATURE = "89504E470D0A1A0A"
RIFF_SIGNATURE = "52494646"   # bytes 1-4 of a WebP file
WEBP_SIGNATURE = "57454250"   # bytes 9-12 of a WebP file
EXTENSIONS = {"image/jpeg": "jpg", "image/png": "png", "image/webp": "webp"}


def read_photos(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """(path, length, content) of every file under ``folder``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder)
            .select("path", "length", "content"))


def screen_photos(files: DataFrame) -> DataFrame:
    """Verdict, detected MIME type and extension per file.

    ``files`` needs ``path``, ``length`` and ``content`` (binary, possibly
    NULL when the upload is missing).
    """
    head = F.hex(F.substring(F.col("content"), 1, 12))
    mime = (F.when(head.startswith(JPEG_SIGNATURE), F.lit("image/jpeg"))
            .when(head.startswith(PNG_SIGNATURE), F.lit("image/png"))
            .when(head.startswith(RIFF_SIGNATURE) & (F.substring(head, 17, 8) == WEBP_SIGNATURE),
                  F.lit("image/webp")))
    ext = F.element_at(F.create_map(*[F.lit(x) for kv in EXTENSIONS.items() for x in kv]), mime)
    size = F.coalesce(F.col("length"), F.lit(0))
    stored_ext = F.lower(F.regexp_extract(F.col("path"), r"\.([A-Za-z0-9]+)$", 1))
    ext_ok = (stored_ext == ext) | ((stored_ext == "jpeg") & (ext == "jpg"))
    reason = (F.when(F.col("content").isNull() | (size < 1), F.lit("empty_file"))
              .when(size > MAX_PHOTO_BYTES, F.lit("too_large"))
              .when(mime.isNull(), F.lit("unsupported_type"))
              .when(~ext_ok, F.lit("extension_mismatch")))
    return files.select("path", size.alias("size_bytes"), reason.isNull().alias("accepted"), reason.alias("reason"),
                        mime.alias("mime"), ext.alias("ext"))
