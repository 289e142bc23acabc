"""Read and write text files with one document per line and no IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_END = "\n"
BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read (text, file) from all files and directories that match the glob `pattern`.

    Blank and duplicate lines are kept as documents. Marker files such as `_SUCCESS` are ignored.
    A file's leading byte order mark and carriage returns around a line are stripped.
    """
    lines = spark.read.text(pattern, lineSep=LINE_END, recursiveFileLookup=True)
    return lines.selectExpr(
        "trim(BOTH chr(13) FROM value) AS text", "_metadata.file_path AS file"
    )


def write_lines(lines: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write the `text` column as UTF-8 lines, without quoting or trimming, to a new directory."""
    # Escape a leading U+FEFF with a carriage return, or it would be stripped as a byte order mark
    # when read from the first line of a file.
    escaped_text = (
        f"if(startswith(text, '{BYTE_ORDER_MARK}'), concat(chr(13), text), text)"
    )
    partition_cols = [partition_by] if partition_by else []
    lines.selectExpr(escaped_text, *partition_cols).write.partitionBy(
        *partition_cols
    ).text(folder, lineSep=LINE_END)
