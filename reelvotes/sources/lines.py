"""Read and write raw text files as DataFrames with a ``line`` string column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, encode, monotonically_increasing_id, when

ENCODINGS = {"ratings": "UTF-8", "movies": "ISO-8859-1", "users": "UTF-8"}

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_COUNTER_BITS = 33


def decode_sql(column: str, source: str) -> str:
    """Return SQL that decodes the raw bytes in ``column`` using the source's encoding.

    Spark's text reader has no encoding option: it returns the bytes unchanged, labelled as UTF-8.
    """
    encoding = ENCODINGS[source]
    return column if encoding == "UTF-8" else f"decode(binary({column}), '{encoding}')"


def simple_field_sql(index: int) -> str:
    """Return SQL that extracts the field at zero-based ``index`` from ``line``.

    That field and all preceding fields must be non-empty and colon-free.
    """
    return f"substring_index(substring_index(line, '::', {index + 1}), '::', -1)"


def read_lines(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read a text file or a directory of text files into ``line_no`` and ``line``.

    ``line_no`` sorts in file order, which is sufficient for last-write-wins deduplication. It combines the
    file name, the split offset and the row position within the split, so no extra pass is needed to count rows.
    """
    position_sql = """struct(
        length(_metadata.file_path) AS name_length, _metadata.file_path AS name,
        _metadata.file_block_start AS split, monotonically_increasing_id() AS row)"""
    return spark.read.text(path).selectExpr(
        f"{position_sql} AS line_no", f"{decode_sql('value', source)} AS line"
    )


def write_lines(lines: DataFrame, path: str, source: str) -> None:
    """Write ``line`` as text files in the source's encoding, overwriting ``path``."""
    line = col("line")
    if ENCODINGS[source] == "UTF-8":
        # Readers strip a file's leading byte order mark, so prepend an extra one if the first line starts with one.
        is_first_row = (
            monotonically_increasing_id().bitwiseAND(2**_ROW_COUNTER_BITS - 1) == 0
        )
        extra_bom = when(
            is_first_row & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
        ).otherwise("")
        encoded_line = concat(extra_bom, line)
    else:
        encoded_line = encode(line, ENCODINGS[source]).cast("string")
    lines.select(encoded_line).write.mode("overwrite").text(path)
