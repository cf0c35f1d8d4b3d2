"""Read and restore text files archived as a table of ``file_name``, ``line_no`` and ``line_text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainroute.operators.relational import repartition_for_write, null_safe_join

_FOLDER_PREFIX = "file_name="

# A name that is not safe on every file system is encoded as "~", its URL-safe Base64 and its extension.
_FOLDER_NAME_SQL = r"""if(file_name RLIKE r'\A[\w.-]+\z', file_name,
    '~' || translate(base64(binary(file_name)), '+/=\r\n', '-_') || regexp_extract(file_name, r'\.\w{1,8}\z', 0))"""


def get_first_lines(archive: DataFrame) -> DataFrame:
    return archive.groupBy("file_name").agg(
        F.min("line_no").alias("line_no"),
        F.min_by("line_text", "line_no").alias("line_text"),
    )


def restore_files_with_headers(
    archive: DataFrame, output_dir: str, lines_per_part: int = 100_000
) -> None:
    """Write each archived file to its own subdirectory, as part files that each start with the file's header line.

    Parts are written by separate tasks, so a large file does not cause skew. Existing files are preserved.
    """
    part_index = F.floor(F.col("line_no") / lines_per_part)
    lines = archive.select("file_name", "line_no", "line_text").withColumn(
        "part", part_index
    )
    parts = lines.select("file_name", "part").distinct()
    repeated_headers = null_safe_join(
        parts, get_first_lines(archive), ["file_name"]
    ).filter(F.col("part") != part_index)
    parts_with_headers = lines.unionByName(repeated_headers).withColumn(
        "file_name", F.expr(_FOLDER_NAME_SQL)
    )
    (
        repartition_for_write(parts_with_headers, "file_name", "part")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line_text")
        .write.mode("append")
        .partitionBy("file_name")
        .option("maxRecordsPerFile", 0)
        .text(output_dir)
    )


def decode_entry_name(path_segment: Column) -> Column:
    """Decode a URI path segment into a file name. For a restored file, return its original name in the archive."""
    # url_decode treats "+" as a space (form encoding), but in a path it is literal.
    name = F.url_decode(F.replace(path_segment, F.lit("+"), F.lit("%2B")))
    encoded_name = F.regexp_extract(name, rf"\A{_FOLDER_PREFIX}~([\w-]*)", 1)
    decoded_name = F.unbase64(F.translate(encoded_name, "-_", "+/")).cast("string")
    plain_name = F.regexp_replace(name, rf"\A{_FOLDER_PREFIX}", "")
    return F.when(name.startswith(f"{_FOLDER_PREFIX}~"), decoded_name).otherwise(
        plain_name
    )
