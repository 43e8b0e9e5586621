"""The CSV dialect of source files: RFC 4180 in UTF-8, with a header.

Text is preserved, including leading and trailing spaces and line breaks. An empty field is null.
"""

import re
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With ``enforceSchema`` off, Spark checks the header of every file against the declared schema.
READ_OPTIONS = {**DIALECT, "multiLine": True, "enforceSchema": False}

# By default Spark does not split files of this size or smaller.
SMALL_FILE_BYTES = 4 << 20

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'


def find_splittable_files(
    spark: SparkSession, file_sizes: Mapping[str, int], num_fields: int
) -> set[str]:
    """Return the large files that can be split across tasks because each line is a complete record.

    The scan that checks them is itself distributed.

    Args:
        file_sizes: File sizes in bytes, keyed by path as listed by Spark.
        num_fields: The number of fields per record.
    """
    large_files = {path for path, size in file_sizes.items() if size > SMALL_FILE_BYTES}
    if not large_files:
        return large_files
    is_complete_record = F.col("value").rlike(
        rf"\A(?:{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}})?\z"
    )
    unmatched_lines_df = spark.read.text(escape_glob_paths(large_files)).filter(
        ~is_complete_record
    )
    unsplittable_files = (
        unmatched_lines_df.select("_metadata.file_path").distinct().collect()
    )
    return large_files - {unquote(row.file_path) for row in unsplittable_files}


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Sort the paths and escape glob characters so that readers treat them literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in sorted(paths)]


def write_csv(df: DataFrame, path: str, rows_per_file: int = 0) -> None:
    """Write CSV files in this dialect to a new folder. ``rows_per_file=0`` means no limit."""
    writer = df.write.options(**DIALECT, maxRecordsPerFile=rows_per_file)
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path)
