"""Line, CSV and compressed-text readers over folders of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Only "\n" ends a line, so carriage returns and other characters stay inside values.
LINE_SEPARATOR = "\n"


def scan_text(spark: SparkSession, paths: str | list[str], recursive: bool = False,
              glob: str | None = None) -> DataFrame:
    """One row per line (``value``), verbatim, over files or folders.

    ``recursive`` descends into subfolders (partition discovery is then off);
    ``glob`` keeps only file names matching it.
    """
    reader = spark.read.option("lineSep", LINE_SEPARATOR)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(paths if isinstance(paths, str) else list(paths))


def scan_tree(spark: SparkSession, roots: str | list[str]) -> DataFrame:
    """Lines of every file at any depth below the given folders (globs allowed)."""
    return scan_text(spark, roots, recursive=True)


def scan_gzip(spark: SparkSession, paths: str | list[str], partitions: int | None = None) -> DataFrame:
    """Lines of gzip files.

    A gzip file cannot be split, so each file is read by one task; the rows are
    then spread over ``partitions`` tasks (default: the shuffle partition count)
    so downstream work is not limited to one task per file.
    """
    lines = scan_text(spark, paths, recursive=True)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(n)


def scan_csv_typed(spark: SparkSession, paths: str | list[str], schema: StructType | str,
                   multi_line: bool = False) -> DataFrame:
    """Headerless CSV rows typed by position; empty fields read as null, spaces kept.

    Only a newline ends a row, so a carriage return is text. With ``multi_line`` quoted
    texts may hold newlines too; each file is then read by one task.

    An unquoted empty field is null and a quoted empty field (``""``) is the empty
    string: the null marker is set to a control character that text never holds,
    so only truly empty fields become null.
    """
    return (spark.read.schema(schema)
            .option("header", "false")
            .option("nullValue", "\u0000")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST").option("lineSep", "\n").option("multiLine", multi_line)
            .csv(paths if isinstance(paths, str) else list(paths)))


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with headerless CSV; nulls become empty fields, spaces are kept."""
    (df.write.mode("overwrite").option("header", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
