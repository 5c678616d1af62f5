"""Writers for tables, sorted CSV, ``a, b, value`` lines and the itemset report.

Every output is published atomically. Sorted outputs are range-partitioned folders whose part files
are globally sorted when read in name order. For single-file output, sorting and formatting still
run in parallel and only the finished part files are concatenated: natively if the file system
supports it, and otherwise by copying through a fixed-size buffer.

Single-file output overwrites an existing file. A folder is never overwritten.
"""

import logging
from collections.abc import Sequence

from pyspark.errors import IllegalArgumentException, UnsupportedOperationException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, expr, lit, when

from starlode import scratch
from starlode.sources.filesystem import HadoopPath
from starlode.sources.formats import CSV_DIALECT, natural_order

logger = logging.getLogger(__name__)

_COMPLETION_MARKER = "_SUCCESS"
_FOOTER_PART_NAME = "part-end"


def validate_output_path(
    spark: SparkSession, path: str, single_file: bool = False
) -> None:
    """Fail fast if a job would be unable to publish its output to ``path``."""
    HadoopPath(spark.sparkContext, path).require_free(replace_file=single_file)


def write_table(
    rows: DataFrame, path: str, *, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    _publish_dir(spark, rows.write.format("parquet").partitionBy(*partition_by), path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a folder of CSV files, each with a header."""
    writer = rows.write.format("csv").options(**CSV_DIALECT, header=True)
    _publish_dir(rows.sparkSession, writer, path)


def write_sorted_csv(
    rows: DataFrame, path: str, sort_cols: Sequence[str], *, single_file: bool = False
) -> None:
    """Write CSV with a header, sorted ascending by ``sort_cols`` with nulls first."""
    rows = rows.orderBy(*sort_cols)
    if single_file:
        writer = rows.write.format("csv").options(**CSV_DIALECT)
        _publish_file(
            rows.sparkSession, writer, path, header=",".join(rows.columns) + "\n"
        )
    else:
        write_csv(rows, path)


def write_triples(rows: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write three columns as ``a, b, value`` lines without a header, sorted by ``a`` then ``b``."""
    first_col, second_col, _ = rows.columns
    writer = format_triple_lines(rows.orderBy(first_col, second_col)).write.format(
        "text"
    )
    publish = _publish_file if single_file else _publish_dir
    publish(rows.sparkSession, writer, path)


def format_triple_lines(rows: DataFrame) -> DataFrame:
    """Format each row as a ``', '``-delimited line, with nulls as empty fields."""
    fields = [coalesce(col(name).cast("string"), lit("")) for name in rows.columns]
    return rows.select(concat_ws(", ", *fields).alias("line"))


def write_itemset_report(
    itemsets: DataFrame, path: str, *, single_file: bool = True
) -> None:
    """Write ``itemset, set_size`` rows as one line per size: ``('a', 'b'), ('a', 'c')``.

    A line can be far too large for one task, so it is never built in memory. Each itemset is
    written with its leading separator, and its closing parenthesis acts as the record terminator.
    With folder output, a line may therefore span multiple part files.
    """
    first_per_size = sorted(
        itemsets.groupBy("set_size").agg(F.min("itemset")).collect()
    )
    starts_line = lit(False)
    for set_size, itemset in first_per_size:
        starts_line |= (col("set_size") == set_size) & (col("itemset") == itemset)
    min_size = first_per_size[0].set_size if first_per_size else 0
    separator = (
        when(~starts_line, ", ").when(col("set_size") > min_size, "\n").otherwise("")
    )
    fragments = itemsets.orderBy("set_size", "itemset").select(
        concat(separator, expr("left(itemset, length(itemset) - 1)")).alias("piece")
    )
    writer = fragments.write.format("text").option("lineSep", ")")
    publish = _publish_file if single_file else _publish_dir
    publish(itemsets.sparkSession, writer, path, footer="\n" if first_per_size else "")


def is_complete_output_dir(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder containing Spark's ``_SUCCESS`` marker."""
    folder = HadoopPath(spark.sparkContext, path)
    return folder.is_folder() and (folder / _COMPLETION_MARKER).exists()


def _publish_dir(
    spark: SparkSession, writer: DataFrameWriter, path: str, footer: str = ""
) -> None:
    with HadoopPath(spark.sparkContext, path).staged() as temp_dir:
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            str(temp_dir)
        )
        if footer:
            (temp_dir / _FOOTER_PART_NAME).write([footer])


def _publish_file(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    header: str = "",
    footer: str = "",
) -> None:
    target = HadoopPath(spark.sparkContext, path)
    can_concat = target.can_concatenate()
    parts_path = (
        target.hidden_sibling()
        if can_concat
        else scratch.new_scratch_path(spark, "parts")
    )
    parts_dir = HadoopPath(spark.sparkContext, str(parts_path))
    try:
        writer.save(str(parts_dir))
        parts = [
            parts_dir / name for name in sorted(parts_dir.names(), key=natural_order)
        ]
        if can_concat:
            header_footer = [parts_dir / "header", parts_dir / "footer"]
            for file_path, text in zip(header_footer, (header, footer)):
                file_path.write([text])
            try:
                return target.concatenate(
                    [header_footer[0], *parts, header_footer[1]], replace=True
                )
            except (IllegalArgumentException, UnsupportedOperationException) as error:
                logger.info("copying the parts of %s: %s", path, error)
        target.write([header, *parts, footer], replace=True)
    finally:
        parts_dir.remove()
