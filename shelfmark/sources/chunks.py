"""Read CSV files and JSON arrays as text chunks aligned to record boundaries.

Spark reads a whole file in a single task when records can span lines. That is fine for small files,
which are read as one chunk. Large files are split on a separator in parallel and reassembled into
equivalent chunks. Whether a split falls inside a record is determined by the preceding quotes and
brackets, using a running total within each block plus a running total across blocks. Block boundaries
depend on the number of live executors, so the pieces behind these totals are materialized once and
never recomputed.

Chunks have the columns `file`, `text` and `is_first`, which flags the first chunk of each file.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    substr,
    when,
)

from shelfmark import settings
from shelfmark.functions.csv_values import occurrences
from shelfmark.session import materialize
from shelfmark.sources.files import Files, escape_glob_path

ELEMENTS_PER_CHUNK = 256

_FILE_WINDOW = "OVER (PARTITION BY file)"
_PRECEDING_BLOCKS_WINDOW = "OVER (PARTITION BY file ORDER BY block RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_BLOCK_RUNNING_WINDOW = "OVER (PARTITION BY file, block, starts_quoted ORDER BY piece ROWS UNBOUNDED PRECEDING)"

# Splits large files on a separator into numbered pieces.
_Splitter = Callable[[str], DataFrame]


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the `file` and `text` of every non-empty line."""
    return _scan(spark, paths).filter(col("text") != "").select("file", "text")


def read_csv_chunks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files as chunks of complete records."""
    return _read_chunks(spark, paths, _join_csv_lines)


def read_json_array_chunks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read JSON array files as chunks that are themselves JSON arrays, provided the file is valid.

    Together the chunks contain the file's elements, plus an empty array for each chunk after the first.
    """
    return _read_chunks(spark, paths, _join_json_pieces)


def _scan(spark: SparkSession, paths: Sequence[str], **options) -> DataFrame:
    return (
        spark.read.schema("text STRING")
        .text([escape_glob_path(path) for path in paths], **options)
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_size AS file_size",
            "_metadata.file_block_start AS block",
            "text",
        )
    )


def _read_chunks(
    spark: SparkSession,
    paths: Sequence[str],
    join_pieces: Callable[[_Splitter], DataFrame],
) -> DataFrame:
    size_threshold = settings.WHOLE_FILE_BYTES.of(spark)
    text = col("text")
    text_without_bom = when(
        text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))
    ).otherwise(text)
    small_files_df = (
        _scan(spark, paths, wholetext=True)
        .filter(col("file_size") <= size_threshold)
        .select("file", text_without_bom.alias("text"), lit(True).alias("is_first"))
    )
    files = Files(spark)
    if all(files.size(path) <= size_threshold for path in paths):
        return small_files_df

    def split_large_files(separator: str) -> DataFrame:
        large_files_df = _scan(spark, paths, lineSep=separator).filter(
            col("file_size") > size_threshold
        )
        return large_files_df.select(
            "file", "block", monotonically_increasing_id().alias("piece"), "text"
        )

    return small_files_df.unionByName(join_pieces(split_large_files))


def _concat_in_order(separator: str) -> Column:
    sorted_pieces = sort_array(collect_list(struct("block", "piece", "text")))
    return array_join(sorted_pieces["text"], separator).alias("text")


def _build_invalid_chunks(blocks_df: DataFrame, text: str) -> DataFrame:
    """Emit one invalid chunk per incomplete file instead of reassembling possibly unterminated records."""
    incomplete_files_df = blocks_df.filter("NOT is_whole").select("file").distinct()
    return incomplete_files_df.withColumns({"text": lit(text), "is_first": lit(False)})


def _join_csv_lines(cut: _Splitter) -> DataFrame:
    """Reassemble multi-line CSV records, which start and end on lines with an odd number of quotes.

    Blocks without multi-line records or the header (usually all but the first) are never shuffled.
    """
    lines_df = cut("\n").withColumns(
        {
            "odd": occurrences("text", '"') % 2,
            "filled": (btrim("text", lit("\r")) != "").cast("int"),
        }
    )
    lines_df = materialize(lines_df, "lines")
    totals_df = lines_df.groupBy("file", "block").agg(
        F.sum("odd").alias("odd"), F.sum("filled").alias("filled")
    )
    blocks_df = totals_df.selectExpr(
        "file",
        "block",
        "odd > 0 AS has_odd",
        f"zeroifnull(sum(odd) {_PRECEDING_BLOCKS_WINDOW}) AS odd_earlier",
        f"zeroifnull(sum(filled) {_PRECEDING_BLOCKS_WINDOW}) = 0 AS opens_file",
        f"sum(odd) {_FILE_WINDOW} % 2 = 0 AS is_whole",
    )
    blocks_df = materialize(
        blocks_df.withColumn("starts_quoted", col("odd_earlier") % 2), "blocks"
    )
    valid_blocks_df = blocks_df.filter("is_whole")
    needs_ordering = expr("opens_file OR has_odd OR starts_quoted = 1")
    unordered_df = lines_df.join(
        valid_blocks_df.filter(~needs_ordering), ["file", "block"], "left_semi"
    )
    ordered_df = lines_df.join(
        valid_blocks_df.filter(needs_ordering), ["file", "block"]
    ).selectExpr(
        *lines_df.columns,
        f"odd_earlier + sum(odd) {_BLOCK_RUNNING_WINDOW} - odd AS odd_before",
        f"opens_file AND sum(filled) {_BLOCK_RUNNING_WINDOW} = filled AS is_first",
    )
    is_multiline = expr("odd = 1 OR odd_before % 2 = 1")
    multiline_df = (
        ordered_df.filter(is_multiline)
        .groupBy("file", expr("odd_before DIV 2").alias("record"))
        .agg(_concat_in_order("\n"), F.max("is_first").alias("is_first"))
    )
    return (
        unordered_df.select("file", "text", lit(False).alias("is_first"))
        .unionByName(
            ordered_df.filter(~is_multiline).select("file", "text", "is_first")
        )
        .unionByName(multiline_df.drop("record"))
        .unionByName(_build_invalid_chunks(blocks_df, '"'))
    )


def _join_json_pieces(cut: _Splitter) -> DataFrame:
    """Reassemble pieces into JSON arrays, ending elements at unquoted closing braces that return to depth 1."""
    pieces_df = materialize(_with_bracket_counts(cut("}")), "pieces")
    blocks_df = materialize(_summarize_json_blocks(pieces_df, cut(",")), "blocks")
    ends_element = expr("int(depth_before + level = 1 AND is_outside)")
    chunk_id = expr(
        f"(ends_before + sum(ends) {_BLOCK_RUNNING_WINDOW} - ends) DIV {ELEMENTS_PER_CHUNK}"
    )
    # Fix the partition count to prevent AQE coalescing: parsing costs far more than the compressed size suggests.
    chunks_df = (
        _with_parser_state(
            pieces_df.join(blocks_df.filter("is_whole"), ["file", "block"])
        )
        .withColumn("ends", ends_element)
        .withColumn("chunk", chunk_id)
        .repartition(
            settings.get_shuffle_partitions(pieces_df.sparkSession), "file", "chunk"
        )
        .groupBy("file", "chunk")
        .agg(
            _concat_in_order(""), max_by("ends", struct("block", "piece")).alias("ends")
        )
    )
    arrays_df = chunks_df.selectExpr(
        "file",
        "IF(chunk = 0, '', '[[]') || IF(ends = 1, text || ']', left(text, length(text) - 1)) AS text",
        "chunk = 0 AS is_first",
    )
    return arrays_df.unionByName(_build_invalid_chunks(blocks_df, "["))


def _with_bracket_counts(pieces_df: DataFrame) -> DataFrame:
    """Restore each piece's closing brace and compute its quote count and net change in nesting depth.

    If a piece starts inside a string, its quoted and unquoted regions swap, so both cases are computed.
    """

    def depth_delta(text: str) -> Column:
        open_count = occurrences(text, "[") + occurrences(text, "{")
        return open_count - occurrences(text, "]") - occurrences(text, "}")

    return (
        pieces_df.withColumn("text", concat("text", lit("}")))
        .withColumn("unescaped", regexp_replace("text", r"(?s)\\.", ""))
        .withColumn("bare", regexp_replace("unescaped", '"[^"]*+"?', ""))
        .select(
            *pieces_df.columns,
            octet_length("text").alias("bytes"),
            occurrences("unescaped", '"').alias("quotes"),
            depth_delta("bare").alias("descent"),
            (depth_delta("unescaped") - depth_delta("bare")).alias("descent_if_quoted"),
        )
    )


def _with_parser_state(pieces_df: DataFrame) -> DataFrame:
    """Track quote state and nesting depth within each block, given its initial `starts_quoted` state."""
    return (
        pieces_df.withColumn(
            "quotes_so_far",
            expr(f"starts_quoted + sum(quotes) {_BLOCK_RUNNING_WINDOW}"),
        )
        .withColumn(
            "step",
            expr("IF((quotes_so_far - quotes) % 2 = 0, descent, descent_if_quoted)"),
        )
        .selectExpr(
            "*",
            "quotes_so_far % 2 = 0 AS is_outside",
            f"sum(step) {_BLOCK_RUNNING_WINDOW} AS level",
        )
    )


def _summarize_json_blocks(
    pieces_df: DataFrame, comma_pieces_df: DataFrame
) -> DataFrame:
    """Compute each block's initial quote state and depth, preceding element count and file completeness.

    Each block is aggregated for both initial quote states, using only the materialized counts. The last
    piece has an extra closing brace appended, so a complete file ends at depth -1. A separator at the very
    end of a file yields no extra piece, but the pieces then total fewer bytes than when split on commas.
    """
    levels_df = (
        _with_parser_state(pieces_df.withColumn("starts_quoted", explode(lit([0, 1]))))
        .groupBy("file", "block", "starts_quoted", "level")
        .agg(
            *(F.sum(name).alias(name) for name in ("quotes", "step", "bytes")),
            count_if("is_outside").alias("braces"),
        )
    )
    file_sizes_df = comma_pieces_df.groupBy("file").agg(
        F.sum(octet_length("text") + 1).alias("size")
    )
    return (
        levels_df.withColumn(
            "quotes_before",
            expr(f"sum(quotes * starts_quoted) {_PRECEDING_BLOCKS_WINDOW}"),
        )
        .filter("starts_quoted = zeroifnull(quotes_before) % 2")
        .withColumn(
            "depth_before", expr(f"zeroifnull(sum(step) {_PRECEDING_BLOCKS_WINDOW})")
        )
        .join(file_sizes_df, "file", "left")
        .selectExpr(
            "file",
            "block",
            "starts_quoted",
            "depth_before",
            f"zeroifnull(sum(IF(depth_before + level = 1, braces, 0)) {_PRECEDING_BLOCKS_WINDOW}) AS ends_before",
            f"sum(step) {_FILE_WINDOW} = -1 AND sum(bytes) {_FILE_WINDOW} <=> size AS is_whole",
        )
        .distinct()
    )
