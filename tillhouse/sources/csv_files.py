"""Read raw CSV files into a table of records, splitting large files across tasks.

A record ends at a line break outside quotes. A quote opens a quoted field only at the start of the
field, and spans lines only while another quote follows in the file. The resulting records are
independent of file, split and block sizes.

A small file is parsed into records by the task that reads it, without a shuffle. That doesn't scale
to large files, and Spark's CSV reader can't split them either, because quoted fields may contain
line breaks. They are read as plain lines instead. Each line's ending quote state is computed for
both possible starting states, then propagated within blocks of lines and finally across blocks.

Bytes are decoded as ISO-8859-1 until the records are split, so invalid UTF-8 is preserved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.schemas import CSV_RECORDS
from tillhouse.sources.files import Folder, escape_glob

SMALL_FILE_BYTES = 8 * 1024 * 1024
# A window buffers its whole partition in memory, so partition by block of lines, not by split.
BLOCK_LINES = 8192

OPEN_QUOTE_PATTERN = r'"(?:[^"]*+"")*+'
FIELD_PATTERN = rf'(?:{OPEN_QUOTE_PATTERN}(?:[^"]*+")?+)?+[^,\n]*+'
# Each match runs from the end of the previous match to the next line break outside quotes.
RECORD_PATTERN = rf"\G(?!\z)({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)\n?"
ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{OPEN_QUOTE_PATTERN}[^"]*+"|(?!"))[^,]*+,)*+{OPEN_QUOTE_PATTERN}[^"]*+\z'
)
HIDDEN_FILE_MESSAGE = (
    "not read: rename the file so that it doesn't begin with a dot or an underscore"
)


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively with ``read_csv_paths``; raise ``FileNotFoundError`` if no files.

    Spark can't read hidden files, whose names begin with ``.`` or ``_``. Each hidden CSV file yields
    one invalid record explaining this, so its folder is rejected or the file is listed in
    quarantine. Hidden folders hold work in progress and are skipped.
    """
    input_folder = Folder(spark, folder)
    if not input_folder.has_files():
        raise FileNotFoundError(f"no files to load in {folder}")
    records = read_csv_paths(spark, [folder])
    if hidden_files := input_folder.find_files("[._]*.csv"):
        error_records = spark.createDataFrame(
            hidden_files, "path string, changed long"
        ).select(
            "path",
            F.timestamp_millis("changed").alias("arrived_at"),
            F.lit(1).alias("record_no"),
            F.lit(HIDDEN_FILE_MESSAGE).alias("record_text"),
        )
        records = records.union(_to_records_table(error_records))
    return records


def read_csv_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read records from the files at or under ``paths``; ``folder`` is each file's parent URI.

    Lines end in LF or CRLF, and ``arrived_at`` is the file's modification time in UTC. A file not
    named ``*.csv`` is not read and yields a single empty record numbered 0, so it appears in audits.
    Like any Spark source, this skips empty files and names that begin with ``.`` or ``_``.
    """
    is_csv = F.col("_metadata.file_name").endswith(".csv")
    is_small = F.col("_metadata.file_size") <= SMALL_FILE_BYTES

    def scan(
        predicate: Column, file_format: str, *columns: Column | str, **options
    ) -> DataFrame:
        reader = spark.read.format(file_format).options(
            recursiveFileLookup=True, **options
        )
        return (
            reader.load([escape_glob(path) for path in paths])
            .filter(predicate)
            .select(
                F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_modification_time").alias("arrived_at"),
                *columns,
            )
        )

    latin1_text = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    exploded = F.posexplode(F.regexp_extract_all(latin1_text, F.lit(RECORD_PATTERN)))
    split_offset = F.col("_metadata.file_block_start").alias("split")
    lines = scan(
        is_csv & ~is_small,
        "text",
        split_offset,
        latin1_text.alias("line"),
        lineSep="\n",
    )
    small_csv = scan(
        is_csv & is_small,
        "text",
        exploded.alias("record_no", "record_text"),
        wholetext=True,
    )
    non_csv = scan(
        ~is_csv, "binaryFile", F.expr("0 AS record_no"), F.expr("'' AS record_text")
    )
    return _to_records_table(
        union_all(
            [small_csv, _concat_record_lines(_assign_record_numbers(lines)), non_csv]
        )
    )


def _to_records_table(records: DataFrame) -> DataFrame:
    # Paths are URIs, where a plus sign is literal and must not be decoded as a space.
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    file_name = F.substring_index(path, "/", -1)
    text = F.col("record_text")
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    output_columns = {
        "folder": F.left(path, F.length(path) - F.length(file_name) - 1),
        "file_name": file_name,
        "record_text": F.encode(stripped_text, "ISO-8859-1"),
        "arrived_at": F.convert_timezone(None, F.lit("UTC"), "arrived_at"),
    }
    return CSV_RECORDS.shape(records.withColumns(output_columns))


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Assign each line the ``record_no`` of the record it belongs to."""
    block_window = Window.partitionBy("path", "split", "block").orderBy("line_no")
    has_quote = F.col("line").contains('"')
    end_states = {
        "if_closed": has_quote & F.col("line").rlike(ENDS_IN_QUOTES_PATTERN),
        "if_open": ~has_quote
        | F.concat(F.lit('"'), "line").rlike(ENDS_IN_QUOTES_PATTERN),
    }
    line_states = _propagate_quote_state(
        lines.withColumn("line_no", F.monotonically_increasing_id())
        .withColumn("block", F.expr(f"line_no DIV {BLOCK_LINES}"))
        .withColumns({**end_states, "quote_line": F.when(has_quote, F.col("line_no"))}),
        block_window,
    )
    ends_in_quotes = F.when(F.col("opens_quoted"), F.col("if_open")).otherwise(
        F.col("if_closed")
    )
    starts_in_quotes = F.coalesce(
        F.lag(ends_in_quotes).over(block_window), "opens_quoted"
    )
    starts_record = ~starts_in_quotes | (F.col("past_quotes") & ~F.col("quote_follows"))
    has_remaining_quotes = F.col("line_no") <= F.max("quote_line").over(
        _unbounded_frame(block_window)
    )
    line_states = line_states.withColumn(
        "past_quotes", ~has_remaining_quotes.eqNullSafe(True)
    )
    return (
        line_states.join(
            _compute_block_start_states(line_states, block_window),
            ["path", "split", "block"],
        )
        .withColumn("starts", starts_record.cast("int"))
        .withColumn(
            "record_no", F.col("opening_record") + F.sum("starts").over(block_window)
        )
        .select("path", "arrived_at", "record_no", "split", "line_no", "line")
    )


def _compute_block_start_states(
    line_states: DataFrame, block_window: WindowSpec
) -> DataFrame:
    """Compute the parser state at the start of each block.

    This covers whether the block starts inside quotes, whether any later block contains a quote,
    and the number of the last record started before the block.
    """
    file_window = Window.partitionBy("path").orderBy("split", "block")
    aggregates = [F.count("quote_line").alias("quote_lines")]
    start_counts = {}
    for state in ("if_closed", "if_open"):
        starts_in_quotes = F.lag(state, 1, state == "if_open").over(block_window)
        line_states = line_states.withColumn(f"inside_{state}", starts_in_quotes)
        aggregates += [
            F.max_by(state, "line_no").alias(state),
            F.count_if(~F.col(f"inside_{state}")).alias(f"starts_{state}"),
            F.count_if(F.col(f"inside_{state}") & F.col("past_quotes")).alias(
                f"loose_{state}"
            ),
        ]
        unclosed_line_count = F.when(F.col("quote_follows"), 0).otherwise(
            F.col(f"loose_{state}")
        )
        start_counts[state] = F.col(f"starts_{state}") + unclosed_line_count
    record_count = F.when(F.col("opens_quoted"), start_counts["if_open"]).otherwise(
        start_counts["if_closed"]
    )
    quote_lines = F.sum("quote_lines")
    return (
        _propagate_quote_state(
            line_states.groupBy("path", "split", "block").agg(*aggregates), file_window
        )
        .withColumn("opens_quoted", F.lag("if_closed", 1, False).over(file_window))
        .withColumn(
            "quote_follows",
            quote_lines.over(file_window)
            < quote_lines.over(_unbounded_frame(file_window)),
        )
        .withColumn(
            "opening_record", F.sum(record_count).over(file_window) - record_count - 1
        )
        .select(
            "path", "split", "block", "opens_quoted", "quote_follows", "opening_record"
        )
    )


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``if_closed`` and ``if_open`` relative to the window's starting state, not the row's.

    Both columns indicate whether a row ends inside quotes. A row either preserves that state, flips
    it, or resets it to a fixed value, so only the last reset and the flips since then matter.
    """
    if_closed = F.col("if_closed")
    if_open = F.col("if_open")
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(if_closed == if_open, if_closed != flipped), ignorenulls=True
    )
    return (
        transitions.withColumn(
            "flipped", F.count_if(if_closed & ~if_open).over(window) % 2 == 1
        )
        .withColumn("settled", last_reset.over(window))
        .withColumn("if_closed", F.coalesce("settled", F.lit(False)) != flipped)
        .withColumn("if_open", F.coalesce("settled", F.lit(True)) != flipped)
    )


def _concat_record_lines(lines: DataFrame) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line_no", "line")))
    text = F.array_join(sorted_lines["line"], "\n")
    return lines.groupBy("path", "arrived_at", "record_no").agg(
        text.alias("record_text")
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
