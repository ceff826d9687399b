"""Assemble CSV rows from raw lines without reading a whole file in a single task.

A quoted cell may contain line breaks. It must close at its first unescaped quote, directly before a comma or
a line end. Otherwise only the row's first line is treated as malformed, and parsing resumes on the next line.

Each line is classified independently, both as the start of a row and as the continuation of a quoted cell.
The actual quote state is then resolved from the line numbers of the few lines that open or terminate a quote.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulstats.functions.csv_cells import ends_inside_quotes, is_complete_row
from haulstats.functions.status import BAD_QUOTE, OK
from haulstats.functions.text import trim_bytes
from haulstats.operators.execution import compute_once
from haulstats.operators.joins import broadcast_if_small, join_lookup

# Quotes further apart than this are treated as unmatched, so the rows between them are not merged into one cell.
MAX_ROW_LINES = 100

_LINES_PER_BLOCK = 65_536


def assemble_csv_rows(
    lines: DataFrame, max_row_lines: int = MAX_ROW_LINES
) -> DataFrame:
    """Return the first line of each CSV row, with the full row text as ``line`` and a ``status``.

    ``lines`` must have ``file_name`` and ``line_no`` and be split on LF only, to preserve any CR inside a cell.
    """
    spans = _find_multiline_rows(lines).where(
        F.col("last") - F.col("first") < max_row_lines
    )
    span_lines = spans.select(
        "file_name", "first", F.explode(F.sequence("first", "last")).alias("line_no")
    )
    tagged = join_lookup(
        lines,
        broadcast_if_small(span_lines, "multi-line-rows"),
        ["file_name", "line_no"],
        "left",
    )

    row_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    first_line = F.min_by(F.struct(*lines.drop("line").columns), "line_no")
    merged = (
        tagged.dropna(subset="first")
        .groupBy("file_name", "first")
        .agg(first_line.alias("head"), row_text.alias("line"))
    )
    rows = (
        tagged.where(F.col("first").isNull())
        .drop("first")
        .unionByName(merged.select("head.*", "line"))
    )
    return _strip_carriage_return(rows).withColumn(
        "status", F.when(is_complete_row(F.col("line")), OK).otherwise(BAD_QUOTE)
    )


def with_row_number(df: DataFrame) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each file. Unlike ``line_no``, it has no gaps."""
    block_rows = _with_block(df)
    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("_block")
    )
    offsets = (
        block_rows.groupBy("file_name", "_block")
        .count()
        .withColumn("_before", cumulative_count - F.col("count"))
    )
    block_row_no = F.row_number().over(
        Window.partitionBy("file_name", "_block").orderBy("line_no")
    )
    joined = block_rows.join(offsets, ["file_name", "_block"])
    return joined.select(*df.columns, (F.col("_before") + block_row_no).alias("row_no"))


def _find_multiline_rows(lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and the ``first`` and ``last`` line numbers of each valid multiline row."""
    opens, closes, terminates, line_no = map(
        F.col, ["opens", "closes", "settles", "line_no"]
    )
    file_window = Window.partitionBy("file_name").orderBy(line_no)

    # Most lines determine the quote state on their own. A line that both closes and opens a quote, such as ``",a``,
    # toggles it, so take the state after the last non-toggling line and apply the toggles since then.
    toggles = opens & closes
    states = _classify_quote_lines(lines).withColumn(
        "reversals", F.count_if(toggles).over(file_window)
    )
    base_state = F.last(
        F.when(~toggles, opens.cast("int") + F.col("reversals")), ignorenulls=True
    ).over(file_window)
    states = states.withColumn(
        "open_after", (F.zeroifnull(base_state) + F.col("reversals")) % 2 == 1
    )
    states = states.withColumn(
        "open_before", F.lag("open_after", default=False).over(file_window)
    )

    begins_row = F.col("open_after") & (terminates | ~F.col("open_before"))
    states = states.withColumn(
        "first", F.max(F.when(begins_row, line_no)).over(file_window)
    )
    return states.where(closes & F.col("open_before")).select(
        "file_name", "first", line_no.alias("last")
    )


def _classify_quote_lines(lines: DataFrame) -> DataFrame:
    """Return flags for the lines that can affect the quote state, without their text.

    ``opens``: parsed as the start of a row, the line ends inside quotes. ``settles``: parsed as a continuation,
    it does not end inside quotes, which terminates the row. ``closes``: it terminates the row and is well-formed.
    """
    line = F.col("line")
    continuation = F.concat(F.lit('"'), "line")
    quoted = _strip_carriage_return(
        lines.select("file_name", "line_no", "line").where(line.contains('"'))
    )
    flags = compute_once(
        quoted,
        opens=ends_inside_quotes(line),
        closes=is_complete_row(continuation),
        settles=~ends_inside_quotes(continuation),
    )
    # In a fully quoted file every line has ``settles`` set, but it only matters after a line that opens a quote.
    block_window = Window.partitionBy("file_name", "_block").orderBy("line_no")
    flags = _with_block(flags.where("opens OR settles").drop("line"))
    return flags.withColumn(
        "follows", F.lag("opens", default=True).over(block_window)
    ).where("opens OR follows")


def _strip_carriage_return(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    return compute_once(
        lines,
        line=F.when(line.endswith("\r"), trim_bytes(line, back=1)).otherwise(line),
    )


def _with_block(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_block", F.expr(f"line_no div {_LINES_PER_BLOCK}"))
