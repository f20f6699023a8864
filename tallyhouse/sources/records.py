"""Splittable reader for CSV files whose quoted fields contain line breaks.

A task that starts in the middle of a file cannot tell whether it is inside quotes, so it scans its
lines under both initial states. A prefix scan over one summary row per split then resolves the
actual state, and only the lines of multi-line records are grouped and concatenated.

In a well-formed file the state is the parity of the preceding quotes. Here a quote opens only at the
start of a field, so a stray one, as in ``5" plate``, does not invert the state for all later lines.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    from_csv,
    last,
    lead,
    lit,
    lower,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.sources.scratch import stage

_SPLIT_KEY = ["path", "split_start"]
_INITIAL_QUOTE_STATES = ("outside", "inside")
_IS_BLANK = r"line IN ('', '\r')"


def _leaves_quotes_open(line: Column, delimiters: str) -> Column:
    # Possessive quantifiers keep very long fields from overflowing the regex engine's stack.
    open_quoted_field = '"(?:[^"]++|"")*+'
    complete_field = f'(?:{open_quoted_field}"|(?!"))[^{delimiters}]*+[{delimiters}]'
    return line.rlike(rf"\A(?:{complete_field})*+{open_quoted_field}\z")


def _next_quote_state(state: str) -> str:
    """Return SQL for whether a line or split ends inside quotes, given its starting state."""
    return f"if({state}, from_inside, from_outside)"


def _with_quote_states(
    transitions: DataFrame, preceding_window: WindowSpec
) -> DataFrame:
    """Add each row's starting quote state under both possible initial states.

    ``if_outside`` and ``if_inside`` indicate whether a row starts inside quotes, given the state the
    first row starts in. The inputs ``from_outside`` and ``from_inside`` indicate whether it ends
    inside quotes. Each row therefore preserves, flips or sets the state, and the current state is
    the last one set, inverted once for each flip since.
    """
    flipped = (
        count_if(expr("from_outside AND NOT from_inside")).over(preceding_window) % 2
        == 1
    )
    forced_state = expr("if(from_outside = from_inside, from_inside != flipped, NULL)")
    return (
        transitions.withColumn("flipped", flipped)
        .withColumn(
            "last_set", last(forced_state, ignorenulls=True).over(preceding_window)
        )
        .selectExpr(
            "* EXCEPT (flipped, last_set)",
            "coalesce(last_set, false) != flipped AS if_outside",
            "coalesce(last_set, true) != flipped AS if_inside",
        )
    )


def _scan_splits(text_df: DataFrame, delimiters: str) -> DataFrame:
    """Number each split's lines, with quote states and running record counts per initial state."""
    line = col("value")
    lines = text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("scan_order"),
        line.alias("line"),
        (line.contains('"') & _leaves_quotes_open(line, delimiters)).alias(
            "from_outside"
        ),
        _leaves_quotes_open(concat(lit('"'), line), delimiters).alias("from_inside"),
        *text_df.columns[1:],
    )
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("scan_order")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    record_counts = {
        f"records_{state}": count_if(expr(f"NOT (if_{state} OR {_IS_BLANK})")).over(
            running_window
        )
        for state in _INITIAL_QUOTE_STATES
    }
    lines_with_states = _with_quote_states(
        lines, split_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return lines_with_states.withColumns(
        {"line_no": count("*").over(running_window), **record_counts}
    )


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Resolve each split's initial state (``opens_inside``) and its line and record offsets."""
    splits = lines.groupBy(_SPLIT_KEY).agg(
        F.max("line_no").alias("lines"),
        *(
            F.max(f"records_{state}").alias(f"records_{state}")
            for state in _INITIAL_QUOTE_STATES
        ),
        *(
            expr(f"max_by({_next_quote_state(f'if_{state}')}, line_no) AS from_{state}")
            for state in _INITIAL_QUOTE_STATES
        ),
    )
    file_window = Window.partitionBy("path").orderBy("split_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    record_count = expr("if(if_outside, records_inside, records_outside)")
    is_last_split = lead("split_start").over(file_window).isNull()
    return _with_quote_states(splits, preceding_window).select(
        *_SPLIT_KEY,
        col("if_outside").alias("opens_inside"),
        coalesce(F.sum("lines").over(preceding_window), lit(0)).alias("lines_before"),
        coalesce(F.sum(record_count).over(preceding_window), lit(0)).alias(
            "records_before"
        ),
        (is_last_split & expr(_next_quote_state("if_outside"))).alias("is_unclosed"),
    )


def read_records(text_df: DataFrame, delimiters: str) -> DataFrame:
    """Assemble the lines of ``spark.read.text(path, lineSep="\\n")`` into CSV records.

    Returns each record's ``path``, its 1-based ``record_number`` and ``first_line`` in that file,
    its raw ``bytes`` without the trailing LF or CRLF, and any partition columns. Empty lines outside
    quotes are skipped. Any character in ``delimiters`` can end a field. Files are read eagerly, and
    a file that ends inside quotes raises ``ValueError``.
    """
    lines = stage(_scan_splits(text_df, delimiters).drop("scan_order"))
    splits = stage(_resolve_split_states(lines))
    if unclosed_split := splits.filter("is_unclosed").first():
        raise ValueError(f"A quote in {unclosed_split.path} is never closed")
    record_key = ["path", "record_number", *text_df.columns[1:]]
    starts_inside = "if(opens_inside, if_inside, if_outside)"
    position_exprs = {
        "record_number": "records_before + if(opens_inside, records_inside, records_outside)",
        "first_line": "lines_before + line_no",
        "is_part": f"{starts_inside} OR from_outside",
    }
    numbered_lines = lines.join(splits, _SPLIT_KEY).withColumns(
        {k: expr(v) for k, v in position_exprs.items()}
    )
    single_line_records = numbered_lines.filter(
        f"NOT is_part AND NOT {_IS_BLANK}"
    ).select(*record_key, "first_line", "line")
    concat_sql = (
        r"array_join(sort_array(collect_list((first_line, line))).line, '\n') AS line"
    )
    multiline_records = (
        numbered_lines.filter("is_part")
        .groupBy(record_key)
        .agg(F.min("first_line"), expr(concat_sql))
    )
    bytes_sql = (
        r"substring(binary(line), 1, octet_length(line) - int(endswith(line, '\r')))"
    )
    return single_line_records.union(multiline_records).selectExpr(
        "* EXCEPT (line)", f"{bytes_sql} AS bytes"
    )


def parse_records(
    records: DataFrame, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Parse the records after each file's header, as Spark's CSV reader would with ``options``."""
    data_schema = StructType(
        [field for field in schema if field.name not in records.columns]
    )

    def parse_csv(csv_schema: StructType) -> Column:
        return from_csv(col("bytes").cast("string"), csv_schema.toDDL(), dict(options))

    is_data_row = col("record_number") > 1
    if options["enforceSchema"] == "false":
        header = parse_csv(
            StructType([StructField(name, StringType()) for name in data_schema.names])
        )
        header_names = lower(
            concat_ws(",", *(header[name] for name in data_schema.names))
        )
        error_message = concat(lit("The header does not fit the table in "), "path")
        header_check = assert_true(
            header_names == ",".join(data_schema.names), error_message
        )
        is_data_row = when(is_data_row, True).otherwise(header_check.isNotNull())
    parsed_df = records.filter(is_data_row).withColumn("parsed", parse_csv(data_schema))
    return parsed_df.select("*", "parsed.*").select(schema.names)
