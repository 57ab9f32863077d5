"""Read text files of any size as numbered lines or CSV records, in parallel by input split.

Each task reads its split independently and numbers the lines locally. A lookup table with one row
per split then supplies the offset within the file, so numbering does not shuffle the lines.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemgauge.functions.delimited import ends_inside_quotes
from itemgauge.operators.joins import join_lookup
from itemgauge.operators.ordering import add_exclusive_prefix_sum
from itemgauge.scratch import materialize

# A record spanning more than this many lines is treated as having an unterminated quote.
MAX_RECORD_LINES = 1_000_000

_SPLIT_KEYS = ["file", "start"]
_QUOTE_STATE_SCHEMA = (
    "file string, start long, line string, place long, "
    "inside0 boolean, open0 boolean, record0 long, inside1 boolean, open1 boolean, record1 long"
)


class MalformedCsvError(ValueError):
    """Raised when CSV input contains records that cannot be parsed unambiguously."""


def read_lines(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Return ``file``, 1-based ``line_no`` and ``line``, splitting on LF and keeping any CR."""
    lines = materialize(
        _scan(spark, locations).withColumn("id", F.monotonically_increasing_id())
    )
    splits = lines.groupBy(_SPLIT_KEYS).agg(
        F.min("id").alias("first"), F.count("*").alias("lines")
    )
    offsets = splits.select(
        *_SPLIT_KEYS,
        (_sum_preceding_splits("lines") + 1 - F.col("first")).alias("shift"),
    )
    line_no = (F.col("id") + F.col("shift")).alias("line_no")
    return join_lookup(lines, offsets, _SPLIT_KEYS, "inner").select(
        "file", line_no, "line"
    )


def read_records(spark: SparkSession, location: str, separator: str) -> DataFrame:
    """Read the non-empty records of CSV files, allowing line breaks in quoted fields.

    Each record has its ``file``, starting ``line_no``, ``text`` without the trailing LF or CRLF,
    and ``row_no``. ``row_no`` is null for each file's header (its first record) and numbers the
    data rows from 1, ordered by file name and position.

    A split may start inside or outside a quoted field. Each task evaluates both cases, and the end
    states of the preceding splits determine which applies. Only multiline records are shuffled.
    """
    quote_states = materialize(_track_quote_state(_scan(spark, [location]), separator))
    record_no = F.col("records_before") + _select_by_quote_state("record")
    lines = join_lookup(
        quote_states, _compute_split_start_states(quote_states), _SPLIT_KEYS, "inner"
    ).select(
        "file",
        (F.col("lines_before") + F.col("place")).alias("line_no"),
        F.col("line").alias("text"),
        F.when(record_no > 1, record_no + F.col("row_shift")).alias("row_no"),
        _select_by_quote_state("open").alias("open"),
        (_select_by_quote_state("inside") | _select_by_quote_state("open")).alias(
            "is_part"
        ),
    )
    multiline_groups = lines.filter("is_part").groupBy("file", "row_no")
    first_line = F.min("line_no").alias("line_no")
    is_unterminated = F.max_by("open", "line_no")
    quote_checks = multiline_groups.agg(
        first_line, (is_unterminated | (F.count("*") > MAX_RECORD_LINES)).alias("bad")
    )
    if bad_record := quote_checks.filter("bad").orderBy("file", "line_no").first():
        raise MalformedCsvError(
            f"a quote in line {bad_record.line_no} of {bad_record.file} is never closed"
        )

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    multiline_df = multiline_groups.agg(
        first_line, F.array_join(sorted_lines["text"], "\n").alias("text")
    )
    single_line_df = lines.filter(~F.col("is_part") & ~_is_blank("text")).select(
        multiline_df.columns
    )
    return single_line_df.union(multiline_df).withColumn(
        "text", strip_trailing_cr(F.col("text"))
    )


def strip_trailing_cr(line: Column) -> Column:
    """Remove the trailing CR left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _scan(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    return spark.read.text(list(locations), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"),
    )


def _is_blank(col_name: str) -> Column:
    return F.col(col_name).isin("", "\r")


def _sum_preceding_splits(col_name: str) -> Column:
    """Sum ``col_name`` over the preceding splits of the same file."""
    return F.sum(col_name).over(Window.partitionBy("file").orderBy("start")) - F.col(
        col_name
    )


def _select_by_quote_state(col_prefix: str) -> Column:
    return F.when(F.col("entered_inside"), F.col(f"{col_prefix}1")).otherwise(
        F.col(f"{col_prefix}0")
    )


def _track_quote_state(lines: DataFrame, separator: str) -> DataFrame:
    """Compute each line's position in its split and, for a split starting outside (0) or inside (1)
    quotes, whether the line starts ``inside`` quotes, leaves them ``open``, and its ``record`` index.
    """

    # Nested so that it is pickled by value and executors need only numpy and pyarrow.
    def track_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split = None
        for batch in batches:
            split_ids = batch["split"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(split_ids)) + 1, len(split_ids)]
            ):
                if split_ids[start] != current_split:
                    current_split = split_ids[start]
                    line_count = 0
                    states = [False, True]
                    record_counts = [0, 0]
                columns = batch.slice(start, end - start).columns
                opens, stays_open, blank = (
                    c.to_numpy(zero_copy_only=False) for c in columns[4:]
                )
                # Each line preserves the quote state, toggles it, or resets it to a fixed value.
                toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
                positions = np.arange(end - start)
                last_reset = np.maximum.accumulate(
                    np.where(opens == stays_open, positions, -1)
                )
                state_arrays = [line_count + positions + 1]
                for case in (0, 1):
                    base_state = np.where(
                        last_reset < 0,
                        states[case],
                        (opens ^ toggle_parity)[last_reset],
                    )
                    ends_inside = base_state ^ toggle_parity
                    starts_inside = np.append(states[case], ends_inside[:-1])
                    record_no = record_counts[case] + np.cumsum(~starts_inside & ~blank)
                    states[case], record_counts[case] = ends_inside[-1], record_no[-1]
                    state_arrays += [starts_inside, ends_inside, record_no]
                line_count += end - start
                yield pa.record_batch(
                    [*columns[:3], *state_arrays],
                    names=_QUOTE_STATE_SCHEMA.split()[::2],
                )

    line = F.col("line")
    return lines.select(
        *_SPLIT_KEYS,
        F.make_valid_utf8(line).alias("line"),
        F.xxhash64(*_SPLIT_KEYS).alias("split"),
        ends_inside_quotes(line, separator, starts_inside=False).alias("opens"),
        ends_inside_quotes(line, separator, starts_inside=True).alias("stays_open"),
        _is_blank("line").alias("blank"),
    ).mapInArrow(track_partition, _QUOTE_STATE_SCHEMA)


def _compute_split_start_states(quote_states: DataFrame) -> DataFrame:
    """Return each split's initial quote state and its line, record and row offsets."""
    splits = quote_states.groupBy(_SPLIT_KEYS).agg(
        F.max("place").alias("lines"),
        *[F.max_by(f"open{case}", "place").alias(f"open{case}") for case in (0, 1)],
        *[F.max(f"record{case}").alias(f"record{case}") for case in (0, 1)],
    )
    # Like a single line, a whole split preserves, toggles or resets the quote state.
    file_window = Window.partitionBy("file").orderBy("start")
    opens = F.col("open0")
    stays_open = F.col("open1")
    toggle_parity = F.col("flipped")
    base_state = F.last(
        F.when(opens == stays_open, opens != toggle_parity), ignorenulls=True
    ).over(file_window)
    has_header = (F.col("records_before") == 0) & (F.col("records") > 0)
    split_states = (
        splits.withColumn(
            "flipped", F.count_if(opens & ~stays_open).over(file_window) % 2 == 1
        )
        .withColumn("ends_open", F.coalesce(base_state, F.lit(False)) != toggle_parity)
        .withColumn("entered_inside", F.lag("ends_open", 1, False).over(file_window))
        .withColumn("records", _select_by_quote_state("record"))
        .withColumns(
            {
                "lines_before": _sum_preceding_splits("lines"),
                "records_before": _sum_preceding_splits("records"),
            }
        )
        .withColumn("rows", F.col("records") - has_header.cast("long"))
    )
    split_offsets = add_exclusive_prefix_sum(
        split_states, _SPLIT_KEYS, "rows", "rows_before"
    )
    row_offset = F.col("rows_before") - F.greatest("records_before", F.lit(1))
    output_cols = [
        "entered_inside",
        "lines_before",
        "records_before",
        row_offset.alias("row_shift"),
    ]
    return split_offsets.select(*_SPLIT_KEYS, *output_cols)
