"""Parse CSV files, each with its own header, into numbered records.

The output has the columns ``file_name``, ``record_no``, ``header`` (the file's column names)
and ``record`` (unsplit text). The header itself is record 0. Empty lines are skipped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    last,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlens.functions.conditions import holds
from cartlens.functions.csv_text import first_record, split_cells, split_records
from cartlens.operators.joins import lookup_join
from cartlens.sources.workspace import materialize

_CHUNK_BYTES = 256 << 10
_POSITION_COLUMNS = ["block", "line_no"]
_CHUNK_KEY = ["file_name", *_POSITION_COLUMNS]
_SEGMENT_KEY = ["file_name", "block", "stretch"]
_CHUNK_SCHEMA = "file_name string, block long, line_no long, text string"
_PARSE_STATE_TYPE = (
    "struct<records: long, open: boolean, starts_inside: boolean, first_no: long>"
)


def split_files_into_records(files_df: DataFrame) -> DataFrame:
    """Split each file's ``content`` into records, passing the other columns through."""
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    # Spark drops a byte-order mark when it reads lines, but not when it reads a whole file.
    content = col("content")
    has_bom = content.startswith("\N{BYTE ORDER MARK}")
    content = when(has_bom, substr(content, lit(2))).otherwise(content)
    return files_df.withColumn("header", split_cells(first_record(content))).select(
        *passthrough_cols,
        "header",
        posexplode(split_records(content)).alias("record_no", "record"),
    )


def assemble_records_from_lines(lines_df: DataFrame) -> DataFrame:
    """Assemble records from the lines of files that are too large for a single task.

    ``lines_df`` has ``file_name``, the ``block`` of the file that a task read, a ``line_no`` that
    increases within the block, and the ``line`` without its line feed.

    Each task concatenates its lines into chunks. A quoted field may span chunks, so a chunk alone
    does not show whether it starts a record. That is resolved from one summary per segment (a run
    of consecutive chunks, normally a whole block). The summaries are small enough to broadcast,
    so the text is split within its partition and only records that span chunks are shuffled.
    """
    text = col("text")
    summaries = {
        "if_outside": _summarize_chunk(text),
        "if_inside": _summarize_chunk(_prepend_open_quote(text)),
    }
    chunks_df = _accumulate_segment_states(_pieces(lines_df).withColumns(summaries))
    codec = lines_df.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", "zstd"
    )
    # Spark reads up to 4,096 rows of a row group per batch, which would be too many chunks.
    write_options = {"parquet.block.row.count.limit": "64"}
    positioned_df = _placed(
        materialize(chunks_df, "csv-pieces", compression=codec, **write_options)
    )

    fragments_df = _extract_record_fragments(
        positioned_df.where("starts_inside OR ends_inside")
    ).where("NOT whole")
    sorted_fragments = sort_array(collect_list(struct(*_POSITION_COLUMNS, "record")))[
        "record"
    ]
    record = regexp_replace(array_join(sorted_fragments, ""), r"\r?\n\z", "").alias(
        "record"
    )
    spanning_df = materialize(
        fragments_df.groupBy("file_name", "record_no").agg(record), "csv-spanning"
    )

    def get_complete_records(df: DataFrame) -> DataFrame:
        return (
            _extract_record_fragments(df)
            .where("whole")
            .select(*spanning_df.columns)
            .unionByName(spanning_df)
        )

    headers_df = get_complete_records(positioned_df.where("first_no = 0")).where(
        "record_no = 0"
    )
    headers_df = headers_df.select(
        "file_name", split_cells(col("record")).alias("header")
    )
    # With one part file per header, the footers alone would soon exceed the broadcast threshold.
    headers_df = materialize(headers_df.hint("rebalance"), "csv-headers")
    return lookup_join(get_complete_records(positioned_df), headers_df, ["file_name"])


def _pieces(lines_df: DataFrame) -> DataFrame:
    """Join consecutive lines with line feeds into ``text`` chunks, keyed by first-line position."""

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            file_names, blocks, line_numbers, texts = batch.columns
            offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            is_boundary = (
                pc.not_equal(file_names[1:], file_names[:-1]).to_numpy(
                    zero_copy_only=False
                )
                | (np.diff(blocks.to_numpy()) != 0)
                | (np.diff(line_numbers.to_numpy()) != 1)
                | (np.diff(offsets // _CHUNK_BYTES) != 0)
            )
            bounds = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
            line_groups = pa.LargeListArray.from_arrays(bounds, texts)
            chunk_texts = pc.binary_join(line_groups, pa.scalar("\n", texts.type))
            chunk_batch = batch.take(bounds[:-1]).set_column(3, "text", chunk_texts)
            yield chunk_batch.append_column("lines", pa.array(np.diff(bounds)))

    lines_df = lines_df.select(*_CHUNK_KEY, col("line").alias("text"))
    chunks_df = lines_df.mapInArrow(join_lines, f"{_CHUNK_SCHEMA}, lines long")
    return chunks_df.withColumn("text", concat("text", lit("\n")))


def _prepend_open_quote(text: Column) -> Column:
    """Prepend a quote so that text starting inside a quoted field can be parsed on its own."""
    return concat(lit('"'), text)


def _summarize_chunk(text: Column) -> Column:
    """Return the number of ``records`` in a chunk and whether the last has an ``open`` quote."""

    def summarize_records(records: Column) -> Column:
        # The last record includes the trailing line feed only if a quoted field is still open.
        has_open_quote = holds(try_element_at(records, lit(-1)).endswith("\n"))
        return struct(size(records).alias("records"), has_open_quote.alias("open"))

    return transform(array(split_records(text)), summarize_records)[0]


def _accumulate_segment_states(chunks_df: DataFrame) -> DataFrame:
    """Accumulate the parse state over each segment (``stretch``) of consecutive chunks in a task.

    In the output, ``if_outside`` and ``if_inside`` refer to the segment's initial quote state.
    Each holds the cumulative state at the end of the chunk and the chunk's position relative to
    the start of the segment.
    """
    state_ddl = (
        f"stretch long, if_outside {_PARSE_STATE_TYPE}, if_inside {_PARSE_STATE_TYPE}"
    )
    schema = to_arrow_schema(StructType.fromDDL(state_ddl))

    def accumulate_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def advance_state(state: dict, chunk: dict) -> dict:
            in_quotes = state["open"]
            summary = chunk["if_inside" if in_quotes else "if_outside"]
            first_no = state["records"] - in_quotes
            return {
                "records": first_no + summary["records"],
                "open": summary["open"],
                "starts_inside": in_quotes,
                "first_no": first_no,
            }

        initial_states = {
            "if_outside": {"records": 0, "open": False},
            "if_inside": {"records": 1, "open": True},
        }
        expected_key = None
        for batch in filter(len, batches):
            state_rows = []
            for chunk in batch.drop_columns("text").to_pylist():
                file_name, block, line_no = (chunk[key] for key in _CHUNK_KEY)
                if (file_name, block, line_no) != expected_key:
                    segment_start, states = line_no, initial_states
                expected_key = file_name, block, line_no + chunk["lines"]
                states = {
                    case: advance_state(state, chunk) for case, state in states.items()
                }
                state_rows.append({"stretch": segment_start, **states})
            chunks = batch.select([*_CHUNK_KEY, "text"])
            state_batch = pa.RecordBatch.from_pylist(state_rows, schema)
            yield pa.record_batch(
                chunks.columns + state_batch.columns, chunks.column_names + schema.names
            )

    return chunks_df.mapInArrow(accumulate_states, f"{_CHUNK_SCHEMA}, {state_ddl}")


def _placed(chunks_df: DataFrame) -> DataFrame:
    """Resolve each chunk's starting and ending quote state and its first record number."""
    final_states = [
        max_by(case, "line_no").alias(case) for case in ("if_outside", "if_inside")
    ]
    starts_df = materialize(
        _resolve_segment_starts(chunks_df.groupBy(*_SEGMENT_KEY).agg(*final_states)),
        "csv-places",
    )
    state = when(col("starts_inside"), col("if_inside")).otherwise(col("if_outside"))
    return chunks_df.join(starts_df, _SEGMENT_KEY).select(
        *_CHUNK_KEY,
        "text",
        state["starts_inside"].alias("starts_inside"),
        state["open"].alias("ends_inside"),
        (col("first_no") + state["first_no"]).alias("first_no"),
    )


def _resolve_segment_starts(summaries_df: DataFrame) -> DataFrame:
    """Resolve each segment's starting quote state and its first record number.

    A segment preserves the quote state, toggles it, or resets it to a fixed value. Its starting
    state is therefore the value of the most recent reset, inverted once per toggle since then.
    """
    file_window = Window.partitionBy("file_name").orderBy("block", "stretch")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens_quote = col("if_outside.open")
    stays_open = col("if_inside.open")
    toggle_count = count_if(opens_quote & ~stays_open).over(preceding_window)
    reset_parity = when(
        opens_quote == stays_open, _bool_to_long(opens_quote) + col("flips")
    )
    last_reset_parity = zeroifnull(
        last(reset_parity, ignorenulls=True).over(preceding_window)
    )
    in_quotes = col("starts_inside")
    summary = when(in_quotes, col("if_inside")).otherwise(col("if_outside"))
    records_started = zeroifnull(
        F.sum(summary["records"] - _bool_to_long(in_quotes)).over(preceding_window)
    )
    first_no = (records_started - _bool_to_long(in_quotes)).alias("first_no")
    return (
        summaries_df.withColumn("flips", toggle_count)
        .withColumn("starts_inside", (last_reset_parity + col("flips")) % 2 == 1)
        .select(*_SEGMENT_KEY, in_quotes, first_no)
    )


def _extract_record_fragments(positioned_df: DataFrame) -> DataFrame:
    """Split each chunk into ``record`` fragments, flagging complete records as ``whole``."""
    text = col("text")
    in_quotes = col("starts_inside")
    fragment = col("part")
    fragments = split_records(
        when(in_quotes, _prepend_open_quote(text)).otherwise(text)
    )
    is_continuation = in_quotes & (col("index") == 0)
    return positioned_df.select(
        "*", posexplode(fragments).alias("index", "part")
    ).select(
        *_CHUNK_KEY,
        (col("first_no") + col("index")).alias("record_no"),
        when(is_continuation, substr(fragment, lit(2)))
        .otherwise(fragment)
        .alias("record"),
        (~is_continuation & ~fragment.endswith("\n")).alias("whole"),
    )


def _bool_to_long(condition: Column) -> Column:
    return condition.cast("long")
