"""Configurable cleaning recipes that apply a sequence of steps to any table.

A step is a mapping such as ``{"step": "fill_median", "columns": ["elapsed_time"]}``: the name of
an operator in ``STEPS`` and that operator's keyword arguments. A recipe is therefore plain JSON.
"""

import inspect
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from itemgauge.choices import require_choice
from itemgauge.concurrency import run_concurrently
from itemgauge.operators import conversions, duplicates, filters, imputation, outliers
from itemgauge.operators.profiling import summarize_table
from itemgauge.plans.results import JobResult, publish, record
from itemgauge.schemas import ROW_ID, SchemaError, require_numeric
from itemgauge.scratch import materialize, temporary_tables
from itemgauge.sources import filesystem
from itemgauge.sources.tables import Source, load, write_parquet

Step = Mapping[str, Any]

# Possible names of the answer timestamp column, before and after conversion.
_TIME_COLUMNS = ("timestamp_ms", "timestamp", "timestamp_text", "answered_at")


def _deduplicate(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    keep: str = "first",
    order_by: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Deduplicate on ``columns`` (default: user, question and time if present; empty: all)."""
    if columns is None and {"user_id", "question_id"} <= set(df.columns):
        time_column = next((name for name in _TIME_COLUMNS if name in df.columns), None)
        columns = time_column and [time_column, "user_id", "question_id"]
    return duplicates.deduplicate(df, columns, keep, order_by)


STEPS: dict[str, Callable[..., DataFrame]] = {
    "fill_median": imputation.fill_median,
    "fill_mean": imputation.fill_mean,
    "fill_mode": imputation.fill_mode,
    "fill_constant": imputation.fill_constant,
    "fill_forward": imputation.fill_forward,
    "fill_backward": imputation.fill_backward,
    "drop_missing": filters.drop_missing,
    "keep_range": filters.keep_range,
    "trim_upper_tail": filters.trim_upper_tail,
    "keep_prefixed_ids": filters.keep_prefixed_ids,
    "keep_well_formed_ids": filters.keep_well_formed_ids,
    "treat_outliers": outliers.treat_outliers,
    "deduplicate": _deduplicate,
    "epoch_to_timestamp": conversions.epoch_to_timestamp,
    "text_to_timestamp": conversions.text_to_timestamp,
    "elapsed_to_seconds": conversions.elapsed_to_seconds,
    "cap_values": conversions.cap_values,
    "cast_to_text": conversions.cast_to_text,
    "normalize_answers": conversions.normalize_answers,
    "project": conversions.project,
}

# These steps shuffle, so their output is materialized to avoid recomputation in later steps.
_SHUFFLE_STEPS = ("deduplicate", "fill_forward", "fill_backward")
# These steps skip string columns when applied to a whole table, but naming one is an error.
_NUMERIC_FILL_STEPS = ("fill_median", "fill_mean")


def apply_recipe(
    df: DataFrame, steps: Sequence[Step], order_by: str = ROW_ID
) -> list[DataFrame]:
    """Return the output of each step. Step and argument names are validated before any run."""
    operators = [
        _build_step_operator(number, step, order_by)
        for number, step in enumerate(steps, start=1)
    ]
    results = []
    for number, (step, operator) in enumerate(zip(steps, operators), start=1):
        try:
            if step["step"] in _NUMERIC_FILL_STEPS:
                require_numeric(df, step.get("columns") or [])
            df = operator(df)
        except SchemaError as error:
            raise SchemaError(f"step {number} ({step['step']}): {error}") from error
        if step["step"] in _SHUFFLE_STEPS:
            df = materialize(df)
        results.append(df)
    return results


def run_recipe(
    spark: SparkSession,
    source: Source,
    output: str,
    steps: Sequence[Step],
    order_by: str = ROW_ID,
) -> JobResult:
    """Save the cleaned table as Parquet in ``output/cleaned``; report its size after each step."""
    input_df = load(spark, source, order_column=order_by)
    results = apply_recipe(input_df, steps, order_by)
    target_path = f"{output}/cleaned"

    def collect_step_metrics() -> list[Step]:
        summary_actions = [
            partial(record, summarize_table(df.drop(order_by))) for df in results
        ]
        summaries = run_concurrently(spark, summary_actions)
        return [{**step, "after": summary} for step, summary in zip(steps, summaries)]

    # The steps may read from an existing target, so collect their metrics before overwriting it.
    report = {
        "steps": (
            collect_step_metrics()
            if filesystem.exists(spark, target_path)
            else collect_step_metrics
        )
    }
    return publish(
        _save_parquet([input_df, *results][-1], target_path), output, {}, report
    )


def run_conform_schema(
    spark: SparkSession,
    source: Source,
    output: str,
    to_text: Sequence[str] = (),
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    keep: Sequence[str] | None = None,
) -> JobResult:
    """Conform a table to the requested schema and save it as Parquet in ``output/conformed``.

    Columns are cast to string, then dropped, then renamed, and finally selected in ``keep`` order.
    Referencing a missing column is an error, except in ``rename``.
    """
    steps = [
        {"step": "cast_to_text", "columns": to_text},
        {"step": "project", "drop": drop, "rename": rename},
        {"step": "project", "keep": keep},
    ]
    conformed_df = _save_parquet(
        apply_recipe(load(spark, source), steps)[-1], f"{output}/conformed"
    )
    return publish(conformed_df, output, {}, {"columns": dict(conformed_df.dtypes)})


def _save_parquet(df: DataFrame, target_path: str) -> DataFrame:
    with temporary_tables():
        # Materialize before overwriting, since the input may be read from the target path.
        target_exists = filesystem.exists(df.sparkSession, target_path)
        return write_parquet(materialize(df) if target_exists else df, target_path)


def _build_step_operator(
    number: int, step: Step, order_by: str
) -> Callable[[DataFrame], DataFrame]:
    kwargs = dict(step)
    name = kwargs.pop("step", None)
    require_choice("cleaning step", name, STEPS)
    if name in _SHUFFLE_STEPS:
        kwargs.setdefault("order_by", [order_by] if name == "deduplicate" else order_by)
    try:
        inspect.signature(STEPS[name]).bind(None, **kwargs)
    except TypeError as error:
        raise ValueError(f"step {number} ({name}): {error}") from error
    return partial(STEPS[name], **kwargs)
