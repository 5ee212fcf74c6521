"""Counter diagnostics derived from its update log. ``records`` are always raw log records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    inline_outer,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from wordtide.functions.update_format import DEFAULT_FORMAT, STATUS_OK, UpdateFormat
from wordtide.operators.ordered import SLICE_COLUMN, with_previous, with_slice
from wordtide.operators.ranking import CLOUD_SIZE, top_terms_per_step
from wordtide.operators.skew import lookup_join
from wordtide.operators.updates import parse_updates, filter_valid_updates
from wordtide.sources.schemas import PARTITION
from wordtide.sources.scratch import materialize


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Return the record count and first offset for each top-level field and JSON type."""
    with_types = records.withColumn("fields", DEFAULT_FORMAT.field_types)
    fields = with_types.select(
        "log_offset", inline_outer("fields").alias("field_name", "json_type")
    )
    return (
        fields.filter(col("field_name").isNotNull())
        .groupBy("field_name", "json_type")
        .agg(count("*").alias("n_records"), F.min("log_offset").alias("first_offset"))
    )


def get_change_feed(records: DataFrame) -> DataFrame:
    """Return every published total with its batch, as ``(batch_no, word, total)``."""
    return filter_valid_updates(parse_updates(records)).select(
        "batch_no", "word", "total"
    )


def get_changes_since(records: DataFrame, offset: int | None) -> DataFrame:
    """Return the words updated after an offset, with ``total_before`` (0 if none) and ``total``.

    An offset of None includes all records.
    """
    offset_if_before = when(col("log_offset") <= lit(offset), col("log_offset"))
    word_totals = (
        filter_valid_updates(parse_updates(records))
        .groupBy("word")
        .agg(
            coalesce(max_by("total", offset_if_before), lit(0)).alias("total_before"),
            max_by("total", "log_offset").alias("total"),
            bool_or(offset_if_before.isNull()).alias("is_changed"),
        )
    )
    return word_totals.filter("is_changed").drop("is_changed")


def trace_load_outcomes(
    counts: DataFrame, positions: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Return a loader's record lineage: one row per ``stored`` word and ``rejected`` record."""
    position_exprs = [PARTITION, "log_offset AS partition_offset"]
    with_positions = counts.join(positions, "word")
    stored = with_positions.selectExpr(
        *position_exprs, "'stored' AS outcome", "word", "total"
    )
    rejected = rejects.selectExpr(*position_exprs, "'rejected' AS outcome")
    return stored.unionByName(rejected, allowMissingColumns=True)


def get_compacted_records(
    records: DataFrame, update_format: UpdateFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return each word's latest valid raw record, its ``total`` and the ``n_dropped`` before it."""
    valid = parse_updates(records, update_format).filter(col("status") == STATUS_OK)
    latest = valid.groupBy("word").agg(
        max_by(struct("total", *records.columns), "log_offset").alias("newest"),
        (count("*") - 1).alias("n_dropped"),
    )
    return latest.select("word", "newest.*", "n_dropped")


def find_count_regressions(records: DataFrame) -> DataFrame:
    """Find updates that decrease a word's total, with ``cause`` ``new_run`` or ``out_of_order``."""
    updates = filter_valid_updates(
        parse_updates(with_slice(records, "log_offset"))
    ).drop("batch_no")
    lagged = with_previous(updates, ["word"], "log_offset", ["total", "run_no"])
    is_new_run = col("run_no") != col("previous.run_no")
    return lagged.filter(col("total") < col("previous.total")).select(
        "log_offset",
        "word",
        "total",
        col("previous.total").alias("previous_total"),
        when(is_new_run, "new_run").otherwise("out_of_order").alias("cause"),
    )


def compute_increments(records: DataFrame) -> DataFrame:
    """Return each word's ``total`` per run and batch, with the batch's increment as ``added``."""
    updates = filter_valid_updates(parse_updates(with_slice(records, "batch_no")))
    totals = updates.groupBy("run_no", "word", SLICE_COLUMN, "batch_no").agg(
        F.max("total").alias("total")
    )
    lagged = with_previous(totals, ["run_no", "word"], "batch_no", ["total"])
    increment = col("total") - coalesce("previous.total", lit(0))
    return lagged.select(
        "run_no", "batch_no", "word", "total", increment.alias("added")
    )


def recover_totals(
    records: DataFrame, update_format: UpdateFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Recover each word's total by summing its maximum per run, since every run starts at zero.

    ``last_total`` is the value a count table would hold instead, and ``stale`` flags the words that
    the latest run has not updated.
    """
    per_run = (
        filter_valid_updates(parse_updates(records, update_format))
        .groupBy("word", "run_no")
        .agg(
            F.max("total").alias("highest_total"),
            max_by("total", "log_offset").alias("last_total"),
            F.max("log_offset").alias("log_offset"),
        )
    )
    per_word = per_run.groupBy("word").agg(
        max_by("last_total", "log_offset").alias("last_total"),
        F.sum("highest_total").alias("recovered_total"),
        count("*").alias("n_runs"),
        F.max("run_no").alias("last_run_no"),
    )
    latest_run_no = records.agg(F.max("run_no")).scalar()
    return per_word.withColumn("stale", col("last_run_no") < latest_run_no).drop(
        "last_run_no"
    )


def summarize_run_health(records: DataFrame) -> DataFrame:
    """Count the records, batches, distinct words, and rejected and replayed records of each run."""
    n_valid = count("word")
    return (
        parse_updates(records)
        .groupBy("run_no")
        .agg(
            count("*").alias("n_records"),
            count_distinct("batch_no").alias("n_batches"),
            (count("*") - n_valid).alias("n_rejected"),
            (n_valid - count_distinct("batch_no", "word", "total")).alias("n_replayed"),
            count_distinct("word").alias("n_words"),
        )
    )


def build_clouds_at_run_ends(records: DataFrame, size: int = CLOUD_SIZE) -> DataFrame:
    """Return the top words as of each run's last record, ``stale`` if another run wrote them.

    The log is split into steps at each run's last offset. A word's last update within a step stays
    valid until the next step that updates it. Runs may overlap in the log.
    """
    run_ranges = materialize(_get_run_offset_ranges(records))
    offset = col("log_offset")
    is_in_step = offset.between(col("step_first_offset"), col("step_last_offset"))
    with_steps = lookup_join(
        records, run_ranges, ["run_no"], spread_by="log_offset"
    ).filter(is_in_step)
    per_step = (
        filter_valid_updates(parse_updates(with_steps))
        .groupBy("word", col("step").alias("first_step"), "n_steps")
        .agg(
            max_by("total", offset).alias("total"),
            max_by("run_no", offset).alias("writer"),
        )
    )
    next_update = lead("first_step").over(
        Window.partitionBy("word").orderBy("first_step")
    )
    intervals = per_step.withColumn("end_step", coalesce(next_update, "n_steps")).drop(
        "n_steps"
    )
    last_steps = run_ranges.groupBy("run_no").agg(F.max("step").alias("step"))
    clouds = top_terms_per_step(intervals, size=size).join(last_steps, "step")
    is_stale = col("writer") != col("run_no")
    return clouds.select("run_no", "word", "place", "total", is_stale.alias("stale"))


def _get_run_offset_ranges(records: DataFrame) -> DataFrame:
    """Return one row per run and step it may have records in, with that step's offset range."""
    bounds = array(
        struct(F.min("log_offset").alias("offset"), lit(False).alias("is_end")),
        struct(F.max("log_offset").alias("offset"), lit(True).alias("is_end")),
    )
    runs = records.groupBy("run_no").agg(bounds.alias("bounds"))
    boundaries = runs.select("run_no", inline("bounds"))
    # These unpartitioned windows process only two rows per run, not the full log.
    preceding_window = Window.orderBy("offset", "is_end").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_previous_end = (
        F.max(when(col("is_end"), col("offset"))).over(preceding_window) + 1
    )
    numbered = boundaries.select(
        "*",
        count_if("is_end").over(preceding_window).alias("step"),
        coalesce(after_previous_end, F.min("offset").over(preceding_window)).alias(
            "step_first_offset"
        ),
        count_if("is_end").over(Window.partitionBy()).alias("n_steps"),
    )
    steps = numbered.filter("is_end").select(
        "step", "step_first_offset", col("offset").alias("step_last_offset"), "n_steps"
    )
    run_steps = numbered.groupBy("run_no").agg(
        sequence(F.min("step"), F.max("step")).alias("steps")
    )
    return run_steps.select("run_no", explode("steps").alias("step")).join(
        steps, "step"
    )
