"""Saved word clouds: named definitions evaluated against the count tables at read time."""

import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    left,
    length,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    transform,
    when,
)

from wordtide.operators.ranking import CLOUD_SIZE, top_terms, with_weights, word_cloud
from wordtide.operators.skew import lookup_join
from wordtide.reports.count_tables import family, compute_term_metrics
from wordtide.sources.count_store import MAIN_TABLE, CountStore
from wordtide.sources.keyed_table import KeyedTable
from wordtide.sources.schemas import DOUBLE, INT, LONG, STRING, build_schema
from wordtide.sources.scratch import materialize

# Maps each ranking metric to its column in the output of ``compute_term_metrics``.
METRICS = {"max": "max_total", "sum": "sum_total", "count": "n_rows"}
CLOUD_SCHEMA = build_schema(word=STRING, place=INT, metric=LONG, weight=DOUBLE)
MAIN_CLOUD = "main"

_DEFINITIONS_SCHEMA = build_schema(
    cloud_name=STRING, table_prefix=STRING, metric_name=STRING, top_n=INT
)


@dataclass(frozen=True)
class CloudDefinition:
    """Selects the ``top_n`` words by a metric from the count tables matching a name prefix."""

    table_prefix: str = MAIN_TABLE
    metric_name: str = "max"
    top_n: int = CLOUD_SIZE

    def __post_init__(self) -> None:
        if self.metric_name not in METRICS:
            raise ValueError(
                f"the metric must be one of {list(METRICS)}, not {self.metric_name!r}"
            )
        if self.top_n <= 0:
            raise ValueError(f"a cloud shows at least one word, not {self.top_n}")

    def draw(self, counts: DataFrame) -> DataFrame:
        """Evaluate the cloud on ``(table_name, word, total)`` rows."""
        metrics = compute_term_metrics(family(counts, self.table_prefix))
        scored = metrics.select("word", col(METRICS[self.metric_name]).alias("metric"))
        return word_cloud(
            scored.filter(col("metric").isNotNull()), "metric", self.top_n
        )


class CloudRegistry:
    """Cloud definitions for one count store, persisted in a table alongside its count tables."""

    def __init__(self, store: CountStore):
        self.store = store
        self._table = KeyedTable(
            store.folder / "saved-clouds", ["cloud_name"], _DEFINITIONS_SCHEMA
        )

    def definitions(self) -> DataFrame:
        """Return one row per saved cloud."""
        return self._table.read()

    def find(self, name: str) -> CloudDefinition | None:
        """Return the definition saved under ``name``, or None if there is none."""
        row = (
            self.definitions()
            .filter(col("cloud_name") == name)
            .drop("cloud_name")
            .first()
        )
        return None if row is None else CloudDefinition(**row.asDict())

    def save(self, name: str, cloud: CloudDefinition, replace: bool = True) -> None:
        """Save a cloud definition, overwriting one of the same name only if ``replace`` is set."""
        if replace or self.find(name) is None:
            values = {"cloud_name": name, **asdict(cloud)}
            one_row = self.store.folder.spark.range(0, 1, 1, 1)
            self._table.upsert(
                one_row.select(*(lit(v).alias(k) for k, v in values.items()))
            )

    def apply(self, requests: DataFrame) -> None:
        """Apply a batch of save requests as if executed sequentially in ``save_id`` order.

        Incomplete or invalid requests are ignored. For each name, the order of precedence is the
        last request with ``replaces`` set, then the existing definition, then the first request.
        """
        is_valid = (
            col("table_prefix").isNotNull()
            & col("metric_name").isin(list(METRICS))
            & (col("top_n") > 0)
        )
        definition = struct("table_prefix", "metric_name", "top_n")
        replace_request_id = when(col("replaces"), col("save_id"))
        candidates = (
            requests.filter(is_valid)
            .groupBy("cloud_name")
            .agg(
                max_by(definition, replace_request_id).alias("last_replacing"),
                min_by(definition, "save_id").alias("first"),
            )
        )
        existing_names = self.definitions().select(
            "cloud_name", lit(True).alias("is_taken")
        )
        new_definition = coalesce(
            "last_replacing", when(col("is_taken").isNull(), col("first"))
        )
        changes = candidates.join(existing_names, "cloud_name", "left").withColumn(
            "winner", new_definition
        )
        self._table.upsert(
            changes.filter(new_definition.isNotNull()).select("cloud_name", "winner.*")
        )

    def show(self, name: str) -> DataFrame:
        """Evaluate a saved cloud, reading only the tables that match its prefix."""
        cloud = self.find(name)
        if cloud is None:
            raise KeyError(f"no cloud is saved as {name!r}")
        return cloud.draw(self.store.read_family(cloud.table_prefix))

    def show_all(self) -> DataFrame:
        """Evaluate all saved clouds, labeling each row with its ``cloud_name``."""
        return compute_clouds(
            self.definitions(), self.store.read_family(""), self.store.names()
        )


def compute_clouds(
    definitions: DataFrame, counts: DataFrame, table_names: Sequence[str] | None = None
) -> DataFrame:
    """Evaluate any number of cloud definitions in one pass over the count tables.

    Tables are matched to clouds by an equi-join on table name prefixes, and clouds with the same
    prefix share one aggregation. ``table_names`` must list every table in ``counts``; omitting it
    costs an extra pass to find the names.
    """
    name = col("table_name")
    if table_names is None:
        tables = counts.select(name).distinct()
    else:
        names_array = lit(sorted(set(table_names))).cast("array<string>")
        tables = counts.sparkSession.range(0, 1, 1, 1).select(
            explode(names_array).alias("table_name")
        )
    prefixes = transform(sequence(lit(0), length(name)), lambda n: left(name, n))
    table_prefixes = tables.withColumn("table_prefix", explode(prefixes))
    matched_prefixes = materialize(
        table_prefixes.join(definitions, "table_prefix", "left_semi")
    )
    metric = coalesce(
        *(
            when(col("metric_name") == key, col(column))
            for key, column in METRICS.items()
        )
    )
    matched_counts = lookup_join(
        counts, matched_prefixes, ["table_name"], spread_by="word"
    )
    metrics = compute_term_metrics(matched_counts, "table_prefix")
    scored = (
        lookup_join(metrics, definitions, ["table_prefix"], spread_by="word")
        .select("cloud_name", "top_n", "word", metric.alias("metric"))
        .filter(col("metric").isNotNull())
    )
    ranked = top_terms(scored, "metric", col("top_n"), by=["cloud_name"])
    return with_weights(ranked, "metric", by=["cloud_name"]).select(
        "cloud_name", *CLOUD_SCHEMA.names
    )


def set_up_when_ready(
    store: CountStore,
    table_name: str = MAIN_TABLE,
    cloud_name: str = MAIN_CLOUD,
    wait_seconds: float = 0,
    poll_seconds: float = 5,
) -> bool:
    """Poll until the count table has a row, then upsert a cloud ranked by maximum total.

    Returns False without saving if the table is still empty after ``wait_seconds``.
    """
    deadline = time.monotonic() + wait_seconds
    while store.table(table_name).read().isEmpty():
        if time.monotonic() >= deadline:
            return False
        time.sleep(poll_seconds)
    CloudRegistry(store).save(cloud_name, CloudDefinition(table_name, "max"))
    return True


def set_up_in_advance(
    store: CountStore, table_name: str = MAIN_TABLE, cloud_name: str = MAIN_CLOUD
) -> None:
    """Create an empty count table and a cloud ranked by summed totals, each only if missing."""
    store.table(table_name).create()
    CloudRegistry(store).save(
        cloud_name, CloudDefinition(table_name, "sum"), replace=False
    )
