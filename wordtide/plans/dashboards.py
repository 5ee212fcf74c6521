"""Queries that save and evaluate word clouds over the count tables."""

from pyspark.sql import DataFrame, SparkSession

from wordtide import dashboards
from wordtide.dashboards import MAIN_CLOUD, CloudDefinition, CloudRegistry
from wordtide.plans.inputs import import_count_store
from wordtide.plans.sql_parts import FAMILY_CTE, top
from wordtide.sources.count_store import CountStore
from wordtide.sources.landed import create_empty_df, read_table
from wordtide.sources.scratch import create_workspace


def cloud_setup_by_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and evaluate a cloud ranked by maximum total, if the main table has data."""
    store = import_count_store(spark, data_dir)
    if not dashboards.set_up_when_ready(store):
        return create_empty_df(spark, dashboards.CLOUD_SCHEMA)
    return CloudRegistry(store).show(MAIN_CLOUD)


CLOUD_SETUP_BY_MAX_SQL = f"""
WITH {FAMILY_CTE}, metrics AS (SELECT word, max(total) AS metric FROM family GROUP BY word),
{top("metrics", "metric")}
SELECT word, place, metric, weight FROM top
WHERE EXISTS (SELECT * FROM family WHERE table_name = 'words')
"""


def cloud_setup_by_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a cloud ranked by summed total before loading the tables, then evaluate it."""
    store = CountStore(create_workspace(spark))
    dashboards.set_up_in_advance(store)
    store.replace_tables(read_table(spark, data_dir, "stored_counts"))
    return CloudRegistry(store).show(MAIN_CLOUD)


CLOUD_SETUP_BY_SUM_SQL = f"""
WITH {FAMILY_CTE}, metrics AS (SELECT word, sum(total)::BIGINT AS metric FROM family GROUP BY word),
{top("metrics", "metric")}
SELECT word, place, metric, weight FROM top
"""


def cloud_by_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cloud of the 100 words that appear in the most tables of the family."""
    return CloudDefinition(metric_name="count", top_n=100).draw(
        read_table(spark, data_dir, "stored_counts")
    )


CLOUD_BY_ROW_COUNT_SQL = f"""
WITH {FAMILY_CTE}, metrics AS (SELECT word, count(*) AS metric FROM family GROUP BY word),
{top("metrics", "metric", 100)}
SELECT word, place, metric, weight FROM top
"""


def saved_clouds_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cloud save requests and evaluate every saved cloud."""
    registry = CloudRegistry(import_count_store(spark, data_dir))
    registry.apply(read_table(spark, data_dir, "cloud_saves"))
    return registry.show_all()


SAVED_CLOUDS_REFRESH_SQL = f"""
WITH effective AS (
    SELECT * FROM cloud_saves
    WHERE table_prefix IS NOT NULL AND metric_name IN ('max', 'sum', 'count') AND top_n > 0
    QUALIFY replaces OR save_id = min(save_id) OVER (PARTITION BY cloud_name)),
saved AS (SELECT * FROM effective QUALIFY save_id = max(save_id) OVER (PARTITION BY cloud_name)),
metrics AS (
    SELECT cloud_name, top_n, word,
           CASE metric_name WHEN 'max' THEN max(total) WHEN 'sum' THEN sum(total)::BIGINT
                ELSE count(*) END AS metric
    FROM saved JOIN stored_counts ON starts_with(table_name, table_prefix)
    GROUP BY cloud_name, top_n, metric_name, word),
{top("metrics", "metric", "top_n", by="cloud_name")}
SELECT cloud_name, word, place, metric, weight FROM top
"""
