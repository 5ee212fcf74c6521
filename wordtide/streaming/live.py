"""Run the collector, counter and loader together to keep a saved word cloud in sync with the chat."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wordtide.dashboards import MAIN_CLOUD, CloudRegistry, set_up_in_advance
from wordtide.functions.update_format import DEFAULT_FORMAT, UpdateFormat
from wordtide.operators.messages import OWN_ACCOUNT
from wordtide.sources.count_store import MAIN_TABLE, CountStore
from wordtide.sources.folder import Folder
from wordtide.sources.logs import open_log
from wordtide.sources.schemas import MESSAGE_LOG_SCHEMA, UPDATE_LOG_SCHEMA
from wordtide.streaming.collector import collector
from wordtide.streaming.counter import counter
from wordtide.streaming.job import catch_up
from wordtide.streaming.loader import loader


@dataclass(frozen=True)
class DeploymentConfig:
    """Settings for one deployment. Unset locations default to paths under its home folder.

    Logs are folders or ``kafka://<servers>/<topic>``. Deployments may share a ``store`` as long
    as each has its own ``table`` and ``cloud``.
    """

    message_log: str | None = None
    update_log: str | None = None
    store: str | None = None
    checkpoint: str | None = None
    table: str = MAIN_TABLE
    cloud: str = MAIN_CLOUD
    word_field: str = DEFAULT_FORMAT.word_field


class LiveCloudPipeline:
    """The collector, counter and loader stages of one deployment.

    The stages share only the logs, so each can be stopped and resumed independently. A new
    instance on the same folder resumes from the existing checkpoints. As a context manager, it
    starts all stages on entry and stops them on exit. ``cache_events`` is passed to the collector.
    """

    def __init__(
        self,
        events: DataFrame,
        home: Folder,
        own_account: str = OWN_ACCOUNT,
        interval: str | None = None,
        setup: DeploymentConfig = DeploymentConfig(),
        cache_events: bool = False,
    ):
        spark = home.spark
        update_format = UpdateFormat(setup.word_field)
        self.interval = interval
        self.setup = setup
        self.message_log = open_log(
            spark, setup.message_log or f"{home}/message-log", MESSAGE_LOG_SCHEMA
        )
        self.update_log = open_log(
            spark, setup.update_log or f"{home}/update-log", UPDATE_LOG_SCHEMA
        )
        self.store = CountStore(Folder(spark, setup.store or f"{home}/counts"))
        set_up_in_advance(self.store, setup.table, setup.cloud)
        table = self.store.table(setup.table)
        checkpoints = Folder(spark, setup.checkpoint or f"{home}/checkpoints")
        self.stages = {
            "collector": collector(
                events,
                self.message_log,
                home / "unsent",
                checkpoints / "collector",
                own_account,
                cache_events=cache_events,
            ),
            "counter": counter(
                self.message_log,
                self.update_log,
                checkpoints / "counter",
                "earliest",
                update_format,
            ),
            "loader": loader(
                self.update_log,
                table,
                home / "rejects",
                checkpoints / "loader",
                update_format,
                keyed=True,
            ),
        }
        self.queries: dict[str, StreamingQuery] = {}

    def __enter__(self) -> Self:
        self.start()
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def start(self, *stage_names: str) -> None:
        """Start the named stages, or by default all stages, consumers before producers."""
        for name in stage_names or reversed(self.stages):
            if name not in self.queries:
                self.queries[name] = self.stages[name].start(interval=self.interval)

    def stop(self, *stage_names: str) -> None:
        """Stop the named stages, or by default all stages."""
        for name in stage_names or self.stages:
            if name in self.queries:
                self.queries.pop(name).stop()

    def catch_up(self) -> None:
        """Block until all running stages have processed the events received so far."""
        for query in filter(None, map(self.queries.get, self.stages)):
            catch_up(query)

    def cloud(self) -> DataFrame:
        """Return the current contents of the saved word cloud."""
        return CloudRegistry(self.store).show(self.setup.cloud)
