"""Access to every relation by name, from storage where possible and otherwise as a lazy plan."""

import dataclasses
import json
import re
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shelflift import __version__
from shelflift.operators.reshape import get_audit_columns
from shelflift.plans.catalog import (
    DEDUPLICATED_SALES,
    MODELS,
    SUPPLEMENT,
    TABLE_LAYERS,
    get_lineage,
    get_relevant_settings,
)
from shelflift.session import apply_recommended_settings
from shelflift.settings import Settings
from shelflift.sources.inputs import fingerprint_inputs, read_input
from shelflift.sources.schemas import FEED_DATES, INPUT_SCHEMAS, SALES_FEED
from shelflift.sources.store import TableStore

# The log table for each feed's merged deliveries, with one table version per delivery.
DELIVERY_LOGS = {feed: f"{feed}_deliveries" for feed in FEED_DATES}


@dataclasses.dataclass(frozen=True)
class Warehouse:
    """The raw inputs in one directory and all relations derived from them.

    ``warehouse["fct_marketing_lift"]`` returns a DataFrame. If a store is configured, a table is
    read from it only if it was built from the same inputs, deliveries and settings. Any other
    relation is composed from its inputs into a single plan, from which Spark prunes unused joins
    and columns.

    An input loaded into the store takes precedence over the one in the input directory, and
    deliveries merged into the store are appended to it. A warehouse snapshots its input versions
    on first use; every query opens its own instance.

    Attributes:
        overrides: DataFrames that replace named relations. Downstream relations are recomputed.
    """

    spark: SparkSession
    input_dir: str
    settings: Settings = Settings()
    store: TableStore | None = None
    overrides: Mapping[str, DataFrame] = dataclasses.field(default_factory=dict)
    _plans: dict[str, DataFrame] = dataclasses.field(
        default_factory=dict, init=False, repr=False
    )
    _versions: dict[str, object] = dataclasses.field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def open(cls, spark: SparkSession, source: "Source", **settings) -> Self:
        """Open an input directory or copy a warehouse, applying any settings that are not None."""
        warehouse = source if isinstance(source, cls) else cls(spark, str(source))
        apply_recommended_settings(spark)
        changes = {name: value for name, value in settings.items() if value is not None}
        return dataclasses.replace(
            warehouse, settings=dataclasses.replace(warehouse.settings, **changes)
        )

    def refreshed(self) -> Self:
        """Return a copy with empty caches, so it reads the current files and stored tables."""
        return dataclasses.replace(self)

    def reload(self) -> None:
        """Clear cached plans and input versions, so files and stored tables are read again."""
        self._plans.clear()
        self._versions.clear()

    def with_store(self, store: TableStore) -> Self:
        """Return a copy that reads the tables currently in ``store``."""
        return dataclasses.replace(self, store=store)

    def with_rows(self, name: str, df: DataFrame) -> Self:
        """Return a copy with the named relation overridden by ``df``."""
        updated = dataclasses.replace(self, overrides={**self.overrides, name: df})
        updated._versions.update(self._versions)
        for relation, plan in self._plans.copy().items():
            if name not in get_lineage(relation):
                updated._plans[relation] = plan
        return updated

    def with_sales_subset(self, filter_sales: Callable[[Self], DataFrame]) -> Self:
        """Return a warehouse that stages a subset of raw sales, for jobs unaffected by the rest.

        Stored or overridden staged sales are even cheaper to read, so they are used unfiltered.

        Args:
            filter_sales: Selects rows from the warehouse's sales feed. It must filter only on
                retailer, product key and week, so that duplicates are kept or dropped together.
        """
        if self._is_at_hand("stg_pos_weekly"):
            return self
        return self.with_rows(SALES_FEED, filter_sales(self))

    def with_pinned(self, *names: str) -> Self:
        """Return a warehouse with the named relations materialized for repeated reads.

        They are written to the shared directory, unless they are already stored.
        """
        plans = {name: self[name] for name in names if not self.is_stored(name)}
        warehouse = self
        for name, df in TableStore(self.spark).replace_all(plans).items():
            warehouse = warehouse.with_rows(name, df)
        return warehouse

    def with_sales_chosen(self) -> Self:
        """Return a warehouse with sales deduplicated once and materialized.

        Intended for jobs that read a few columns of staged sales several times: each read passes
        only the rows and columns it needs through the staging joins. Stored or overridden staged
        sales are used instead when available.
        """
        stg_table = "stg_pos_weekly"
        return self.with_pinned(
            stg_table if self._is_at_hand(stg_table) else DEDUPLICATED_SALES
        )

    def with_shared_steps(self, name: str) -> Self:
        """Return a warehouse with a model's ``shared`` relations materialized.

        If any upstream table is stored, nothing is materialized, so that the table is still reused.
        """
        shared = MODELS[name].shared
        upstream = (get_lineage(name) - {name}) & TABLE_LAYERS.keys()
        if not shared or any(map(self.is_stored, upstream)):
            return self
        return reduce(Warehouse.with_pinned, shared, self)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._plans:
            self._plans[name] = self._plan(name)
        return self._plans[name]

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL over the warehouse, registering referenced relations as temporary views."""
        referenced = set(re.findall(r"\w+", statement.lower())) & {
            *MODELS,
            *INPUT_SCHEMAS,
        }
        for name in referenced:
            self[name].drop(*get_audit_columns(self[name])).createOrReplaceTempView(
                name
            )
        return self.spark.sql(statement)

    def compute(self, name: str) -> DataFrame:
        """Build a model's plan from its inputs, even if the model itself is stored."""
        model, warehouse = MODELS[name], self
        is_deduped = (
            DEDUPLICATED_SALES in self.overrides
            and "stg_pos_weekly" not in self.overrides
        )
        if model.chosen_subset and is_deduped:
            warehouse = self.with_rows(DEDUPLICATED_SALES, self[model.chosen_subset])
        elif model.sales_subset:
            warehouse = self.with_sales_subset(
                lambda unfiltered: unfiltered[model.sales_subset]
            )
        if (
            model.staged_subset
            and self._is_at_hand("stg_pos_weekly")
            and not self._is_at_hand("fct_pos_weekly")
        ):
            warehouse = self.with_rows("stg_pos_weekly", self[model.staged_subset])
        inputs = [warehouse[source] for source in model.inputs] or [self.spark]
        if model.rereads:
            inputs.append(is_deduped or warehouse.is_stored(model.rereads))
        settings = {
            setting: getattr(self.settings, setting) for setting in model.settings
        }
        return model.function(*inputs, **settings)

    def inputs_read(self, names: Iterable[str]) -> set[str]:
        """Return the tables that must be read from the input directory for the given relations."""
        required = set()
        for name in set(names) - self.overrides.keys():
            if not self.is_stored(name):
                required |= (
                    self.inputs_read(MODELS[name].inputs) if name in MODELS else {name}
                )
        return required

    def replaced_inputs(self) -> dict[str, DataFrame]:
        """Return the inputs read from the store or overrides instead of the input directory."""
        names = (*INPUT_SCHEMAS, SUPPLEMENT)
        return {
            name: self[name]
            for name in names
            if name in self.overrides or self.is_stored(name)
        }

    def is_stored(self, name: str) -> bool:
        """Return whether a relation will be read from the store."""
        if self.store is None or not get_lineage(name).isdisjoint(self.overrides):
            return False
        if name == SUPPLEMENT or name in INPUT_SCHEMAS:
            return self.store.has(name)
        stored_metadata = self.store.latest(name).marks if name in TABLE_LAYERS else {}
        return (
            "inputs" in stored_metadata
            and self.marks(name).items() <= stored_metadata.items()
        )

    def marks(self, name: str) -> dict[str, str]:
        """Return the dependency metadata to store with a table: settings, inputs and deliveries."""
        versions = self._input_versions()
        lineage = sorted(get_lineage(name))
        inputs = {
            relation: versions[relation] for relation in lineage if relation in versions
        }
        deliveries = {
            feed: versions[DELIVERY_LOGS[feed]]
            for feed in lineage
            if feed in DELIVERY_LOGS
        }
        return {
            **self.settings_mark(name),
            "inputs": json.dumps([__version__, inputs]),
            "deliveries": json.dumps(deliveries),
        }

    def delivered(self, feed: str, after_version: int = 0) -> DataFrame | None:
        """Read a feed's deliveries merged after ``after_version``, or return None if none exist."""
        log = DELIVERY_LOGS.get(feed)
        version = (
            self._input_versions()[log]
            if log and self.store and self.store.has(log)
            else 0
        )
        return (
            self.store.read_appended(log, after_version, version)
            if version > after_version
            else None
        )

    def before_deliveries(self, name: str, num_deliveries: int = 0) -> DataFrame:
        """Read an input, including only its first ``num_deliveries`` merged deliveries."""
        if self.is_stored(name):
            df = self.store.read(name).select(*INPUT_SCHEMAS[name].names)
        else:
            df = read_input(self.spark, self.input_dir, name)
        if num_deliveries:
            df = df.unionByName(
                self.store.read_appended(DELIVERY_LOGS[name], 0, num_deliveries)
            )
        return df

    def settings_mark(self, name: str) -> dict[str, str]:
        """Return the metadata entry that records the settings a stored table depends on."""
        settings = {
            setting: getattr(self.settings, setting)
            for setting in get_relevant_settings(name)
        }
        return {"settings": json.dumps(settings)}

    def _is_at_hand(self, name: str) -> bool:
        return name in self.overrides or self.is_stored(name)

    def _plan(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name in MODELS:
            return self.store.read(name) if self.is_stored(name) else self.compute(name)
        base_df = self.before_deliveries(name)
        deliveries_df = self.delivered(name)
        return base_df if deliveries_df is None else base_df.unionByName(deliveries_df)

    def _input_versions(self) -> dict[str, object]:
        """Return the version identifier of each input and the delivery count of each log."""
        if not self._versions:
            names = (*INPUT_SCHEMAS, SUPPLEMENT) if self.store else ()
            stored = {
                name: latest
                for name in names
                if (latest := self.store.latest(name).folders[-1:])
            }
            fingerprints = fingerprint_inputs(
                self.spark, self.input_dir, INPUT_SCHEMAS.keys() - stored
            )
            logs = DELIVERY_LOGS.values()
            deliveries = {
                log: self.store.latest(log).version if self.store else 0 for log in logs
            }
            self._versions.update(fingerprints | stored | deliveries)
        return self._versions


# A query's data source: a directory of raw inputs, or a warehouse with its settings and store.
Source = str | Warehouse
