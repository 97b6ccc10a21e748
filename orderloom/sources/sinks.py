"""Sinks for the order pipeline: stock updates, payment tables and quarantined messages."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from orderloom.operators.joins import union_by_name
from orderloom.schemas import (
    OUTGOING_MESSAGE_SCHEMA,
    PAYMENT_SCHEMA,
    PAYMENT_ROUTES,
    REJECT_SCHEMA,
)
from orderloom.sources.table import (
    DEFAULT_PARTITION,
    RunContext,
    Table,
    partition_sizes,
)

STOCK_UPDATES = "stock_updates"
REJECTS = "rejects"
UNROUTED = "unrouted"


class Sink(Protocol):
    """A destination for batches of rows. A batch keeps the same ``label`` across replays."""

    def append(self, df: DataFrame, label: str | None = None) -> None: ...


def open_message_sink(spark: SparkSession, path: str) -> Table:
    """Return a text sink that stores one message per line."""
    return Table(spark, path, OUTGOING_MESSAGE_SCHEMA, "text")


@dataclass(frozen=True)
class PaymentTables:
    """Payment tables by name, with currency-to-table routing. Currencies may share a table.

    Payments in a currency with no route go to the ``UNROUTED`` table, if there is one.
    """

    tables: Mapping[str, Sink]
    routes: Mapping[str, str] = field(default_factory=PAYMENT_ROUTES.copy)

    def __post_init__(self):
        if UNROUTED in self.routes.values():
            raise ValueError(
                f"The table name {UNROUTED!r} is kept for currencies without a route"
            )
        missing_tables = set(self.routes.values()) - set(self.tables)
        if missing_tables:
            raise ValueError(
                f"Currencies are routed to unknown tables: {sorted(missing_tables)}"
            )

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        routes: Mapping[str, str] = PAYMENT_ROUTES,
        schema: str = PAYMENT_SCHEMA,
        keep_unrouted: bool = False,
        run: RunContext | None = None,
    ) -> "PaymentTables":
        """Define the tables at ``<root>/<table name>`` with a shared schema."""
        schemas = dict.fromkeys(routes.values(), schema)
        if keep_unrouted:
            schemas[UNROUTED] = f"{schema}, order_currency string"
        tables = {
            name: Table(spark, f"{root}/{name}", schemas[name], run=run)
            for name in schemas
        }
        return cls(tables, routes)

    def append(
        self,
        payments: DataFrame,
        label: str | None = None,
        partition: Column | str = DEFAULT_PARTITION,
    ) -> None:
        """Append any volume of payments, routed by ``order_currency``, without caching them.

        ``Table`` sinks with the same schema are written in one pass; other sinks take a pass each.
        """
        table_sinks, target_index = [], lit(None)
        for name, sink in self.tables.items():
            if isinstance(sink, Table):
                target_index = when(self._goes_to(name), len(table_sinks)).otherwise(
                    target_index
                )
                table_sinks.append(sink)
            else:
                sink.append(payments.filter(self._goes_to(name)), label)
        Table.append_each(table_sinks, payments, target_index, label, partition)

    def route(
        self, payments: DataFrame, append_only: bool = False
    ) -> list[tuple[Sink, DataFrame]]:
        """Pair each table with the payments routed to it by ``order_currency``.

        With ``append_only``, multiple sinks that are all ``Table`` instances are returned as a
        single sink that writes to them in one pass.
        """
        sinks = self.tables.values()
        if (
            append_only
            and len(sinks) > 1
            and all(isinstance(sink, Table) for sink in sinks)
        ):
            return [(self, payments)]
        return [
            (table, payments.filter(self._goes_to(name)))
            for name, table in self.tables.items()
        ]

    def sizes(self, payments: DataFrame, partition: Column) -> list[dict]:
        """Compute ``partition_sizes`` for each DataFrame returned by ``route``, in one pass."""
        table = coalesce(*(when(self._goes_to(name), name) for name in self.tables))
        key = when(partition.isNotNull(), struct(table, partition))
        sizes_by_table: dict[str, dict] = {name: {} for name in self.tables}
        for (name, value), count in partition_sizes(
            payments.filter(table.isNotNull()), key
        ).items():
            sizes_by_table[name][value] = count
        return list(sizes_by_table.values())

    def read(self, **options) -> DataFrame:
        """Union all tables with a ``table_name`` column, passing ``options`` to each ``read``."""
        return union_by_name(
            table.read(**options).select(lit(name).alias("table_name"), "*")
            for name, table in self.tables.items()
        )

    def _goes_to(self, table_name: str) -> Column:
        currency = col("order_currency")
        if table_name == UNROUTED:
            return currency.isNull() | ~currency.isin(*self.routes)
        return currency.isin(
            *(code for code, table in self.routes.items() if table == table_name)
        )


@dataclass(frozen=True)
class OrderSinks:
    """All output sinks for order messages.

    The order stream supports any sink type. Reading back, backfill and redrive require ``Table``s.
    """

    stock_updates: Sink
    payments: PaymentTables
    rejects: Sink

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, payments: PaymentTables | None = None
    ) -> "OrderSinks":
        """Define the sinks as directories at ``<root>/<sink name>``."""
        return cls(
            stock_updates=open_message_sink(spark, f"{root}/{STOCK_UPDATES}"),
            payments=payments or PaymentTables.under(spark, root),
            rejects=Table(spark, f"{root}/{REJECTS}", REJECT_SCHEMA),
        )

    def lacking(self, label: str) -> list[Sink]:
        """Return the sinks with no commit for batch ``label``. Only a ``Table`` tracks labels."""
        all_sinks = self.stock_updates, *self.payments.tables.values(), self.rejects
        return [
            sink
            for sink in all_sinks
            if not (isinstance(sink, Table) and sink.has(label))
        ]
