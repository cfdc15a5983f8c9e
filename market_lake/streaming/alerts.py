"""Streaming alerts on the quote feed. A late-arriving quote can raise, update or withdraw an alert."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.functions.times import MICROS_PER_HOUR, micros_between, time_bucket
from market_lake.operators.ordering import add_previous_non_null, last_per_group
from market_lake.operators.quotes import filter_valid_quotes
from market_lake.schemas import BOOLEAN, DOUBLE, LONG, STRING, TICK, TIMESTAMP
from market_lake.session import run_concurrently
from market_lake.sources.scratch import materialize
from market_lake.streaming.live_table import BatchLog, LiveJob, LiveTable, parts_of

_SESSION_SCHEMA = schemas.columns(
    id=STRING, active_from=TIMESTAMP, silent_from=TIMESTAMP
)
_COIN_TICK_SCHEMA = schemas.concat_schemas(schemas.columns(id=STRING), TICK)
_SLOT_BOUNDS_SCHEMA = schemas.columns(id=STRING, part=LONG, first=TICK, last=TICK)
_ALERT_SCHEMA = schemas.columns(
    quote_id=LONG,
    id=STRING,
    updated_at=TIMESTAMP,
    previous_quote_id=LONG,
    price_ratio=DOUBLE,
    withdrawn=BOOLEAN,
    part=LONG,
    batch=LONG,
)
_SMALL_COIN_COUNT_THRESHOLD = 1000


@dataclass(frozen=True)
class FeedOutages(LiveJob):
    """Detect gaps in a coin's polls that are long enough to miss a daily snapshot.

    The state table stores each coin's activity sessions, so it grows with the number of outages rather
    than quotes. The gap after a session is an outage once it exceeds ``max_pause_hours``. A late quote
    inside the gap shortens the outage, splits it, or withdraws it by merging the two sessions.
    """

    max_pause_hours: int = 24

    @property
    def spells(self) -> LiveTable:
        return LiveTable(
            self.spark, f"{self.root}/spells", _SESSION_SCHEMA, self._join_spells, "id"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("id").isNotNull()).select("id", "fetched_at")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # A slot the size of the maximum gap cannot contain an outage, so its min and max times suffice.
        slot = time_bucket("fetched_at", self.max_pause_hours * MICROS_PER_HOUR)
        sessions = batch_df.groupBy("id", slot).agg(
            F.min("fetched_at").alias("active_from"),
            F.max("fetched_at").alias("silent_from"),
        )
        self.spells.apply(batch_id, sessions)

    def result(self) -> DataFrame:
        """Derive outages from the stored sessions.

        Any quote can advance the feed's latest timestamp and open an outage for every other coin,
        so outages are computed on read instead of being persisted.
        """
        sessions = self.spells.read()
        max_fetched_at = sessions.agg(F.max("silent_from")).scalar()
        gaps_df = sessions.withColumn(
            "resumed_at", F.lead("active_from").over(_session_order_window())
        )
        gap_micros = micros_between(
            "silent_from", F.coalesce("resumed_at", max_fetched_at)
        )
        return gaps_df.filter(gap_micros > self.max_pause_hours * MICROS_PER_HOUR).drop(
            "active_from"
        )

    def _join_spells(self, partial_sessions: DataFrame) -> DataFrame:
        max_prior_end = F.max("silent_from").over(
            _session_order_window().rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = micros_between(max_prior_end, "active_from")
        return (
            partial_sessions.withColumn(
                "starts", gap_micros > self.max_pause_hours * MICROS_PER_HOUR
            )
            .withColumn("spell", F.count_if("starts").over(_session_order_window()))
            .groupBy("id", "spell")
            .agg(
                F.min("active_from").alias("active_from"),
                F.max("silent_from").alias("silent_from"),
            )
        )


def _session_order_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("active_from", "silent_from")


@dataclass(frozen=True)
class PriceJumps(LiveJob):
    """Detect quotes whose price ratio to the coin's previous quote is outside ``[below, above]``.

    Quotes are logged by time slot, and each batch re-evaluates only the slots in which a coin received
    a new quote. A small table of each slot's first and last quote links those slots to their neighbours,
    regardless of the time gap. An alert that no longer applies stays in the table, marked as withdrawn.
    """

    above: float = 1.25
    below: float = 0.8
    slot_hours: int = 24

    @property
    def alerts(self) -> LiveTable:
        return LiveTable(
            self.spark,
            f"{self.root}/alerts",
            _ALERT_SCHEMA,
            _get_latest_alert_states,
            "part",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        slot = time_bucket("updated_at", self.slot_hours * MICROS_PER_HOUR)
        return filter_valid_quotes(stream_df).select(
            *_COIN_TICK_SCHEMA.names, slot.alias("part")
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        tick_log = BatchLog(self.spark, f"{self.root}/ticks", _COIN_TICK_SCHEMA)
        slot_bounds = LiveTable(
            self.spark,
            f"{self.root}/slot_ends",
            _SLOT_BOUNDS_SCHEMA,
            _merge_slot_bounds,
            "id",
        )
        batch_df = materialize(batch_df)
        tick = F.struct(*TICK.names)
        batch_bounds = batch_df.select(
            "id", tick.alias("first"), tick.alias("last"), "part"
        )
        partitions, _ = run_concurrently(
            self.spark,
            partial(tick_log.append, batch_id, batch_df),
            partial(slot_bounds.apply, batch_id, batch_bounds),
        )
        ticks = batch_df.withColumn("examined", F.lit(True))
        if batch_id:
            affected_slots = batch_df.select("id", "part").distinct()
            logged_ticks = tick_log.before(batch_id, partitions).join(
                affected_slots, ["id", "part"], "left_semi"
            )
            ticks = ticks.unionByName(logged_ticks.withColumn("examined", F.lit(True)))
            ticks = ticks.unionByName(
                _get_adjacent_ticks(slot_bounds.read(), affected_slots)
            )
        verdicts = materialize(self._verdicts(ticks))
        existing_alerts = self.alerts.read(batch_id).filter(
            F.col("part").isin(parts_of(verdicts))
        )
        alert_changes = _get_alert_changes(existing_alerts, verdicts)
        self.alerts.apply(batch_id, alert_changes.withColumn("batch", F.lit(batch_id)))

    def result(self) -> DataFrame:
        return (
            self.alerts.read()
            .filter(~F.col("withdrawn"))
            .drop("withdrawn", "part", "batch")
        )

    def _verdicts(self, ticks: DataFrame) -> DataFrame:
        ticks = ticks.groupBy("part", *_COIN_TICK_SCHEMA.names).agg(
            F.bool_or("examined").alias("examined")
        )
        quote = F.struct("quote_id", "current_price")
        lagged_df = add_previous_non_null(
            ticks, "id", ["updated_at", "quote_id"], quote, "previous"
        )
        ratio = F.col("current_price") / F.col("previous.current_price")
        return lagged_df.filter(
            F.col("examined") & F.col("previous").isNotNull()
        ).select(
            "quote_id",
            "id",
            "updated_at",
            "part",
            F.col("previous.quote_id").alias("previous_quote_id"),
            ratio.alias("price_ratio"),
            ratio.between(self.below, self.above).alias("withdrawn"),
        )


def _merge_slot_bounds(ends: DataFrame) -> DataFrame:
    slots = ends.groupBy("part", "id")
    return slots.agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _get_adjacent_ticks(slot_bounds: DataFrame, affected_slots: DataFrame) -> DataFrame:
    """Return the last quote before each affected slot (for context) and the first after it (to re-evaluate)."""
    coin_ids = [
        row.id
        for row in affected_slots.select("id")
        .distinct()
        .take(_SMALL_COIN_COUNT_THRESHOLD + 1)
    ]
    if len(coin_ids) <= _SMALL_COIN_COUNT_THRESHOLD:
        # The table is sorted by coin, so predicate pushdown skips the Parquet pages of other coins.
        slot_bounds = slot_bounds.filter(F.col("id").isin(coin_ids))
    slots = slot_bounds.join(affected_slots, "id", "left_semi").join(
        affected_slots.withColumn("touched", F.lit(True)), ["id", "part"], "left"
    )
    slot_window = Window.partitionBy("id").orderBy("part")
    boundary_ticks = F.array(
        F.when(
            F.lead("touched").over(slot_window),
            F.col("last").withField("examined", F.lit(False)),
        ),
        F.when(
            F.lag("touched").over(slot_window),
            F.col("first").withField("examined", F.lit(True)),
        ),
    )
    ticks = slots.withColumn("borders", boundary_ticks).select(
        "id", "part", F.inline("borders")
    )
    return ticks.filter(F.col("quote_id").isNotNull())


def _get_alert_changes(existing_alerts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of ``verdicts`` that raise, update or withdraw an alert."""
    active_alerts = existing_alerts.filter(~F.col("withdrawn")).select(
        "quote_id", "previous_quote_id"
    )
    joined_df = verdicts.join(
        active_alerts.toDF("quote_id", "raised_against"), "quote_id", "left"
    )
    baseline_quote_id = F.when(~F.col("withdrawn"), F.col("previous_quote_id"))
    return joined_df.filter(~baseline_quote_id.eqNullSafe(F.col("raised_against")))


def _get_latest_alert_states(verdicts: DataFrame) -> DataFrame:
    return last_per_group(verdicts, ["part", "quote_id"], ["batch"])
