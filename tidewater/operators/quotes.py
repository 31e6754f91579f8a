"""Quote responses to validated snapshots: counting, the two policies, rejects and batch outcomes.

A provider response belongs to one (ticker, slot), where the slot is the
15-minute batch time.  A slot may receive several responses for a ticker
(exact repeats, later retries); the *counted* response is the last received,
and among different responses received at the same instant the one with the
greatest price (null lowest, NaN highest).  Counting is one ``groupBy`` on
(ticker, slot) with a ``max`` over a struct ordered by those keys, so
map-side partial aggregation shrinks the data before the shuffle and no key
is hot: the few polled tickers appear in every slot, but every (ticker, slot)
group is tiny.

Validation joins the counted responses to the ticker list.  The list is a
small dimension table, broadcast only after its row count is checked against
a bound; beyond the bound the join is a regular shuffle join, where adaptive
execution splits the hot tickers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import as_utc_instant, epoch_micros_utc
from tidewater.functions.numeric import (
    HALF_AWAY, HALF_EVEN, round_whole_away, rounding_overflows, truncate_whole, with_rounded,
)
from tidewater.operators.joins import broadcast_if_small

RESPONSE_SCHEMA = (
    "ticker string, slot timestamp_ntz, received_at timestamp_ntz, price double, open double, "
    "high double, low double, volume double, fetch_error string"
)
HISTORY_COLUMNS = ("id", "ticker", "price", "open", "high", "low", "volume", "collected_at")
HISTORY_SCHEMA = (
    "id bigint, ticker string, price decimal(12,4), open decimal(12,4), high decimal(12,4), "
    "low decimal(12,4), volume bigint, collected_at timestamp"
)
MAX_TICKER_LENGTH = 10
ID_POSITION_FACTOR = 10_000_000
PRICE_FIELDS = ("price", "open", "high", "low")
VALUE_FIELDS = ("price", "open", "high", "low", "volume", "fetch_error")
VALUE_SCHEMA = "price double, open double, high double, low double, volume double, fetch_error string"

LENIENT = "lenient"
STRICT = "strict"

# Reject reasons other than a provider error, whose own message is the reason.
REASON_UNKNOWN_TICKER = "unknown ticker"
REASON_TICKER_TOO_LONG = "ticker too long"
REASON_MISSING_PRICE = "missing price"
REASON_NAN_PRICE = "NaN price"
REASON_MISSING_FIELD = "missing field"
REASON_VALUE_TOO_LARGE = "value too large"


def collected_at(slot: Column | str = "slot") -> Column:
    """The batch's collection time: the slot read as a UTC instant, the same on every retry."""
    return as_utc_instant(slot)


def quote_id(slot: Column | str, position: Column | str) -> Column:
    """Unix seconds of the slot (UTC) x 10^7 + the ticker's list position.

    Unique while ticker positions stay below 10^7 and batches are at least a
    second apart; it grows with the slot and repeats on retry.
    """
    seconds = F.floor(epoch_micros_utc(slot) / F.lit(1_000_000)).cast("long")
    pos = position if isinstance(position, Column) else F.col(position)
    return seconds * F.lit(ID_POSITION_FACTOR) + pos.cast("long")


def batch_key(slot: Column | str = "slot") -> Column:
    """Integer partition key of a batch: Unix seconds of its slot (UTC)."""
    return F.floor(epoch_micros_utc(slot) / F.lit(1_000_000)).cast("long")


def counted_responses(responses: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One response per (ticker, slot): the last received, then the greatest price (NaN highest).

    ``also`` names further columns to keep, which are equal within a ticker and slot.
    """
    winner = F.max(F.struct(
        F.col("received_at").alias("received_at"),
        *[F.col(c).alias(c) for c in VALUE_FIELDS],
    )).alias("w")
    return (responses.groupBy("ticker", "slot").agg(winner, *[F.any_value(c).alias(c) for c in also])
            .select("ticker", "slot", "w.received_at", *[f"w.{c}" for c in VALUE_FIELDS], *also))


def with_listing(counted: DataFrame, tickers: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Attach each response's ticker-list position (null when the ticker is not listed)."""
    listing = broadcast_if_small(tickers.select("ticker", F.col("position").alias("position")), max_broadcast_rows)
    return counted.join(listing, "ticker", "left")


def _usable(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


ROUNDED_PREFIX = "rounded_"


def _rounded(c: str) -> Column:
    return F.col(f"{ROUNDED_PREFIX}{c}")


def with_policy_values(df: DataFrame, policy: str) -> DataFrame:
    """Add ``rounded_<field>`` for the four prices and the volume under ``policy``.

    Lenient prices round half away from zero on the shortest decimal form,
    strict prices half to even on the exact value; lenient volume rounds half
    away, strict volume truncates.  Null, NaN and values that do not fit give null.
    """
    rule = HALF_AWAY if policy == LENIENT else HALF_EVEN
    df = with_rounded(df, {f"{ROUNDED_PREFIX}{c}": (c, rule) for c in PRICE_FIELDS})
    volume = round_whole_away("volume") if policy == LENIENT else truncate_whole("volume")
    return df.withColumn(f"{ROUNDED_PREFIX}volume", F.when(_usable("volume"), volume))


def reject_reason(policy: str = LENIENT) -> Column:
    """Why a counted response is rejected, or null when it is accepted.

    The provider's error message is the reason when there is one, whole.  The
    test is stated on the response's own values (the overflow of a rounding
    is a threshold on the magnitude), so a filter on it stays small when
    Catalyst pushes it below the rounding.
    """
    rule = HALF_AWAY if policy == LENIENT else HALF_EVEN
    too_large = F.lit(False)
    for c in PRICE_FIELDS:
        too_large = too_large | (_usable(c) & rounding_overflows(c, rule))
    reason = (F.when(F.col("fetch_error").isNotNull(), F.col("fetch_error"))
              .when(F.col("position").isNull(), F.lit(REASON_UNKNOWN_TICKER))
              .when(F.length("ticker") > MAX_TICKER_LENGTH, F.lit(REASON_TICKER_TOO_LONG))
              .when(F.col("price").isNull(), F.lit(REASON_MISSING_PRICE))
              .when(F.isnan("price"), F.lit(REASON_NAN_PRICE)))
    if policy == STRICT:
        missing = F.lit(False)
        for c in ("open", "high", "low", "volume"):
            missing = missing | ~_usable(c)
        reason = reason.when(missing, F.lit(REASON_MISSING_FIELD))
        reason = reason.when(_usable("volume") & truncate_whole("volume").isNull(), F.lit(REASON_VALUE_TOO_LARGE))
    return reason.when(too_large, F.lit(REASON_VALUE_TOO_LARGE))


def validated(responses: DataFrame, tickers: DataFrame, policy: str = LENIENT, also: Sequence[str] = ()) -> DataFrame:
    """Counted responses with their list position, policy values and reject reason (null when accepted)."""
    return judged(counted_responses(responses, also), tickers, policy)


def judged(counted: DataFrame, tickers: DataFrame, policy: str = LENIENT) -> DataFrame:
    """Like ``validated``, for responses of which every one counts; works on streams."""
    return with_policy_values(with_listing(counted, tickers), policy).withColumn("reason", reject_reason(policy))


def to_history(accepted: DataFrame) -> DataFrame:
    """Accepted, validated responses as history rows: rounded decimals, whole volume, id and collection time."""
    return accepted.select(
        quote_id("slot", "position").alias("id"),
        F.col("ticker"),
        *[_rounded(c).cast("decimal(12,4)").alias(c) for c in PRICE_FIELDS],
        _rounded("volume").cast("long").alias("volume"),
        collected_at("slot").alias("collected_at"),
    )


def accepted_quotes(responses: DataFrame, tickers: DataFrame, policy: str = LENIENT) -> DataFrame:
    """History rows for every accepted (ticker, slot) under ``policy``."""
    checked = validated(responses, tickers, policy)
    return to_history(checked.where(F.col("reason").isNull()))


def rejected_quotes(responses: DataFrame, tickers: DataFrame, policy: str = LENIENT) -> DataFrame:
    """(ticker, slot, reason) for every counted response refused under ``policy``."""
    checked = validated(responses, tickers, policy)
    return checked.where(F.col("reason").isNotNull()).select("ticker", "slot", "reason")


def batch_outcomes(checked: DataFrame) -> DataFrame:
    """One row per slot: accepted and rejected counts, failure flag and the reject message.

    The message lists ``ticker: reason`` ordered by ticker and joined by ``; ``.
    A slot holds one counted response per polled ticker, so the list is bounded
    by the ticker list, never by the size of the feed.
    """
    rejected = F.col("reason").isNotNull()
    item = F.when(rejected, F.struct(F.col("ticker").alias("ticker"),
                                     F.concat(F.col("ticker"), F.lit(": "), F.col("reason")).alias("text")))
    agg = checked.groupBy("slot").agg(
        F.count_if(~rejected).alias("accepted_count"),
        F.count_if(rejected).alias("rejected_count"),
        F.array_sort(F.collect_list(item)).alias("items"),
    )
    return agg.select(
        collected_at("slot").alias("collected_at"),
        "accepted_count",
        "rejected_count",
        (F.col("rejected_count") > 0).alias("failed"),
        F.when(F.col("rejected_count") > 0,
               F.array_join(F.transform("items", lambda x: x["text"]), "; ")).alias("message"),
    )


def stamped_pairs(responses: DataFrame) -> DataFrame:
    """Each distinct (ticker, slot) with its collection time."""
    return responses.select("ticker", "slot").distinct().select(
        "ticker", "slot", collected_at("slot").alias("collected_at"))


def pair_ids(responses: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each distinct (ticker, slot) of a listed ticker with its quote id."""
    pairs = responses.select("ticker", "slot").distinct()
    listing = broadcast_if_small(tickers.select("ticker", "position"))
    return pairs.join(listing, "ticker", "inner").select("ticker", "slot", quote_id("slot", "position").alias("id"))


def price_roundings(responses: DataFrame) -> DataFrame:
    """Both price roundings for every response with a usable price below 10^8."""
    usable = responses.where(_usable("price") & (F.abs("price") < F.lit(1.0e8)))
    rounded = with_rounded(usable.select("ticker", "slot", "received_at", "price"),
                           {"price_even": ("price", HALF_EVEN), "price_away": ("price", HALF_AWAY)})
    return rounded.select("ticker", "slot", "received_at", "price", "price_even", "price_away")


def volume_roundings(responses: DataFrame) -> DataFrame:
    """Both whole-number volume conversions for every response with a usable volume."""
    usable = responses.where(_usable("volume"))
    return usable.select("ticker", "slot", "received_at", "volume",
                         truncate_whole("volume").alias("volume_truncated"),
                         round_whole_away("volume").alias("volume_rounded"))


def daily_bars(history: DataFrame) -> DataFrame:
    """One price bar per ticker and UTC day of the quote history.

    A provider reports the day's volume so far, so the day's volume is the latest
    one known (null if none is).
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("collected_at") / F.lit(86_400)).cast("int"))
    with_volume = F.when(F.col("volume").isNotNull(), F.col("collected_at"))
    return history.groupBy("ticker", day.alias("day")).agg(
        F.min_by("price", "collected_at").alias("first_price"), F.max("price").alias("high_price"),
        F.min("price").alias("low_price"), F.max_by("price", "collected_at").alias("last_price"),
        F.max_by("volume", with_volume).alias("volume"), F.count("*").alias("quote_count"))
