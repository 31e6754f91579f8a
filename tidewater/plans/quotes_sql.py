"""DuckDB SQL stating what the quote jobs return, over views named like the raw tables.

The lenient rounding is stated through DuckDB's shortest text form of a double
and decimal half-away rounding, an independent route to the same values.  The
strict policy's half-even rounding on the exact binary value has no plain SQL
statement in DuckDB, so strict results are checked against Python instead.
"""

from __future__ import annotations

COUNTED_SQL = """
SELECT ticker, slot, received_at, price, open, high, low, volume, fetch_error
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, slot
    ORDER BY received_at DESC, price DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, volume DESC NULLS LAST, fetch_error DESC NULLS LAST) AS rn
  FROM quote_feed)
WHERE rn = 1
"""


def _away(c: str) -> str:
    return (f"CASE WHEN {c} IS NOT NULL AND NOT isnan({c}) AND abs({c}) < 1e9 "
            f"THEN round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,28)), 4) END")


def _usable(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))"


def _too_large(c: str) -> str:
    return f"({_usable(c)} AND (abs({c}) >= 1e9 OR abs(r_{c}) >= 100000000))"


LENIENT_VALIDATED_SQL = f"""
WITH counted AS ({COUNTED_SQL}),
listed AS (SELECT c.*, t.position FROM counted c LEFT JOIN ticker_list t ON c.ticker = t.ticker),
rounded AS (
  SELECT *, {_away('price')} AS r_price, {_away('open')} AS r_open, {_away('high')} AS r_high,
         {_away('low')} AS r_low,
         CASE WHEN {_usable('volume')} THEN CAST(round(volume) AS BIGINT) END AS r_volume
  FROM listed)
SELECT *,
  CASE WHEN fetch_error IS NOT NULL THEN fetch_error
       WHEN position IS NULL THEN 'unknown ticker'
       WHEN length(ticker) > 10 THEN 'ticker too long'
       WHEN price IS NULL THEN 'missing price'
       WHEN isnan(price) THEN 'NaN price'
       WHEN {_too_large('price')} OR {_too_large('open')} OR {_too_large('high')} OR {_too_large('low')}
            THEN 'value too large'
  END AS reason
FROM rounded
"""

HISTORY_SELECT = """
SELECT CAST(epoch(slot) AS BIGINT) * 10000000 + position AS id, ticker,
       CAST(r_price AS DECIMAL(12,4)) AS price, CAST(r_open AS DECIMAL(12,4)) AS open,
       CAST(r_high AS DECIMAL(12,4)) AS high, CAST(r_low AS DECIMAL(12,4)) AS low,
       r_volume AS volume, timezone('UTC', slot) AS collected_at
"""

QUOTES_LENIENT_SQL = f"WITH j AS ({LENIENT_VALIDATED_SQL}) {HISTORY_SELECT} FROM j WHERE reason IS NULL"

QUOTE_REJECTS_SQL = f"WITH j AS ({LENIENT_VALIDATED_SQL}) SELECT ticker, slot, reason FROM j WHERE reason IS NOT NULL"

QUOTE_BATCH_OUTCOME_SQL = f"""
WITH j AS ({LENIENT_VALIDATED_SQL})
SELECT timezone('UTC', slot) AS collected_at,
       COUNT(*) FILTER (WHERE reason IS NULL) AS accepted_count,
       COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected_count,
       COUNT(*) FILTER (WHERE reason IS NOT NULL) > 0 AS failed,
       string_agg(ticker || ': ' || reason, '; ' ORDER BY ticker) FILTER (WHERE reason IS NOT NULL) AS message
FROM j GROUP BY slot
"""

STAMP_COLLECTED_AT_SQL = """
SELECT ticker, slot, timezone('UTC', slot) AS collected_at FROM (SELECT DISTINCT ticker, slot FROM quote_feed)
"""

ASSIGN_QUOTE_ID_SQL = """
SELECT p.ticker, p.slot, CAST(epoch(p.slot) AS BIGINT) * 10000000 + t.position AS id
FROM (SELECT DISTINCT ticker, slot FROM quote_feed) p JOIN ticker_list t ON p.ticker = t.ticker
"""

TRUNCATE_VOLUME_SQL = """
SELECT ticker, slot, received_at, volume,
       CAST(trunc(volume) AS BIGINT) AS volume_truncated, CAST(round(volume) AS BIGINT) AS volume_rounded
FROM quote_feed WHERE volume IS NOT NULL AND NOT isnan(volume)
"""

CLUSTER_QUOTES_SQL = f"SELECT * FROM ({QUOTES_LENIENT_SQL}) ORDER BY ticker, collected_at DESC"

QUOTE_TICKER_WINDOW_SQL = f"""
WITH h AS ({QUOTES_LENIENT_SQL}),
t AS (SELECT ticker FROM ticker_list WHERE position = 0),
m AS (SELECT max(collected_at) AS newest FROM h WHERE ticker = (SELECT ticker FROM t))
SELECT h.* FROM h, m
WHERE h.ticker = (SELECT ticker FROM t)
  AND h.collected_at BETWEEN m.newest - INTERVAL 7 DAY AND m.newest
ORDER BY h.collected_at DESC
"""

QUOTE_CAPTURE_SQL = f"""
WITH quote_feed AS (SELECT ticker, requested_at AS slot, requested_at AS received_at, last_price AS price, open, day_high AS high,
                           day_low AS low, last_volume AS volume, error AS fetch_error FROM provider_log)
SELECT * FROM ({QUOTES_LENIENT_SQL})
"""

QUOTE_DAILY_BARS_SQL = f"""
WITH h AS ({QUOTE_CAPTURE_SQL})
SELECT ticker, CAST(timezone('UTC', collected_at) AS DATE) AS day, arg_min(price, collected_at) AS first_price,
       max(price) AS high_price, min(price) AS low_price, arg_max(price, collected_at) AS last_price,
       arg_max(volume, collected_at) FILTER (WHERE volume IS NOT NULL) AS volume, count(*) AS quote_count
FROM h GROUP BY ALL
"""
