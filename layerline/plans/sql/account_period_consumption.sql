-- Per account and period it held a meter: opening and closing index and the consumption between them.
WITH extracts AS (
    SELECT trim(meter_serial) AS meter_serial, extracted_at, raw_data, nullif(trim(account_ref), '') AS account_ref
    FROM meters WHERE trim(meter_serial) <> ''
), one AS (
    SELECT * FROM extracts
    QUALIFY row_number() OVER (PARTITION BY meter_serial, extracted_at ORDER BY raw_data DESC NULLS LAST, account_ref DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM one
    WINDOW w AS (PARTITION BY meter_serial ORDER BY extracted_at)
    QUALIFY row_number() OVER w = 1 OR account_ref IS DISTINCT FROM lag(account_ref) OVER w
), periods AS (
    SELECT meter_serial, account_ref, extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to, row_number() OVER w = 1 AS is_first
    FROM changes WINDOW w AS (PARTITION BY meter_serial ORDER BY extracted_at)
), readings AS (
    SELECT meter_serial, timestamp_utc, index_value FROM {consolidated_meter_telemetry} t WHERE index_value IS NOT NULL
), opened AS (
    SELECT p.*, (SELECT max(timestamp_utc) FROM readings r WHERE r.meter_serial = p.meter_serial AND r.timestamp_utc <= p.valid_from) AS opened_at
    FROM periods p WHERE account_ref IS NOT NULL
), spans AS (
    SELECT o.meter_serial, o.valid_from, arg_min(r.index_value, r.timestamp_utc) AS opening_index, arg_max(r.index_value, r.timestamp_utc) AS closing_index
    FROM opened o JOIN readings r ON r.meter_serial = o.meter_serial AND (o.valid_to IS NULL OR r.timestamp_utc <= o.valid_to)
         AND (o.is_first OR o.opened_at IS NULL OR r.timestamp_utc >= o.opened_at)
    GROUP BY 1, 2
)
SELECT o.meter_serial, o.account_ref, o.valid_from, o.valid_to, s.opening_index, s.closing_index, s.closing_index - s.opening_index AS consumption
FROM opened o LEFT JOIN spans s USING (meter_serial, valid_from)
