"""What several jobs return, stated as plain SQL (DuckDB dialect).

The tables are views under their own names. The statements restate each
job's definition in the most direct form (one window over a whole
product-day, one GROUP BY per run date) and serve as an independent check
of the distributed plans. Run date: 2026-03-20 00:00:00; lake hours
2026/03/10/00 .. 2026/03/12/23.
"""

# Prepared readings: strict time, non-null product, unit-named measurement
# first, NaN as null.
PREPARED_READINGS_SQL = """
SELECT seq, event_time, product_id, thickness, strftime(event_time, '%Y-%m-%d') AS date_key
FROM (
  SELECT seq,
         CASE WHEN regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time,
         product_id,
         CASE WHEN isnan(coalesce(thickness_um, thickness)) THEN NULL
              ELSE coalesce(thickness_um, thickness) END AS thickness
  FROM readings
) r
WHERE event_time IS NOT NULL AND product_id IS NOT NULL
"""

# Published baselines decoded from the NDJSON lines: objects with string
# product_id and date_key; numbers (or numeric strings) as doubles, NaN null.
def _num(field: str) -> str:
    x = f"try_cast(json_extract_string(j, '$.{field}') AS DOUBLE)"
    return f"CASE WHEN isnan({x}) OR isinf({x}) THEN NULL ELSE {x} END AS {field}"


BASELINE_SCAN_SQL = f"""
SELECT line_id, json_extract_string(j, '$.product_id') AS product_id,
       json_extract_string(j, '$.date_key') AS date_key,
       {_num('mean')}, {_num('std_dev')}, {_num('ucl_i_d')}, {_num('lcl_i_d')}, {_num('ucl_d')}, {_num('lcl_d')}
FROM (
  SELECT line_id, CASE WHEN json_valid(fixed) AND json_type(fixed::JSON) = 'OBJECT' THEN fixed::JSON END AS j
  FROM (SELECT line_id,
               regexp_replace(line, '([:\\[,]\\s*)-?(?:NaN|Infinity)(\\s*[,}}\\]])', '\\1null\\2', 'g') AS fixed
        FROM limit_lines)
) t
WHERE j IS NOT NULL
  AND json_type(j, '$.product_id') = 'VARCHAR' AND json_type(j, '$.date_key') = 'VARCHAR'
"""

SEQUENCED_SQL = f"""
SELECT seq, date_key, product_id, event_time, thickness,
       row_number() OVER w AS row_num,
       avg(thickness) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS moving_avg
FROM ({PREPARED_READINGS_SQL}) p
WINDOW w AS (PARTITION BY date_key, product_id ORDER BY event_time, seq)
"""

JOINED_SQL = f"""
SELECT s.seq, s.date_key, s.product_id, s.event_time, s.thickness, s.row_num, s.moving_avg,
       b.ucl_i_d, b.lcl_i_d, b.ucl_d, b.lcl_d
FROM ({SEQUENCED_SQL}) s JOIN ({BASELINE_SCAN_SQL}) b
  ON s.date_key = b.date_key AND s.product_id = b.product_id
"""


def judged_sql(joined: str) -> str:
    return f"""
SELECT CASE WHEN row_num % 5 = 0 THEN
            CASE WHEN moving_avg > ucl_d OR moving_avg < lcl_d THEN 'Confirmed' ELSE 'Normal' END
       ELSE CASE WHEN thickness > ucl_i_d OR thickness < lcl_i_d THEN 'Provisional' ELSE 'Normal' END
       END AS AnomalyType,
       event_time AS TargetTime,
       CASE WHEN row_num % 5 = 0 THEN moving_avg ELSE thickness END AS MeasuredValue,
       CASE WHEN row_num % 5 = 0 THEN ucl_d ELSE ucl_i_d END AS UpperLimit,
       CASE WHEN row_num % 5 = 0 THEN lcl_d ELSE lcl_i_d END AS LowerLimit,
       date_key AS BaselineRef, product_id AS ProductId
FROM ({joined}) j
"""


JUDGED_READINGS_SQL = judged_sql(JOINED_SQL)
DETECT_ANOMALIES_SQL = f"SELECT * FROM ({JUDGED_READINGS_SQL}) WHERE AnomalyType <> 'Normal'"


def _r4(x: str) -> str:
    return f"sign({x}) * floor(abs({x}) * 10000 + 0.5) / 10000"


def baseline_rows_sql(stats: str, date_key: str) -> str:
    """Published rows from ``stats(product_id, mu, sigma)``."""
    c = "(CASE WHEN coalesce(sigma, 0) > 0 THEN sigma ELSE 1e-6 END)"
    return f"""
SELECT product_id, {date_key} AS date_key,
       {_r4('mu')} AS mean, {_r4('coalesce(sigma, 0)')} AS std_dev,
       {_r4(f'mu + 3 * {c}')} AS ucl_i_d, {_r4(f'mu - 3 * {c}')} AS lcl_i_d,
       {_r4(f'mu + 3 * ({c} / sqrt(5))')} AS ucl_d, {_r4(f'mu - 3 * ({c} / sqrt(5))')} AS lcl_d
FROM ({stats}) s
"""


_MEAN = "CAST(sum(CAST(thickness AS DECIMAL(38,6))) AS DOUBLE) / count(thickness)"

LOOKBACK_FILTER_SQL = f"""
SELECT seq, event_time, product_id, thickness, date_key FROM ({PREPARED_READINGS_SQL}) p
WHERE event_time >= TIMESTAMP '2026-03-17 00:00:00' AND event_time < TIMESTAMP '2026-03-20 00:00:00'
"""

PRODUCT_STATS_SQL = f"""
SELECT product_id, {_MEAN} AS mu, stddev_samp(thickness) AS sigma, count(*) AS count
FROM ({LOOKBACK_FILTER_SQL}) w GROUP BY product_id
"""

SIGMA_GUARD_SQL = f"""
SELECT product_id, coalesce(sigma, 0) AS std_dev,
       CASE WHEN coalesce(sigma, 0) > 0 THEN sigma ELSE 1e-6 END AS calc_sigma
FROM ({PRODUCT_STATS_SQL}) s
"""

INDIVIDUALS_LIMITS_SQL = f"""
SELECT product_id, mu, mu + 3 * c AS ucl_i_d, mu - 3 * c AS lcl_i_d
FROM (SELECT product_id, mu, CASE WHEN coalesce(sigma, 0) > 0 THEN sigma ELSE 1e-6 END AS c
      FROM ({PRODUCT_STATS_SQL}) s)
"""

XBAR_LIMITS_SQL = f"""
SELECT product_id, mu, mu + 3 * (c / sqrt(5)) AS ucl_d, mu - 3 * (c / sqrt(5)) AS lcl_d
FROM (SELECT product_id, mu, CASE WHEN coalesce(sigma, 0) > 0 THEN sigma ELSE 1e-6 END AS c
      FROM ({PRODUCT_STATS_SQL}) s)
"""

BASELINE_RECORD_SQL = baseline_rows_sql(PRODUCT_STATS_SQL, "'2026-03-20'")
DAILY_BASELINES_SQL = BASELINE_RECORD_SQL

# Every date present, each with the readings of the three days before it.
BACKFILL_BASELINES_SQL = f"""
WITH p AS ({PREPARED_READINGS_SQL}),
days AS (SELECT DISTINCT CAST(event_time AS DATE) AS d FROM p),
stats AS (
  SELECT strftime(days.d, '%Y-%m-%d') AS run_day, p.product_id,
         {_MEAN.replace('thickness', 'p.thickness')} AS mu, stddev_samp(p.thickness) AS sigma
  FROM days JOIN p
    ON p.event_time >= CAST(days.d AS TIMESTAMP) - INTERVAL 72 HOUR AND p.event_time < CAST(days.d AS TIMESTAMP)
  GROUP BY days.d, p.product_id
)
SELECT date_key, product_id, mean, std_dev, ucl_i_d, lcl_i_d, ucl_d, lcl_d
FROM ({baseline_rows_sql('stats', 'run_day')}) b
"""
BASELINE_WRITE_SQL = BACKFILL_BASELINES_SQL

ALERTS_FROM_LAKE_SQL = f"""
SELECT * FROM ({judged_sql(f'''
  SELECT s.seq, s.date_key, s.product_id, s.event_time, s.thickness, s.row_num, s.moving_avg,
         b.ucl_i_d, b.lcl_i_d, b.ucl_d, b.lcl_d
  FROM ({SEQUENCED_SQL}) s JOIN ({BACKFILL_BASELINES_SQL}) b
    ON s.date_key = b.date_key AND s.product_id = b.product_id''')})
WHERE AnomalyType <> 'Normal'
"""

DAILY_SPC_CYCLE_SQL = f"""
SELECT * FROM ({judged_sql(f'''
  SELECT s.seq, s.date_key, s.product_id, s.event_time, s.thickness, s.row_num, s.moving_avg,
         b.ucl_i_d, b.lcl_i_d, b.ucl_d, b.lcl_d
  FROM ({SEQUENCED_SQL}) s JOIN ({DAILY_BASELINES_SQL}) b
    ON s.date_key = b.date_key AND s.product_id = b.product_id''')})
WHERE AnomalyType <> 'Normal'
"""

EVENT_TIME_PARSE_SQL = """
SELECT seq, timestamp,
       CASE WHEN regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
            THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
FROM readings
"""

NAN_TO_NULL_SQL = """
SELECT seq, timestamp, machine_id, product_id,
       CASE WHEN isnan(md_length_m) THEN NULL ELSE md_length_m END AS md_length_m, td_position_mm,
       CASE WHEN isnan(thickness_um) THEN NULL ELSE thickness_um END AS thickness_um,
       CASE WHEN isnan(thickness) THEN NULL ELSE thickness END AS thickness,
       CASE WHEN isnan(line_speed_m_min) THEN NULL ELSE line_speed_m_min END AS line_speed_m_min,
       CASE WHEN isnan(line_speed) THEN NULL ELSE line_speed END AS line_speed, datehour
FROM readings
"""

READING_QUALITY_SQL = """
SELECT strftime(t, '%Y-%m-%d') AS date_key, product_id, count(*) AS readings,
       count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS null_thickness,
       count(*) FILTER (WHERE thickness_um IS NOT NULL AND NOT isnan(thickness_um)
                         AND thickness IS NOT NULL AND NOT isnan(thickness) AND thickness_um <> thickness) AS conflicts,
       count(*) - count(DISTINCT seq) AS copies
FROM (SELECT *, coalesce(thickness_um, thickness) AS v,
             CASE WHEN regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                  THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t
      FROM readings) r
WHERE t IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2
"""

UNJUDGED_READINGS_SQL = f"""
SELECT date_key, product_id, count(*) AS readings
FROM ({PREPARED_READINGS_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM ({BASELINE_SCAN_SQL}) b WHERE b.date_key = p.date_key AND b.product_id = p.product_id)
GROUP BY 1, 2
"""

ALERT_SUMMARY_SQL = f"""
SELECT BaselineRef, ProductId, AnomalyType, count(*) AS alerts,
       count(*) FILTER (WHERE MeasuredValue > UpperLimit) AS above,
       count(*) FILTER (WHERE MeasuredValue < LowerLimit) AS below,
       min(TargetTime) AS first_alert, max(TargetTime) AS last_alert
FROM ({DETECT_ANOMALIES_SQL}) a GROUP BY 1, 2, 3
"""

XBAR_SUBGROUPS_SQL = f"""
SELECT date_key, product_id, (row_num - 1) // 5 + 1 AS subgroup, avg(thickness) AS subgroup_mean,
       count(thickness) AS "values", min(event_time) AS first_time, max(event_time) AS last_time
FROM ({SEQUENCED_SQL}) s GROUP BY 1, 2, 3 HAVING count(*) = 5
"""

HIDDEN_SPIKES_SQL = f"""
SELECT product_id AS ProductId, date_key AS BaselineRef, event_time AS TargetTime, row_num, thickness,
       ucl_i_d, lcl_i_d, moving_avg
FROM ({JOINED_SQL}) j
WHERE row_num % 5 = 0 AND (thickness > ucl_i_d OR thickness < lcl_i_d)
  AND (moving_avg IS NULL OR (moving_avg >= lcl_d AND moving_avg <= ucl_d))
"""

XBAR_RULE_SQL = f"""
SELECT seq, date_key, product_id, event_time, row_num, moving_avg, ucl_d, lcl_d,
       CASE WHEN moving_avg > ucl_d OR moving_avg < lcl_d THEN 'Confirmed' ELSE 'Normal' END AS AnomalyType
FROM ({JOINED_SQL}) j WHERE row_num % 5 = 0
"""

INDIVIDUALS_RULE_SQL = f"""
SELECT seq, date_key, product_id, event_time, row_num, thickness, ucl_i_d, lcl_i_d,
       CASE WHEN thickness > ucl_i_d OR thickness < lcl_i_d THEN 'Provisional' ELSE 'Normal' END AS AnomalyType
FROM ({JOINED_SQL}) j WHERE row_num % 5 <> 0
"""

READING_SEQUENCE_SQL = f"SELECT seq, date_key, product_id, event_time, thickness, row_num FROM ({SEQUENCED_SQL})"

DEDUP_STREAM_RECORDS_SQL = """
SELECT seq, arrived_at, partition_key, datehour, data FROM (
  SELECT *, row_number() OVER (PARTITION BY partition_key, data ORDER BY seq) AS k FROM stream_records
) WHERE k = 1
"""

CSV_HEADER_GROUPS_SQL = """
WITH h AS (SELECT file_name, text AS header FROM csv_lines WHERE line_no = 1),
n AS (SELECT file_name, count(*) AS n FROM csv_lines WHERE line_no >= 2 AND trim(text) <> '' GROUP BY 1)
SELECT header, string_split(header, ',') AS columns, count(*) AS files,
       CAST(coalesce(sum(n.n), 0) AS BIGINT) AS rows, min(h.file_name) AS first_file
FROM h LEFT JOIN n USING (file_name) GROUP BY header
"""

ORACLE_SQL = {
    "reading_prepare": PREPARED_READINGS_SQL,
    "event_time_parse": EVENT_TIME_PARSE_SQL,
    "nan_to_null": NAN_TO_NULL_SQL,
    "lookback_filter": LOOKBACK_FILTER_SQL,
    "product_stats": PRODUCT_STATS_SQL,
    "sigma_guard": SIGMA_GUARD_SQL,
    "individuals_limits": INDIVIDUALS_LIMITS_SQL,
    "xbar_limits": XBAR_LIMITS_SQL,
    "baseline_record": BASELINE_RECORD_SQL,
    "daily_baselines": DAILY_BASELINES_SQL,
    "backfill_baselines": BACKFILL_BASELINES_SQL,
    "baseline_write": BASELINE_WRITE_SQL,
    "reading_sequence": READING_SEQUENCE_SQL,
    "moving_average": SEQUENCED_SQL,
    "baseline_join": JOINED_SQL,
    "xbar_rule": XBAR_RULE_SQL,
    "individuals_rule": INDIVIDUALS_RULE_SQL,
    "judged_readings": JUDGED_READINGS_SQL,
    "alert_filter": DETECT_ANOMALIES_SQL,
    "detect_anomalies": DETECT_ANOMALIES_SQL,
    "alert_sink": DETECT_ANOMALIES_SQL,
    "alerts_from_lake": ALERTS_FROM_LAKE_SQL,
    "daily_spc_cycle": DAILY_SPC_CYCLE_SQL,
    "alert_summary": ALERT_SUMMARY_SQL,
    "hidden_spikes": HIDDEN_SPIKES_SQL,
    "xbar_subgroups": XBAR_SUBGROUPS_SQL,
    "unjudged_readings": UNJUDGED_READINGS_SQL,
    "reading_quality": READING_QUALITY_SQL,
    "dedup_stream_records": DEDUP_STREAM_RECORDS_SQL,
}

# Input-stream records: JSON objects only; numbers or numeric strings for
# the measurement, the unit-named key winning when present and not null.
def _rec_num(key: str) -> str:
    x = f"""try_cast(json_extract_string(j, '$."{key}"') AS DOUBLE)"""
    return f"CASE WHEN isnan({x}) OR isinf({x}) THEN NULL ELSE {x} END"


def _rec_present(key: str) -> str:
    return f"""coalesce(json_type(j, '$."{key}"') NOT IN ('NULL'), false)"""


def _rec_pick(first: str, second: str) -> str:
    return f"CASE WHEN {_rec_present(first)} THEN {_rec_num(first)} ELSE {_rec_num(second)} END"


STREAM_OBJECTS_SQL = """
SELECT seq, datehour, j FROM (
  SELECT seq, datehour,
         CASE WHEN json_valid(fixed) AND json_type(fixed::JSON) = 'OBJECT' THEN fixed::JSON END AS j
  FROM (SELECT seq, datehour,
               regexp_replace(data, '([:\\[,]\\s*)-?(?:NaN|Infinity)(\\s*[,}\\]])', '\\1null\\2', 'g') AS fixed
        FROM stream_records)
) WHERE j IS NOT NULL
"""

LAKE_SCAN_SQL = f"""
SELECT seq, json_extract_string(j, '$.timestamp') AS timestamp,
       {_rec_pick('thickness (µm)', 'thickness')} AS thickness,
       json_extract_string(j, '$.product_id') AS product_id, datehour
FROM ({STREAM_OBJECTS_SQL}) o
"""

LAKE_HOUR_RANGE_SQL = f"SELECT * FROM ({LAKE_SCAN_SQL}) WHERE datehour BETWEEN '2026/03/10/00' AND '2026/03/12/23'"

READING_STREAM_SQL = f"""
SELECT seq, event_time, machine_id, product_id, md_length, td_position, thickness, line_speed FROM (
  SELECT seq,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.timestamp'), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN try_strptime(json_extract_string(j, '$.timestamp'), '%Y-%m-%d %H:%M:%S') END AS event_time,
         json_extract_string(j, '$.machine_id') AS machine_id,
         json_extract_string(j, '$.product_id') AS product_id,
         {_rec_num('md_length (m)')} AS md_length,
         CAST({_rec_num('td_position (mm)')} AS INTEGER) AS td_position,
         {_rec_pick('thickness (µm)', 'thickness')} AS thickness,
         {_rec_pick('line_speed (m/min)', 'line_speed')} AS line_speed
  FROM ({STREAM_OBJECTS_SQL}) o
) WHERE event_time IS NOT NULL
"""

REPLAY_STREAM_DETECTION_SQL = f"""
SELECT * FROM ({judged_sql(f'''
  SELECT s.seq, s.date_key, s.product_id, s.event_time, s.thickness, s.row_num, s.moving_avg,
         b.ucl_i_d, b.lcl_i_d, b.ucl_d, b.lcl_d
  FROM (SELECT seq, date_key, product_id, event_time, thickness,
               row_number() OVER w AS row_num,
               avg(thickness) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS moving_avg
        FROM (SELECT seq, event_time, product_id, thickness, strftime(event_time, '%Y-%m-%d') AS date_key
              FROM ({READING_STREAM_SQL}) r WHERE product_id IS NOT NULL) p
        WINDOW w AS (PARTITION BY date_key, product_id ORDER BY event_time, seq)) s
  JOIN ({BASELINE_SCAN_SQL}) b ON s.date_key = b.date_key AND s.product_id = b.product_id''')})
WHERE AnomalyType <> 'Normal'
"""

RAW_LAKE_BASELINES_SQL = baseline_rows_sql(f"""
  SELECT product_id, {_MEAN} AS mu, stddev_samp(thickness) AS sigma FROM (
    SELECT product_id, thickness,
           CASE WHEN regexp_full_match(timestamp, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t
    FROM ({LAKE_SCAN_SQL}) l) x
  WHERE product_id IS NOT NULL AND t >= TIMESTAMP '2026-03-17 00:00:00' AND t < TIMESTAMP '2026-03-20 00:00:00'
  GROUP BY product_id""", "'2026-03-20'")

ORACLE_SQL.update({
    "lake_scan": LAKE_SCAN_SQL,
    "lake_hour_range": LAKE_HOUR_RANGE_SQL,
    "reading_stream": READING_STREAM_SQL,
    "replay_stream_detection": REPLAY_STREAM_DETECTION_SQL,
    "raw_lake_baselines": RAW_LAKE_BASELINES_SQL,
})

# Per record: the first of five attempts without a scripted fault delivers it.
BATCHED_DELIVERY_SQL = """
WITH f AS (SELECT DISTINCT seq, attempt, error_code FROM send_faults WHERE attempt BETWEEN 1 AND 5),
firsts AS (
  SELECT s.seq, min(a.attempt) AS ok_at
  FROM stream_records s CROSS JOIN (SELECT range AS attempt FROM range(1, 6)) a
  WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.seq = s.seq AND f.attempt = a.attempt)
  GROUP BY s.seq
)
SELECT s.seq,
       CASE WHEN ok_at IS NULL THEN 'failed' ELSE 'delivered' END AS status,
       CAST(coalesce(ok_at, 5) AS INTEGER) AS attempts,
       f.error_code AS last_error
FROM stream_records s LEFT JOIN firsts USING (seq)
LEFT JOIN f ON f.seq = s.seq AND f.attempt = coalesce(ok_at - 1, 5)
"""

DECODE_REJECTS_SQL = f"""
SELECT reason, count(*) AS records FROM (
  SELECT CASE
           WHEN NOT json_valid(fixed) THEN 'not_json'
           WHEN json_type(fixed::JSON) <> 'OBJECT' THEN 'not_object'
           WHEN NOT coalesce(regexp_full_match(json_extract_string(fixed::JSON, '$.timestamp'),
                                               '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}'), false)
                OR try_strptime(json_extract_string(fixed::JSON, '$.timestamp'), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
           WHEN json_extract_string(fixed::JSON, '$.product_id') IS NULL THEN 'no_product'
         END AS reason
  FROM (SELECT regexp_replace(data, '([:\\[,]\\s*)-?(?:NaN|Infinity)(\\s*[,}}\\]])', '\\1null\\2', 'g') AS fixed
        FROM stream_records)
) WHERE reason IS NOT NULL GROUP BY reason
"""

ORACLE_SQL.update({
    "batched_delivery": BATCHED_DELIVERY_SQL,
    "decode_rejects": DECODE_REJECTS_SQL,
})

BASELINE_AUDIT_SQL = f"""
SELECT p.line_id, p.date_key, p.product_id, c.product_id IS NOT NULL AS computed_found,
       CASE WHEN c.product_id IS NOT NULL THEN
         greatest(abs(p.mean - c.mean), abs(p.std_dev - c.std_dev), abs(p.ucl_i_d - c.ucl_i_d),
                  abs(p.lcl_i_d - c.lcl_i_d), abs(p.ucl_d - c.ucl_d), abs(p.lcl_d - c.lcl_d)) END AS max_abs_diff,
       CASE WHEN c.product_id IS NULL THEN 'missing'
            WHEN greatest(abs(p.mean - c.mean), abs(p.std_dev - c.std_dev), abs(p.ucl_i_d - c.ucl_i_d),
                          abs(p.lcl_i_d - c.lcl_i_d), abs(p.ucl_d - c.ucl_d), abs(p.lcl_d - c.lcl_d)) IS NULL
              OR greatest(abs(p.mean - c.mean), abs(p.std_dev - c.std_dev), abs(p.ucl_i_d - c.ucl_i_d),
                          abs(p.lcl_i_d - c.lcl_i_d), abs(p.ucl_d - c.ucl_d), abs(p.lcl_d - c.lcl_d)) <= 0.0001 THEN 'match'
            ELSE 'differs' END AS status
FROM ({BASELINE_SCAN_SQL}) p
LEFT JOIN ({BACKFILL_BASELINES_SQL}) c ON p.date_key = c.date_key AND p.product_id = c.product_id
"""

ORACLE_SQL.update({
    "baseline_scan": BASELINE_SCAN_SQL,
    "baseline_audit": BASELINE_AUDIT_SQL,
})

# Alert envelopes: one row per record, decoded base64 → UTF-8 → JSON object.
ENVELOPE_DECODE_SQL = r"""
WITH rec AS (
  SELECT envelope_id, CAST(generate_subscripts(Records, 1) AS INTEGER) AS record_index, unnest(Records) AS r
  FROM alert_envelopes
), cleaned AS (
  SELECT envelope_id, record_index, r.kinesis.sequenceNumber AS sequence_number,
         regexp_replace(r.kinesis.data, '[\r\n]', '', 'g') AS b64
  FROM rec
), decoded AS (
  SELECT *, CASE WHEN regexp_full_match(b64, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                 THEN from_base64(b64) END AS bytes
  FROM cleaned
), texts AS (
  SELECT *, try(decode(bytes)) AS txt FROM decoded
), judged AS (
  SELECT *, regexp_replace(txt, '([:\[,]\s*)-?(?:NaN|Infinity)(\s*[,}\]])', '\1null\2', 'g') AS fixed FROM texts
)
SELECT envelope_id, record_index, sequence_number,
       CASE WHEN bytes IS NULL THEN 'bad_base64'
            WHEN txt IS NULL THEN 'bad_utf8'
            WHEN coalesce(json_type(try_cast(fixed AS JSON)), '') <> 'OBJECT' THEN 'bad_json'
            ELSE 'ok' END AS status,
       CASE WHEN bytes IS NOT NULL AND txt IS NOT NULL AND json_type(try_cast(fixed AS JSON)) = 'OBJECT'
            THEN txt END AS payload
FROM judged
"""


def _alert_text(key: str) -> str:
    return f"coalesce(CASE WHEN json_type(j, '$.{key}') <> 'NULL' THEN json_extract_string(j, '$.{key}') END, 'unknown') AS {key}"


_NUMERIC_JSON = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')"


def _alert_number(key: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{key}') IS NULL THEN 0.0 "
            f"WHEN json_type(j, '$.{key}') IN {_NUMERIC_JSON} THEN CAST(json_extract(j, '$.{key}') AS DOUBLE) END AS {key}")


def _alert_usable() -> str:
    keys = ["MeasuredValue", "UpperLimit", "LowerLimit"]
    return " AND ".join(f"(json_type(j, '$.{k}') IS NULL OR json_type(j, '$.{k}') IN {_NUMERIC_JSON})" for k in keys)


ALERT_DEFAULTS_SQL = f"""
SELECT envelope_id, record_index, {_alert_text('AnomalyType')}, {_alert_text('TargetTime')},
       {_alert_number('MeasuredValue')}, {_alert_number('UpperLimit')}, {_alert_number('LowerLimit')},
       {_alert_text('BaselineRef')}, {_alert_text('ProductId')}
FROM (SELECT envelope_id, record_index,
             regexp_replace(payload, '([:\\[,]\\s*)-?(?:NaN|Infinity)(\\s*[,}}\\]])', '\\1null\\2', 'g')::JSON AS j
      FROM ({ENVELOPE_DECODE_SQL}) d WHERE status = 'ok') p
WHERE {_alert_usable()}
"""


def _two(x: str) -> str:
    return f"printf('%.2f', round({x}::varchar::decimal(28, 10), 2)::double)"


BREACH_DIRECTION_SQL = f"""
SELECT envelope_id, record_index,
       CASE WHEN MeasuredValue > UpperLimit THEN 'above' WHEN MeasuredValue < LowerLimit THEN 'below' ELSE 'inside' END AS direction,
       {_two('MeasuredValue')} AS shown_value,
       CASE WHEN MeasuredValue > UpperLimit THEN {_two('UpperLimit')}
            WHEN MeasuredValue < LowerLimit THEN {_two('LowerLimit')} END AS shown_limit
FROM ({ALERT_DEFAULTS_SQL}) a
"""

ALERT_SUBJECT_SQL = f"""
SELECT envelope_id, record_index, ProductId, '[SPC alert] Product ' || ProductId AS subject FROM ({ALERT_DEFAULTS_SQL}) a
"""

ORACLE_SQL.update({
    "envelope_decode": ENVELOPE_DECODE_SQL,
    "alert_defaults": ALERT_DEFAULTS_SQL,
    "breach_direction": BREACH_DIRECTION_SQL,
    "alert_subject": ALERT_SUBJECT_SQL,
})

ORACLE_SQL.update({"csv_header_groups": CSV_HEADER_GROUPS_SQL})

_DIRECTION = "CASE WHEN MeasuredValue > UpperLimit THEN 'above' WHEN MeasuredValue < LowerLimit THEN 'below' ELSE 'inside' END"

_MESSAGE = f"""concat_ws(chr(10),
    'Control chart alert',
    'Type: ' || AnomalyType,
    'Detail: ' || CASE WHEN MeasuredValue > UpperLimit
                       THEN {_two('MeasuredValue')} || ' is above the limit of ' || {_two('UpperLimit')}
                       WHEN MeasuredValue < LowerLimit
                       THEN {_two('MeasuredValue')} || ' is below the limit of ' || {_two('LowerLimit')}
                       ELSE 'in range, yet it was flagged' END,
    'Product: ' || ProductId,
    'Time: ' || TargetTime,
    'Value: ' || {_two('MeasuredValue')},
    'Upper limit: ' || {_two('UpperLimit')},
    'Lower limit: ' || {_two('LowerLimit')},
    'Baseline date: ' || BaselineRef,
    'Sent at: 2026-04-13 09:00:00')"""

ALERT_MESSAGE_SQL = f"SELECT envelope_id, record_index, {_MESSAGE} AS message FROM ({ALERT_DEFAULTS_SQL}) a"

NOTIFY_ALERTS_SQL = f"""
SELECT envelope_id, record_index, ProductId AS product_id, AnomalyType AS anomaly_type, {_DIRECTION} AS direction,
       MeasuredValue AS measured_value, UpperLimit AS upper_limit, LowerLimit AS lower_limit,
       '[SPC alert] Product ' || ProductId AS subject, {_MESSAGE} AS message
FROM ({ALERT_DEFAULTS_SQL}) a
"""

NOTIFICATION_SINK_SQL = f"SELECT envelope_id, record_index, 'sent' AS status FROM ({ALERT_DEFAULTS_SQL}) a"

ORACLE_SQL.update({
    "alert_message": ALERT_MESSAGE_SQL,
    "notify_alerts": NOTIFY_ALERTS_SQL,
    "notification_sink": NOTIFICATION_SINK_SQL,
})
