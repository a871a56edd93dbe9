-- Accepted metric messages (one row per distinct source position), in DuckDB SQL.
-- SQL restatement of the ingest rules, used to test the Spark job:
-- strict JSON object, 13 fields present, typed, in range, event time within
-- [ingest - 25200 s, ingest + 300 s], known cell.
WITH msg AS (
    SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, payload FROM metric_messages
), txt AS (
    SELECT *, TRY(decode(payload)) AS t FROM msg
), js AS (
    SELECT kafka_partition, kafka_offset, kafka_ts,
           CASE WHEN t IS NOT NULL AND json_valid(t)
                     AND NOT regexp_matches(t, '(^|[\[:,])\s*-?(NaN|Infinity)\s*([,\]}]|$)')
                     AND left(trim(t), 1) = '{' AND right(trim(t), 1) = '}'
                THEN t::JSON END AS j
    FROM txt
), f AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, j,
           json_type(j, '$.timestamp') AS t_ts, json_extract_string(j, '$.timestamp') AS s_ts,
           json_type(j, '$.site_id') AS t_site, json_extract_string(j, '$.site_id') AS s_site,
           json_type(j, '$.cell_id') AS t_cell, json_extract_string(j, '$.cell_id') AS s_cell,
           json_type(j, '$.region') AS t_region, json_extract_string(j, '$.region') AS s_region,
           json_type(j, '$.technology') AS t_tech, json_extract_string(j, '$.technology') AS s_tech,
           json_type(j, '$.active_users') AS t_users, json_extract_string(j, '$.active_users') AS s_users,
           json_type(j, '$.throughput_mbps') AS t_thr, json_extract_string(j, '$.throughput_mbps') AS s_thr,
           json_type(j, '$.latency_ms') AS t_lat, json_extract_string(j, '$.latency_ms') AS s_lat,
           json_type(j, '$.packet_loss_pct') AS t_loss, json_extract_string(j, '$.packet_loss_pct') AS s_loss,
           json_type(j, '$.signal_strength_dbm') AS t_sig, json_extract_string(j, '$.signal_strength_dbm') AS s_sig,
           json_type(j, '$.cpu_usage_pct') AS t_cpu, json_extract_string(j, '$.cpu_usage_pct') AS s_cpu,
           json_type(j, '$.memory_usage_pct') AS t_mem, json_extract_string(j, '$.memory_usage_pct') AS s_mem,
           json_type(j, '$.network_status') AS t_status, json_extract_string(j, '$.network_status') AS s_status
    FROM js WHERE j IS NOT NULL
), typed AS (
    SELECT kafka_partition, kafka_offset, kafka_ts,
           CASE WHEN t_ts = 'VARCHAR' AND regexp_full_match(s_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?([Zz]|[+-][0-9]{2}:[0-9]{2})?')
                THEN CASE WHEN regexp_matches(s_ts, '([Zz]|[+-][0-9]{2}:[0-9]{2})$')
                          THEN timezone('UTC', TRY_CAST(s_ts AS TIMESTAMPTZ))
                          ELSE TRY_CAST(s_ts AS TIMESTAMP) END
                WHEN t_ts IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN make_timestamp(CAST(round(TRY_CAST(s_ts AS DECIMAL(38, 6)) * 1000000) AS BIGINT))
           END AS event_ts,
           CASE WHEN t_site = 'VARCHAR' AND s_site <> '' THEN s_site END AS site_id,
           CASE WHEN t_cell = 'VARCHAR' AND s_cell <> '' THEN s_cell END AS cell_id,
           CASE WHEN t_region = 'VARCHAR' AND s_region <> '' THEN s_region END AS region,
           CASE WHEN t_tech = 'VARCHAR' THEN s_tech END AS technology,
           CASE WHEN t_users IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_users AS HUGEINT)
                WHEN t_users = 'DOUBLE' AND isfinite(TRY_CAST(s_users AS DOUBLE))
                     AND TRY_CAST(s_users AS DOUBLE) = floor(TRY_CAST(s_users AS DOUBLE))
                     AND abs(TRY_CAST(s_users AS DOUBLE)) < 1e15
                THEN CAST(TRY_CAST(s_users AS DOUBLE) AS HUGEINT)
                WHEN t_users = 'VARCHAR' AND regexp_full_match(s_users, '[+-]?[0-9]+') AND length(s_users) <= 20
                THEN TRY_CAST(s_users AS HUGEINT) END AS users,
           CASE WHEN t_thr IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_thr AS DOUBLE)
                WHEN t_thr = 'VARCHAR' AND regexp_full_match(s_thr, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_thr) AS DOUBLE) END AS throughput_mbps,
           CASE WHEN t_lat IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_lat AS DOUBLE)
                WHEN t_lat = 'VARCHAR' AND regexp_full_match(s_lat, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_lat) AS DOUBLE) END AS latency_ms,
           CASE WHEN t_loss IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_loss AS DOUBLE)
                WHEN t_loss = 'VARCHAR' AND regexp_full_match(s_loss, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_loss) AS DOUBLE) END AS packet_loss_pct,
           CASE WHEN t_sig IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_sig AS DOUBLE)
                WHEN t_sig = 'VARCHAR' AND regexp_full_match(s_sig, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_sig) AS DOUBLE) END AS signal_strength_dbm,
           CASE WHEN t_cpu IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_cpu AS DOUBLE)
                WHEN t_cpu = 'VARCHAR' AND regexp_full_match(s_cpu, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_cpu) AS DOUBLE) END AS cpu_usage_pct,
           CASE WHEN t_mem IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_mem AS DOUBLE)
                WHEN t_mem = 'VARCHAR' AND regexp_full_match(s_mem, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_mem) AS DOUBLE) END AS memory_usage_pct,
           CASE WHEN t_status = 'VARCHAR' THEN s_status END AS network_status
    FROM f
), accepted AS (
    SELECT * FROM typed
    WHERE event_ts IS NOT NULL AND site_id IS NOT NULL AND cell_id IS NOT NULL AND region IS NOT NULL
      AND technology IN ('4G', '5G') AND network_status IN ('UP', 'DOWN')
      AND users BETWEEN 0 AND 2147483647
      AND isfinite(throughput_mbps) AND throughput_mbps >= 0
      AND isfinite(latency_ms) AND latency_ms >= 0
      AND isfinite(packet_loss_pct) AND packet_loss_pct BETWEEN 0 AND 100
      AND isfinite(signal_strength_dbm) AND signal_strength_dbm BETWEEN -140 AND 0
      AND isfinite(cpu_usage_pct) AND cpu_usage_pct BETWEEN 0 AND 100
      AND isfinite(memory_usage_pct) AND memory_usage_pct BETWEEN 0 AND 100
      AND epoch_us(timezone('UTC', kafka_ts)) - epoch_us(event_ts) BETWEEN -300000000 AND 25200000000
      AND cell_id IN (SELECT cell_id FROM cells)
)
SELECT cell_id, event_ts, site_id, region, technology, CAST(users AS INTEGER) AS active_users,
       throughput_mbps, latency_ms, packet_loss_pct, signal_strength_dbm, cpu_usage_pct,
       memory_usage_pct, network_status, kafka_partition, kafka_offset, kafka_ts
FROM accepted
