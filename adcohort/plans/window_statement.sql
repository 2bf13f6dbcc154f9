-- Set-based statement of the batch attribution window, for DuckDB.
-- Reads the input tables as views named after them and defines one view per
-- step (valid_events, stored_state, activations, attribution, facts, the three
-- reports) and per job result (named after the job).  Identifier clean-up:
-- null, empty or blank values and the all-zero IDFA (raw or MD5) never match.
-- Used to cross-check the Spark plans.

CREATE OR REPLACE TEMP VIEW msg AS
SELECT event_seq, topic, event_ts, try(decode(value)) AS txt
FROM (SELECT DISTINCT ON (event_seq) * FROM app_events);

CREATE OR REPLACE TEMP VIEW parsed AS
SELECT *,
       CASE WHEN txt IS NOT NULL AND try(json_valid(txt)) AND json_type(txt) = 'OBJECT'
            THEN txt END AS obj
FROM msg;

CREATE OR REPLACE TEMP VIEW fields AS
SELECT event_seq, topic, event_ts, obj,
       CASE json_extract_string(obj, '$.os') WHEN '1' THEN 1 WHEN '2' THEN 2 END AS os,
       json_extract_string(obj, '$.appid') AS app_id,
       json_extract_string(obj, '$.imei') AS imei,
       json_extract_string(obj, '$.oaid') AS oaid,
       json_extract_string(obj, '$.androidid') AS androidid,
       json_extract_string(obj, '$.mac') AS mac,
       json_extract_string(obj, '$.ip') AS ip_a,
       json_extract_string(obj, '$.ipAddress') AS ip_i,
       json_extract_string(obj, '$.externalip') AS external_ip,
       json_extract_string(obj, '$.uuid') AS uuid,
       json_extract_string(obj, '$.idfa') AS idfa,
       json_extract_string(obj, '$.caid1') AS caid1,
       json_extract_string(obj, '$.caid2') AS caid2,
       json_extract_string(obj, '$.deviceModel') AS model,
       CAST(round(TRY_CAST(regexp_replace(json_extract_string(obj, '$.amount'),
                                          '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 2)
            AS DECIMAL(18,2)) AS amount
FROM parsed;

CREATE OR REPLACE TEMP VIEW valid_events AS
SELECT event_seq, topic, event_ts, os, app_id,
       CASE os WHEN 1 THEN oaid ELSE uuid END AS device_id,
       CASE WHEN os = 1 THEN imei END AS imei,
       CASE WHEN os = 1 THEN oaid END AS oaid,
       CASE WHEN os = 1 THEN androidid END AS androidid,
       CASE WHEN os = 1 THEN mac END AS mac,
       CASE os WHEN 1 THEN ip_a ELSE ip_i END AS ip,
       external_ip,
       CASE WHEN os = 2 THEN uuid END AS uuid,
       CASE WHEN os = 2 THEN idfa END AS idfa,
       CASE WHEN os = 2 THEN caid1 END AS caid1,
       CASE WHEN os = 2 THEN caid2 END AS caid2,
       CASE WHEN os = 2 THEN model END AS model,
       CASE WHEN topic = 'pay' THEN amount END AS amount
FROM fields
WHERE obj IS NOT NULL AND os IS NOT NULL
  AND coalesce(app_id, '') <> ''
  AND coalesce(CASE os WHEN 1 THEN oaid ELSE uuid END, '') <> ''
  AND (topic <> 'pay' OR amount IS NOT NULL);

-- Stored state: valid cache entries, then the logs for cache misses.
CREATE OR REPLACE TEMP VIEW cache_parsed AS
SELECT split_part(key, '-', 1) AS app_id,
       substr(key, strpos(key, '-') + 1) AS device_id,
       CASE WHEN try(json_valid(value)) AND json_type(value) = 'OBJECT' THEN value END AS obj
FROM device_cache WHERE strpos(key, '-') > 0;

CREATE OR REPLACE TEMP VIEW cache_state AS
SELECT app_id, device_id,
       timezone('UTC', try_strptime(json_extract_string(obj, '$.activetime'), '%Y-%m-%d %H:%M:%S')) AS active_ts,
       timezone('UTC', try_strptime(json_extract_string(obj, '$.launchtime'), '%Y-%m-%d %H:%M:%S')) AS last_launch_ts,
       json_extract_string(obj, '$.planid') AS plan_id,
       json_extract_string(obj, '$.channelid') AS channel_id
FROM cache_parsed
WHERE obj IS NOT NULL
  AND regexp_full_match(coalesce(json_extract_string(obj, '$.activetime'), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND regexp_full_match(coalesce(json_extract_string(obj, '$.launchtime'), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND json_extract_string(obj, '$.planid') IS NOT NULL
  AND json_extract_string(obj, '$.channelid') IS NOT NULL;

CREATE OR REPLACE TEMP VIEW log_active AS
SELECT 1 AS os, appid AS app_id, oaid_md5 AS device_id, plan_id, channel_id, timezone('UTC', active_time) AS ts FROM android_active_log
UNION ALL
SELECT 2, appid, uuid_md5, plan_id, channel_id, timezone('UTC', active_time) FROM ios_active_log;

CREATE OR REPLACE TEMP VIEW log_launch AS
SELECT 1 AS os, appid AS app_id, oaid_md5 AS device_id, timezone('UTC', launch_time) AS ts FROM android_launch_log
UNION ALL
SELECT 2, appid, uuid_md5, timezone('UTC', launch_time) FROM ios_launch_log;

CREATE OR REPLACE TEMP VIEW log_launch_full AS
SELECT 1 AS os, appid AS app_id, oaid_md5 AS device_id, plan_id, channel_id, timezone('UTC', launch_time) AS ts FROM android_launch_log
UNION ALL
SELECT 2, appid, uuid_md5, plan_id, channel_id, timezone('UTC', launch_time) FROM ios_launch_log;

CREATE OR REPLACE TEMP VIEW rebuilt_state AS
WITH firsts AS (
  SELECT os, app_id, device_id,
         arg_min({'p': plan_id, 'c': channel_id}, (ts, plan_id, channel_id)).p AS plan_id,
         arg_min({'p': plan_id, 'c': channel_id}, (ts, plan_id, channel_id)).c AS channel_id,
         min(ts) AS active_ts
  FROM log_active WHERE coalesce(device_id, '') <> '' AND app_id IS NOT NULL
  GROUP BY ALL),
lasts AS (SELECT os, app_id, device_id, max(ts) AS last_ts FROM log_launch GROUP BY ALL)
SELECT f.app_id, f.device_id, f.active_ts, coalesce(l.last_ts, f.active_ts) AS last_launch_ts,
       f.plan_id, f.channel_id
FROM firsts f LEFT JOIN lasts l USING (os, app_id, device_id);

CREATE OR REPLACE TEMP VIEW stored_state AS
SELECT *, 'cache' AS source FROM cache_state
UNION ALL
SELECT r.*, 'logs' FROM rebuilt_state r
WHERE NOT EXISTS (SELECT 1 FROM cache_state c WHERE c.app_id = r.app_id AND c.device_id = r.device_id);

-- Order within each device: the previous launch before every message.
CREATE OR REPLACE TEMP VIEW ordered AS
SELECT *,
       max(CASE WHEN topic = 'launch' THEN event_ts END) OVER (
         PARTITION BY app_id, os, device_id ORDER BY event_ts, event_seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_launch_ts
FROM valid_events;

CREATE OR REPLACE TEMP VIEW activations AS
SELECT o.* FROM ordered o
WHERE topic = 'launch' AND prior_launch_ts IS NULL
  AND NOT EXISTS (SELECT 1 FROM stored_state s WHERE s.app_id = o.app_id AND s.device_id = o.device_id);


CREATE OR REPLACE TEMP VIEW click_tiers AS
SELECT DISTINCT * FROM (
  SELECT 1 AS os, 1 AS tier, CASE WHEN NOT regexp_full_match(imei_md5, '\s*') THEN imei_md5 END AS value, click_ts, click_id, plan_id, channel_id FROM android_clicks
  UNION ALL SELECT 1, 2, CASE WHEN NOT regexp_full_match(oaid_md5, '\s*') THEN oaid_md5 END, click_ts, click_id, plan_id, channel_id FROM android_clicks
  UNION ALL SELECT 1, 3, CASE WHEN NOT regexp_full_match(androidid_md5, '\s*') THEN androidid_md5 END, click_ts, click_id, plan_id, channel_id FROM android_clicks
  UNION ALL SELECT 1, 4, CASE WHEN NOT regexp_full_match(mac_md5, '\s*') THEN mac_md5 END, click_ts, click_id, plan_id, channel_id FROM android_clicks
  UNION ALL SELECT 1, 5, CASE WHEN NOT regexp_full_match(external_ip, '\s*') THEN external_ip END, click_ts, click_id, plan_id, channel_id FROM android_clicks
  UNION ALL SELECT 2, 1, CASE WHEN NOT regexp_full_match(external_ip, '\s*') THEN external_ip END, click_ts, click_id, plan_id, channel_id FROM ios_clicks
  UNION ALL SELECT 2, 2, CASE WHEN idfa_md5 NOT IN ('00000000-0000-0000-0000-000000000000', '9f89c84a559f573636a47ff8daed0d33') AND NOT regexp_full_match(idfa_md5, '\s*') THEN idfa_md5 END, click_ts, click_id, plan_id, channel_id FROM ios_clicks
) WHERE value IS NOT NULL;

CREATE OR REPLACE TEMP VIEW activation_tiers AS
SELECT * FROM (
  SELECT os, app_id, device_id, event_ts AS active_ts, 1 AS tier, CASE WHEN NOT regexp_full_match(imei, '\s*') THEN imei END AS value FROM activations WHERE os = 1
  UNION ALL SELECT os, app_id, device_id, event_ts, 2, CASE WHEN NOT regexp_full_match(oaid, '\s*') THEN oaid END FROM activations WHERE os = 1
  UNION ALL SELECT os, app_id, device_id, event_ts, 3, CASE WHEN NOT regexp_full_match(androidid, '\s*') THEN androidid END FROM activations WHERE os = 1
  UNION ALL SELECT os, app_id, device_id, event_ts, 4, CASE WHEN NOT regexp_full_match(mac, '\s*') THEN mac END FROM activations WHERE os = 1
  UNION ALL SELECT os, app_id, device_id, event_ts, 5, CASE WHEN NOT regexp_full_match(external_ip, '\s*') THEN external_ip END FROM activations WHERE os = 1
  UNION ALL SELECT os, app_id, device_id, event_ts, 1, CASE WHEN NOT regexp_full_match(external_ip, '\s*') THEN external_ip END FROM activations WHERE os = 2
  UNION ALL SELECT os, app_id, device_id, event_ts, 2, CASE WHEN idfa NOT IN ('00000000-0000-0000-0000-000000000000', '9f89c84a559f573636a47ff8daed0d33') AND NOT regexp_full_match(idfa, '\s*') THEN idfa END FROM activations WHERE os = 2
) WHERE value IS NOT NULL;

CREATE OR REPLACE TEMP VIEW attribution AS
WITH candidates AS (
  SELECT a.os, a.app_id, a.device_id, a.tier, c.click_ts, c.click_id, c.plan_id, c.channel_id
  FROM activation_tiers a JOIN click_tiers c
    ON a.os = c.os AND a.tier = c.tier AND a.value = c.value AND c.click_ts <= a.active_ts),
best AS (
  SELECT os, app_id, device_id,
         arg_min({'tier': tier, 'click_id': click_id, 'plan_id': plan_id, 'channel_id': channel_id},
                 (tier, click_ts, click_id)) AS w
  FROM candidates GROUP BY ALL)
SELECT a.os, a.app_id, a.device_id, a.event_ts AS active_ts,
       CASE WHEN b.w IS NULL THEN 0 ELSE b.w.tier END AS tier, b.w.click_id AS click_id,
       CASE WHEN b.w IS NULL THEN '0' ELSE b.w.plan_id END AS plan_id,
       CASE WHEN b.w IS NULL THEN '0' ELSE b.w.channel_id END AS channel_id
FROM activations a LEFT JOIN best b USING (os, app_id, device_id);

CREATE OR REPLACE TEMP VIEW facts AS
SELECT o.*,
       s.app_id IS NOT NULL AS known,
       o.topic = 'launch' AND o.prior_launch_ts IS NULL AND s.app_id IS NULL AS is_new,
       (s.app_id IS NOT NULL OR o.prior_launch_ts IS NOT NULL) AS "exists",
       coalesce(s.active_ts, t.active_ts) AS active_ts,
       coalesce(s.plan_id, t.plan_id) AS plan_id,
       coalesce(s.channel_id, t.channel_id) AS channel_id,
       CASE WHEN o.topic = 'launch' THEN coalesce(o.prior_launch_ts,
            CASE WHEN s.app_id IS NOT NULL THEN s.last_launch_ts END, o.event_ts) END AS prev_launch_ts,
       CASE WHEN o.topic <> 'launch' THEN coalesce(o.prior_launch_ts, s.last_launch_ts) END AS last_launch_ts
FROM ordered o
LEFT JOIN stored_state s ON s.app_id = o.app_id AND s.device_id = o.device_id
LEFT JOIN attribution t ON t.app_id = o.app_id AND t.device_id = o.device_id AND t.os = o.os;


CREATE OR REPLACE TEMP VIEW base_stats AS
SELECT app_id, plan_id, CAST(timezone('UTC', event_ts) AS DATE) AS stat_date,
       arg_min({'c': channel_id}, (event_ts, event_seq)).c AS channel_id,
       count(*) FILTER (WHERE topic = 'launch') AS launch_count,
       count(*) FILTER (WHERE topic = 'launch' AND is_new) AS active_count,
       count(*) FILTER (WHERE topic = 'reg') AS reg_count
FROM facts WHERE topic = 'launch' OR (topic = 'reg' AND "exists")
GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW retention_stats AS
SELECT app_id, plan_id, CAST(timezone('UTC', active_ts) AS DATE) AS active_day,
       CAST(date_diff('day', CAST(timezone('UTC', active_ts) AS DATE), CAST(timezone('UTC', event_ts) AS DATE)) + 1 AS INTEGER) AS retention_days,
       arg_min({'c': channel_id}, (event_ts, event_seq)).c AS channel_id,
       count(*) AS retention_count
FROM facts
WHERE topic = 'launch' AND NOT is_new
  AND CAST(timezone('UTC', event_ts) AS DATE) <> CAST(timezone('UTC', active_ts) AS DATE) AND CAST(timezone('UTC', event_ts) AS DATE) <> CAST(timezone('UTC', prev_launch_ts) AS DATE)
  AND date_diff('day', CAST(timezone('UTC', active_ts) AS DATE), CAST(timezone('UTC', event_ts) AS DATE)) + 1 >= 2
GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW revenue_stats AS
SELECT app_id, plan_id, CAST(timezone('UTC', active_ts) AS DATE) AS active_date,
       CAST(date_diff('day', CAST(timezone('UTC', active_ts) AS DATE), CAST(timezone('UTC', event_ts) AS DATE)) + 1 AS INTEGER) AS pay_days,
       arg_min({'c': channel_id}, (event_ts, event_seq)).c AS channel_id,
       CAST(sum(amount) AS DECIMAL(18,2)) AS pay_amount,
       count(*) AS pay_count,
       CAST(timezone('UTC', event_ts) AS DATE) AS pay_date
FROM facts WHERE topic = 'pay' AND "exists"
GROUP BY ALL;

-- Job results, with the jobs' columns.
CREATE OR REPLACE TEMP VIEW decode_events AS SELECT * FROM valid_events;

CREATE OR REPLACE TEMP VIEW state_with_fallback AS SELECT * FROM stored_state;

CREATE OR REPLACE TEMP VIEW rebuild_device_state AS SELECT * FROM rebuilt_state;

CREATE OR REPLACE TEMP VIEW attribute_android AS
SELECT app_id, device_id, active_ts, tier, click_id, plan_id, channel_id FROM attribution WHERE os = 1;

CREATE OR REPLACE TEMP VIEW attribute_ios AS
SELECT app_id, device_id, active_ts, tier, click_id, plan_id, channel_id FROM attribution WHERE os = 2;

CREATE OR REPLACE TEMP VIEW launch_sequence AS
SELECT event_seq, app_id, os, device_id, event_ts, is_new, prev_launch_ts FROM facts WHERE topic = 'launch';

CREATE OR REPLACE TEMP VIEW enrich_returning_launch AS
SELECT event_seq, app_id, os, device_id, event_ts, active_ts, plan_id, channel_id, prev_launch_ts
FROM facts WHERE topic = 'launch' AND NOT is_new;

CREATE OR REPLACE TEMP VIEW enrich_registration AS
SELECT event_seq, app_id, os, device_id, event_ts, active_ts, plan_id, channel_id, last_launch_ts
FROM facts WHERE topic = 'reg' AND "exists";

CREATE OR REPLACE TEMP VIEW enrich_payment AS
SELECT event_seq, app_id, os, device_id, event_ts, active_ts, plan_id, channel_id, last_launch_ts, amount
FROM facts WHERE topic = 'pay' AND "exists";

CREATE OR REPLACE TEMP VIEW orphan_events AS
SELECT event_seq, topic, app_id, os, device_id, event_ts, amount
FROM facts WHERE topic IN ('reg', 'pay') AND NOT "exists";

CREATE OR REPLACE TEMP VIEW known_device_check AS
SELECT event_seq, topic, app_id, device_id, "exists" FROM facts WHERE topic IN ('reg', 'pay');

CREATE OR REPLACE TEMP VIEW classify_devices AS
SELECT event_seq, app_id, device_id, known FROM facts;

CREATE OR REPLACE TEMP VIEW daily_base_stats AS SELECT * FROM base_stats;

CREATE OR REPLACE TEMP VIEW route_by_topic AS
SELECT topic, count(*) AS events, count(DISTINCT (app_id, os, device_id)) AS devices
FROM valid_events GROUP BY topic;

CREATE OR REPLACE TEMP VIEW device_identity AS
SELECT app_id, os, device_id, app_id || '-' || device_id AS cache_key,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS events
FROM valid_events GROUP BY app_id, os, device_id;

CREATE OR REPLACE TEMP VIEW earliest_activation AS
SELECT os, app_id, device_id, min(ts) AS active_ts,
       arg_min({'p': plan_id, 'c': channel_id}, (ts, plan_id, channel_id)).p AS plan_id,
       arg_min({'p': plan_id, 'c': channel_id}, (ts, plan_id, channel_id)).c AS channel_id,
       count(*) AS active_count
FROM log_active GROUP BY os, app_id, device_id;

CREATE OR REPLACE TEMP VIEW latest_launch AS
SELECT os, app_id, device_id, max(ts) AS last_launch_ts, count(*) AS launches
FROM log_launch GROUP BY os, app_id, device_id;

CREATE OR REPLACE TEMP VIEW cohort_revenue_stats AS SELECT * FROM revenue_stats;

CREATE OR REPLACE TEMP VIEW daily_active_devices AS
SELECT app_id, CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
       count(DISTINCT (os, device_id)) AS devices
FROM valid_events GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW malformed_events AS
SELECT event_seq, topic, event_ts,
       CASE WHEN obj IS NULL THEN 'not_json'
            WHEN os IS NULL THEN 'bad_os'
            WHEN coalesce(app_id, '') = '' THEN 'no_app'
            WHEN coalesce(CASE os WHEN 1 THEN oaid ELSE uuid END, '') = '' THEN 'no_device'
            ELSE 'bad_amount' END AS reason,
       txt AS raw_value
FROM fields JOIN msg USING (event_seq, topic, event_ts)
WHERE NOT (obj IS NOT NULL AND os IS NOT NULL AND coalesce(app_id, '') <> ''
           AND coalesce(CASE os WHEN 1 THEN oaid ELSE uuid END, '') <> ''
           AND (topic <> 'pay' OR amount IS NOT NULL));

CREATE OR REPLACE TEMP VIEW normalize_identifiers AS
SELECT os, click_id, imei_md5, oaid_md5, androidid_md5, mac_md5, external_ip, idfa_md5, caid1, caid2
FROM (
  SELECT DISTINCT ON (click_id) 1 AS os, click_id,
         CASE WHEN NOT regexp_full_match(imei_md5, '\s*') THEN imei_md5 END AS imei_md5,
         CASE WHEN NOT regexp_full_match(oaid_md5, '\s*') THEN oaid_md5 END AS oaid_md5,
         CASE WHEN NOT regexp_full_match(androidid_md5, '\s*') THEN androidid_md5 END AS androidid_md5,
         CASE WHEN NOT regexp_full_match(mac_md5, '\s*') THEN mac_md5 END AS mac_md5,
         CASE WHEN NOT regexp_full_match(external_ip, '\s*') THEN external_ip END AS external_ip,
         NULL::VARCHAR AS idfa_md5, NULL::VARCHAR AS caid1, NULL::VARCHAR AS caid2
  FROM android_clicks
  UNION ALL
  SELECT DISTINCT ON (click_id) 2, click_id, NULL, NULL, NULL, NULL,
         CASE WHEN NOT regexp_full_match(external_ip, '\s*') THEN external_ip END,
         CASE WHEN idfa_md5 NOT IN ('00000000-0000-0000-0000-000000000000', '9f89c84a559f573636a47ff8daed0d33')
              AND NOT regexp_full_match(idfa_md5, '\s*') THEN idfa_md5 END,
         CASE WHEN NOT regexp_full_match(caid1, '\s*') THEN caid1 END,
         CASE WHEN NOT regexp_full_match(caid2, '\s*') THEN caid2 END
  FROM ios_clicks);

CREATE OR REPLACE TEMP VIEW click_source_read AS
SELECT os, click_id, click_ts, imei_md5, oaid_md5, androidid_md5, mac_md5, external_ip, idfa_md5, caid1, caid2,
       plan_id, channel_id
FROM normalize_identifiers
JOIN (SELECT DISTINCT ON (click_id) 1 AS os, click_id, click_ts, plan_id, channel_id FROM android_clicks
      UNION ALL
      SELECT DISTINCT ON (click_id) 2, click_id, click_ts, plan_id, channel_id FROM ios_clicks) USING (os, click_id);

CREATE OR REPLACE TEMP VIEW activations_without_launch AS
SELECT a.os, a.app_id, a.device_id, min(a.ts) AS active_ts
FROM log_active a
WHERE NOT EXISTS (SELECT 1 FROM log_launch l WHERE l.os = a.os AND l.app_id IS NOT DISTINCT FROM a.app_id
                  AND l.device_id IS NOT DISTINCT FROM a.device_id)
GROUP BY a.os, a.app_id, a.device_id;

CREATE OR REPLACE TEMP VIEW hash_identifiers AS
SELECT event_seq, md5(imei) AS imei_md5, md5(oaid) AS oaid_md5, md5(androidid) AS androidid_md5,
       md5(mac) AS mac_md5, md5(uuid) AS uuid_md5, md5(idfa) AS idfa_md5,
       md5(caid1) AS caid1_md5, md5(caid2) AS caid2_md5
FROM valid_events;

CREATE OR REPLACE TEMP VIEW stamp_times AS
SELECT event_seq, CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
       strftime(timezone('UTC', event_ts), '%Y-%m-%d %H:%M:%S') AS event_time_text
FROM valid_events;

CREATE OR REPLACE TEMP VIEW cohort_day_index AS
WITH firsts AS (
  SELECT app_id, os, device_id, arg_min(event_ts, (event_ts, event_seq)) AS first_ts
  FROM valid_events WHERE topic = 'launch' GROUP BY ALL)
SELECT v.event_seq, v.app_id, v.device_id, CAST(timezone('UTC', f.first_ts) AS DATE) AS active_date,
       CAST(date_diff('day', CAST(timezone('UTC', f.first_ts) AS DATE),
                      CAST(timezone('UTC', v.event_ts) AS DATE)) + 1 AS INTEGER) AS day_index
FROM valid_events v JOIN firsts f USING (app_id, os, device_id);

CREATE OR REPLACE TEMP VIEW route_by_platform AS
SELECT os, CASE os WHEN 1 THEN 'android' ELSE 'ios' END AS platform, topic, count(*) AS events
FROM valid_events GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW next_device_state AS
WITH devices AS (
  SELECT app_id, device_id, active_ts, last_launch_ts, plan_id, channel_id FROM stored_state
  UNION ALL
  SELECT app_id, device_id, active_ts, active_ts, plan_id, channel_id FROM attribution),
window_last AS (
  SELECT app_id, device_id, max(event_ts) AS last_ts FROM valid_events WHERE topic = 'launch' GROUP BY ALL)
SELECT d.app_id, d.device_id, d.active_ts,
       CASE WHEN w.last_ts IS NULL OR d.last_launch_ts >= w.last_ts THEN d.last_launch_ts ELSE w.last_ts END
         AS last_launch_ts,
       d.plan_id, d.channel_id
FROM devices d LEFT JOIN window_last w USING (app_id, device_id);

CREATE OR REPLACE TEMP VIEW log_columns AS
SELECT event_seq, os, app_id, imei AS imei_md5, oaid AS oaid_md5, androidid AS androidid_md5,
       mac AS mac_md5, uuid AS uuid_md5, idfa AS idfa_md5, model, ip, external_ip, plan_id,
       channel_id, event_ts AS log_time, topic, is_new, "exists", amount
FROM facts;

CREATE OR REPLACE TEMP VIEW activation_log AS
SELECT * EXCLUDE (topic, is_new, "exists", amount) FROM log_columns WHERE topic = 'launch' AND is_new;

CREATE OR REPLACE TEMP VIEW launch_log AS
SELECT * EXCLUDE (topic, is_new, "exists", amount) FROM log_columns WHERE topic = 'launch';

CREATE OR REPLACE TEMP VIEW registration_log AS
SELECT * EXCLUDE (topic, is_new, "exists", amount) FROM log_columns WHERE topic = 'reg' AND "exists";

CREATE OR REPLACE TEMP VIEW payment_log AS
SELECT * EXCLUDE (topic, is_new, "exists", amount), amount AS pay_amount
FROM log_columns WHERE topic = 'pay' AND "exists";

CREATE OR REPLACE TEMP VIEW tier_match_breakdown AS
SELECT app_id, os, tier, count(*) AS activations,
       count(*) / sum(count(*)) OVER (PARTITION BY app_id, os) AS share
FROM attribution GROUP BY app_id, os, tier;

CREATE OR REPLACE TEMP VIEW click_to_activation_latency AS
SELECT a.os, a.app_id, a.device_id, a.plan_id, a.tier,
       CAST(floor((epoch_us(a.active_ts) - epoch_us(c.click_ts)) / 1000000) AS BIGINT) AS latency_seconds
FROM attribution a JOIN (SELECT DISTINCT os, click_id, click_ts FROM click_tiers) c
  ON a.os = c.os AND a.click_id = c.click_id
WHERE a.tier > 0;

CREATE OR REPLACE TEMP VIEW cohort_payers AS
SELECT app_id, plan_id, CAST(timezone('UTC', active_ts) AS DATE) AS active_date,
       CAST(date_diff('day', CAST(timezone('UTC', active_ts) AS DATE),
                      CAST(timezone('UTC', event_ts) AS DATE)) + 1 AS INTEGER) AS pay_days,
       count(DISTINCT (os, device_id)) AS payers
FROM facts WHERE topic = 'pay' AND "exists" GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW attribute_last_click AS
WITH candidates AS (
  SELECT a.os, a.app_id, a.device_id, a.tier, c.click_ts, c.click_id, c.plan_id, c.channel_id
  FROM activation_tiers a JOIN click_tiers c
    ON a.os = c.os AND a.tier = c.tier AND a.value = c.value AND c.click_ts <= a.active_ts),
best_tier AS (SELECT os, app_id, device_id, min(tier) AS tier FROM candidates GROUP BY ALL),
best AS (
  SELECT c.os, c.app_id, c.device_id,
         arg_max({'tier': c.tier, 'click_id': c.click_id, 'plan_id': c.plan_id, 'channel_id': c.channel_id},
                 (c.click_ts, c.click_id)) AS w
  FROM candidates c JOIN best_tier b USING (os, app_id, device_id, tier) GROUP BY ALL)
SELECT a.os, a.app_id, a.device_id, a.event_ts AS active_ts,
       CASE WHEN b.w IS NULL THEN 0 ELSE b.w.tier END AS tier, b.w.click_id AS click_id,
       CASE WHEN b.w IS NULL THEN '0' ELSE b.w.plan_id END AS plan_id,
       CASE WHEN b.w IS NULL THEN '0' ELSE b.w.channel_id END AS channel_id
FROM activations a LEFT JOIN best b USING (os, app_id, device_id);

CREATE OR REPLACE TEMP VIEW attribute_with_lookback AS
WITH candidates AS (
  SELECT a.os, a.app_id, a.device_id, a.tier, c.click_ts, c.click_id, c.plan_id, c.channel_id
  FROM activation_tiers a JOIN click_tiers c
    ON a.os = c.os AND a.tier = c.tier AND a.value = c.value AND c.click_ts <= a.active_ts
   AND epoch_us(c.click_ts) >= epoch_us(a.active_ts) - 604800000000),
best AS (
  SELECT os, app_id, device_id,
         arg_min({'tier': tier, 'click_id': click_id, 'plan_id': plan_id, 'channel_id': channel_id},
                 (tier, click_ts, click_id)) AS w
  FROM candidates GROUP BY ALL)
SELECT a.os, a.app_id, a.device_id, a.event_ts AS active_ts,
       CASE WHEN b.w IS NULL THEN 0 ELSE b.w.tier END AS tier, b.w.click_id AS click_id,
       CASE WHEN b.w IS NULL THEN '0' ELSE b.w.plan_id END AS plan_id,
       CASE WHEN b.w IS NULL THEN '0' ELSE b.w.channel_id END AS channel_id
FROM activations a LEFT JOIN best b USING (os, app_id, device_id);

CREATE OR REPLACE TEMP VIEW select_click AS
WITH ranked AS (
  SELECT os, tier, value, click_id, click_ts,
         CAST(row_number() OVER (PARTITION BY os, tier, value ORDER BY click_ts, click_id) AS INTEGER)
           AS rank_in_tier
  FROM (SELECT DISTINCT os, tier, value, click_id, click_ts FROM click_tiers))
SELECT a.os, a.app_id, a.device_id, a.tier, r.click_id, r.click_ts, r.rank_in_tier,
       (a.tier = t.tier AND r.rank_in_tier = 1) AS chosen
FROM activation_tiers a
JOIN ranked r ON a.os = r.os AND a.tier = r.tier AND a.value = r.value AND r.click_ts <= a.active_ts
LEFT JOIN attribution t ON t.os = a.os AND t.app_id = a.app_id AND t.device_id = a.device_id;

CREATE OR REPLACE TEMP VIEW lookback_attribution_diff AS
SELECT u.os, u.app_id, u.device_id, u.tier, u.plan_id, u.channel_id,
       l.tier AS lb_tier, l.plan_id AS lb_plan_id, l.channel_id AS lb_channel_id
FROM attribution u JOIN attribute_with_lookback l USING (os, app_id, device_id)
WHERE u.tier IS DISTINCT FROM l.tier OR u.plan_id IS DISTINCT FROM l.plan_id
   OR u.channel_id IS DISTINCT FROM l.channel_id;

CREATE OR REPLACE TEMP VIEW last_click_attribution_diff AS
SELECT f.os, f.app_id, f.device_id, f.click_id, f.plan_id, f.channel_id,
       l.click_id AS last_click_id, l.plan_id AS last_plan_id, l.channel_id AS last_channel_id
FROM attribution f JOIN attribute_last_click l USING (os, app_id, device_id)
WHERE f.click_id IS DISTINCT FROM l.click_id;

CREATE OR REPLACE TEMP VIEW cohort_sizes AS
SELECT app_id, plan_id, CAST(timezone('UTC', active_ts) AS DATE) AS day, count(*) AS cohort_size
FROM next_device_state GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW retention_rate AS
SELECT r.app_id, r.plan_id, r.active_day, r.retention_days, r.retention_count,
       coalesce(c.cohort_size, 0) AS cohort_size,
       CASE WHEN coalesce(c.cohort_size, 0) > 0 THEN r.retention_count / c.cohort_size END AS rate
FROM retention_stats r LEFT JOIN cohort_sizes c
  ON c.app_id = r.app_id AND c.plan_id = r.plan_id AND c.day = r.active_day;

CREATE OR REPLACE TEMP VIEW cohort_ltv_cumulative AS
SELECT r.app_id, r.plan_id, r.active_date, r.pay_days,
       CAST(sum(r.pay_amount) OVER w AS DECIMAL(28,2)) AS cum_amount,
       CAST(sum(r.pay_count) OVER w AS BIGINT) AS cum_count,
       coalesce(c.cohort_size, 0) AS cohort_size,
       CASE WHEN coalesce(c.cohort_size, 0) > 0
            THEN CAST(sum(r.pay_amount) OVER w AS DOUBLE) / c.cohort_size END AS ltv
FROM revenue_stats r LEFT JOIN cohort_sizes c
  ON c.app_id = r.app_id AND c.plan_id = r.plan_id AND c.day = r.active_date
WINDOW w AS (PARTITION BY r.app_id, r.plan_id, r.active_date ORDER BY r.pay_days
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW);

CREATE OR REPLACE TEMP VIEW retention_matrix AS
SELECT a.app_id, a.plan_id, CAST(timezone('UTC', a.active_ts) AS DATE) AS active_day,
       count(*) AS cohort_size,
       coalesce(max(r.d2), 0) AS d2, coalesce(max(r.d3), 0) AS d3, coalesce(max(r.d4), 0) AS d4,
       coalesce(max(r.d5), 0) AS d5, coalesce(max(r.d6), 0) AS d6, coalesce(max(r.d7), 0) AS d7,
       coalesce(max(r.d8), 0) AS d8, coalesce(max(r.d15), 0) AS d15, coalesce(max(r.d31), 0) AS d31
FROM attribution a LEFT JOIN (
  SELECT app_id, plan_id, active_day,
         sum(retention_count) FILTER (WHERE retention_days = 2) AS d2,
         sum(retention_count) FILTER (WHERE retention_days = 3) AS d3,
         sum(retention_count) FILTER (WHERE retention_days = 4) AS d4,
         sum(retention_count) FILTER (WHERE retention_days = 5) AS d5,
         sum(retention_count) FILTER (WHERE retention_days = 6) AS d6,
         sum(retention_count) FILTER (WHERE retention_days = 7) AS d7,
         sum(retention_count) FILTER (WHERE retention_days = 8) AS d8,
         sum(retention_count) FILTER (WHERE retention_days = 15) AS d15,
         sum(retention_count) FILTER (WHERE retention_days = 31) AS d31
  FROM retention_stats GROUP BY ALL) r
  ON r.app_id = a.app_id AND r.plan_id = a.plan_id
 AND r.active_day = CAST(timezone('UTC', a.active_ts) AS DATE)
GROUP BY a.app_id, a.plan_id, CAST(timezone('UTC', a.active_ts) AS DATE);

CREATE OR REPLACE TEMP VIEW activation_to_registration AS
SELECT a.app_id, a.plan_id, CAST(timezone('UTC', a.active_ts) AS DATE) AS active_date,
       count(*) AS activations,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM facts f WHERE f.topic = 'reg' AND f."exists"
                                      AND f.os = a.os AND f.app_id = a.app_id
                                      AND f.device_id = a.device_id)) AS registered,
       registered / activations AS rate
FROM attribution a GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW plan_performance_summary AS
WITH keys AS (SELECT app_id, plan_id FROM base_stats UNION SELECT app_id, plan_id FROM revenue_stats),
counts AS (SELECT app_id, plan_id, sum(active_count) AS activations, sum(launch_count) AS launches,
                  sum(reg_count) AS regs FROM base_stats GROUP BY ALL),
paid AS (SELECT app_id, plan_id, count(*) AS payments, sum(amount) AS revenue,
                count(DISTINCT (os, device_id)) AS payers
         FROM facts WHERE topic = 'pay' AND "exists" GROUP BY ALL)
SELECT k.app_id, k.plan_id, CAST(coalesce(c.activations, 0) AS BIGINT) AS activations,
       CAST(coalesce(c.launches, 0) AS BIGINT) AS launches, CAST(coalesce(c.regs, 0) AS BIGINT) AS regs,
       CAST(coalesce(p.payments, 0) AS BIGINT) AS payments, CAST(coalesce(p.payers, 0) AS BIGINT) AS payers,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CASE WHEN coalesce(c.activations, 0) > 0
            THEN CAST(coalesce(p.revenue, 0) AS DOUBLE) / c.activations END AS arpu
FROM keys k LEFT JOIN counts c USING (app_id, plan_id) LEFT JOIN paid p USING (app_id, plan_id);

CREATE OR REPLACE TEMP VIEW shared_ip_fanout AS
WITH items AS (
  SELECT DISTINCT external_ip, 'd' AS kind, app_id || '|' || os || '|' || device_id AS item
  FROM valid_events WHERE coalesce(external_ip, '') <> ''
  UNION
  SELECT DISTINCT external_ip, 'a', CAST(click_id AS VARCHAR) FROM android_clicks
  WHERE coalesce(external_ip, '') <> ''
  UNION
  SELECT DISTINCT external_ip, 'i', CAST(click_id AS VARCHAR) FROM ios_clicks
  WHERE coalesce(external_ip, '') <> '')
SELECT external_ip, count(*) FILTER (WHERE kind = 'd') AS devices,
       count(*) FILTER (WHERE kind = 'a') AS android_clicks,
       count(*) FILTER (WHERE kind = 'i') AS ios_clicks
FROM items GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW ios_ip_model_identity AS
SELECT app_id, external_ip, model, count(DISTINCT device_id) AS uuids,
       count(DISTINCT device_id) FILTER (
         WHERE NOT (idfa NOT IN ('00000000-0000-0000-0000-000000000000', '9f89c84a559f573636a47ff8daed0d33')
                    AND NOT regexp_full_match(idfa, '\s*')) OR idfa IS NULL) AS zero_idfa_uuids,
       min(event_ts) AS first_ts
FROM valid_events
WHERE os = 2 AND coalesce(external_ip, '') <> '' AND coalesce(model, '') <> ''
GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW ingest_volume_monitor AS
WITH per_message AS (
  SELECT date_trunc('hour', timezone('UTC', e.event_ts)) AS hour, e.topic, e.event_seq,
         count(*) AS copies, max(CASE WHEN v.event_seq IS NULL THEN 0 ELSE 1 END) AS is_valid
  FROM app_events e LEFT JOIN valid_events v ON v.event_seq = e.event_seq
  GROUP BY ALL)
SELECT timezone('UTC', hour) AS hour, topic, CAST(sum(copies) AS BIGINT) AS received,
       count(*) AS distinct_messages, count(*) FILTER (WHERE is_valid = 0) AS rejected,
       count(*) FILTER (WHERE is_valid = 1) AS valid
FROM per_message GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW late_events_stream AS
WITH marked AS (
  SELECT event_seq, topic, event_ts,
         max(event_ts) OVER (ORDER BY event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS max_before
  FROM msg)
SELECT m.event_seq, m.topic, m.event_ts,
       CAST(floor((epoch_us(m.max_before) - epoch_us(m.event_ts)) / 1000000) AS BIGINT)
         AS lateness_seconds
FROM marked m JOIN valid_events v USING (event_seq)
WHERE epoch_us(m.event_ts) < epoch_us(m.max_before) - 3600000000;

CREATE OR REPLACE TEMP VIEW report_rebuild_from_logs AS
WITH rows AS (
  SELECT app_id, plan_id, channel_id, ts, 1 AS launch, 0 AS active FROM log_launch_full
  UNION ALL
  SELECT app_id, plan_id, channel_id, active_ts, 0, 1 FROM rebuilt_state)
SELECT app_id, plan_id, CAST(timezone('UTC', ts) AS DATE) AS stat_date,
       arg_min({'c': channel_id}, (ts, channel_id)).c AS channel_id,
       CAST(sum(launch) AS BIGINT) AS launch_count, CAST(sum(active) AS BIGINT) AS active_count,
       CAST(0 AS BIGINT) AS reg_count
FROM rows GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW report_merge AS
WITH stored AS (
  SELECT app_id, plan_id, stat_date, min(channel_id) AS channel_id, sum(launch_count) AS launch_count,
         sum(active_count) AS active_count, sum(reg_count) AS reg_count
  FROM base_report GROUP BY ALL)
SELECT coalesce(s.app_id, n.app_id) AS app_id, coalesce(s.plan_id, n.plan_id) AS plan_id,
       coalesce(s.stat_date, n.stat_date) AS stat_date,
       CASE WHEN s.app_id IS NOT NULL THEN s.channel_id ELSE n.channel_id END AS channel_id,
       CAST(coalesce(s.launch_count, 0) + coalesce(n.launch_count, 0) AS BIGINT) AS launch_count,
       CAST(coalesce(s.active_count, 0) + coalesce(n.active_count, 0) AS BIGINT) AS active_count,
       CAST(coalesce(s.reg_count, 0) + coalesce(n.reg_count, 0) AS BIGINT) AS reg_count
FROM stored s FULL OUTER JOIN base_stats n
  ON s.app_id = n.app_id AND s.plan_id = n.plan_id AND s.stat_date = n.stat_date;

CREATE OR REPLACE TEMP VIEW device_state_recovery AS SELECT * FROM stored_state;

CREATE OR REPLACE TEMP VIEW attribution_batch AS
SELECT event_seq, topic, app_id, os, device_id, event_ts, is_new, active_ts, plan_id, channel_id, amount
FROM facts WHERE topic = 'launch' OR "exists";

CREATE OR REPLACE TEMP VIEW event_ingest AS
SELECT event_seq, topic, event_ts, os, app_id, device_id, amount FROM valid_events;

CREATE OR REPLACE TEMP VIEW running_counter AS
SELECT app_id, topic, count(*) AS messages,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total
FROM valid_events GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW attribute_ios_caid AS
WITH tiers AS (
  SELECT os, app_id, device_id, active_ts, tier, value FROM activation_tiers WHERE os = 2
  UNION ALL
  SELECT os, app_id, device_id, event_ts, 3, CASE WHEN NOT regexp_full_match(caid1, '\s*') THEN caid1 END
  FROM activations WHERE os = 2
  UNION ALL
  SELECT os, app_id, device_id, event_ts, 4, CASE WHEN NOT regexp_full_match(caid2, '\s*') THEN caid2 END
  FROM activations WHERE os = 2),
clicks AS (
  SELECT * FROM click_tiers WHERE os = 2
  UNION ALL
  SELECT DISTINCT 2, 3, CASE WHEN NOT regexp_full_match(caid1, '\s*') THEN caid1 END, click_ts, click_id, plan_id, channel_id FROM ios_clicks
  UNION ALL
  SELECT DISTINCT 2, 4, CASE WHEN NOT regexp_full_match(caid2, '\s*') THEN caid2 END, click_ts, click_id, plan_id, channel_id FROM ios_clicks),
best AS (
  SELECT a.app_id, a.device_id,
         arg_min({'tier': a.tier, 'click_id': c.click_id, 'plan_id': c.plan_id, 'channel_id': c.channel_id},
                 (a.tier, c.click_ts, c.click_id)) AS w
  FROM tiers a JOIN clicks c ON a.tier = c.tier AND a.value = c.value AND c.click_ts <= a.active_ts
  WHERE a.value IS NOT NULL AND c.value IS NOT NULL
  GROUP BY ALL)
SELECT a.app_id, a.device_id, a.event_ts AS active_ts,
       CASE WHEN b.w IS NULL THEN 0 ELSE b.w.tier END AS tier, b.w.click_id AS click_id,
       CASE WHEN b.w IS NULL THEN '0' ELSE b.w.plan_id END AS plan_id,
       CASE WHEN b.w IS NULL THEN '0' ELSE b.w.channel_id END AS channel_id
FROM activations a LEFT JOIN best b USING (app_id, device_id)
WHERE a.os = 2;

CREATE OR REPLACE TEMP VIEW event_log_append AS
SELECT CASE os WHEN 1 THEN 'android' ELSE 'ios' END || '_' ||
       CASE WHEN topic = 'launch' AND kind = 'active' THEN 'active' ELSE topic END AS log,
       event_seq, app_id, device_id, plan_id, channel_id, event_ts AS log_time,
       CASE WHEN topic = 'pay' THEN amount END AS pay_amount
FROM (SELECT *, 'active' AS kind FROM facts WHERE topic = 'launch' AND is_new
      UNION ALL SELECT *, 'launch' FROM facts WHERE topic = 'launch'
      UNION ALL SELECT *, 'reg' FROM facts WHERE topic = 'reg' AND "exists"
      UNION ALL SELECT *, 'pay' FROM facts WHERE topic = 'pay' AND "exists");

CREATE OR REPLACE TEMP VIEW report_reconciliation AS
WITH stored AS (
  SELECT app_id, plan_id, stat_date, sum(launch_count) AS stored_launch, sum(active_count) AS stored_active
  FROM base_report GROUP BY ALL),
latest AS (
  SELECT max(CAST(timezone('UTC', ts) AS DATE)) AS d
  FROM (SELECT ts FROM log_active UNION ALL SELECT ts FROM log_launch)),
joined AS (
  SELECT coalesce(s.app_id, r.app_id) AS app_id, coalesce(s.plan_id, r.plan_id) AS plan_id,
         coalesce(s.stat_date, r.stat_date) AS stat_date,
         CAST(coalesce(s.stored_launch, 0) AS BIGINT) AS stored_launch,
         CAST(coalesce(r.launch_count, 0) AS BIGINT) AS log_launch,
         CAST(coalesce(s.stored_active, 0) AS BIGINT) AS stored_active,
         CAST(coalesce(r.active_count, 0) AS BIGINT) AS log_active
  FROM stored s FULL OUTER JOIN report_rebuild_from_logs r
    ON s.app_id = r.app_id AND s.plan_id = r.plan_id AND s.stat_date = r.stat_date)
SELECT j.* FROM joined j, latest
WHERE j.stat_date <= latest.d AND (j.stored_launch <> j.log_launch OR j.stored_active <> j.log_active);

CREATE OR REPLACE TEMP VIEW report_day_backfill AS
WITH day AS (SELECT min(CAST(timezone('UTC', event_ts) AS DATE)) AS d FROM valid_events)
SELECT b.* FROM base_report b, day WHERE b.stat_date <> day.d
UNION ALL
SELECT s.* FROM base_stats s, day WHERE s.stat_date = day.d;

CREATE OR REPLACE TEMP VIEW device_state_export AS
SELECT app_id || '-' || device_id AS key,
       to_json({'activetime': strftime(timezone('UTC', active_ts), '%Y-%m-%d %H:%M:%S'),
                'launchtime': strftime(timezone('UTC', last_launch_ts), '%Y-%m-%d %H:%M:%S'),
                'planid': plan_id, 'channelid': channel_id}) AS value
FROM next_device_state;

CREATE OR REPLACE TEMP VIEW device_state_json AS
SELECT app_id || '-' || device_id AS key,
       to_json({'activetime': strftime(timezone('UTC', active_ts), '%Y-%m-%d %H:%M:%S'),
                'launchtime': strftime(timezone('UTC', last_launch_ts), '%Y-%m-%d %H:%M:%S'),
                'planid': plan_id, 'channelid': channel_id}) AS value
FROM stored_state;

-- Stream rules: a device activates on its first-arriving launch (least event_seq).
CREATE OR REPLACE TEMP VIEW stream_activations AS
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id, os, device_id ORDER BY event_seq) AS arrival
  FROM valid_events WHERE topic = 'launch') f
WHERE arrival = 1
  AND NOT EXISTS (SELECT 1 FROM stored_state s WHERE s.app_id = f.app_id AND s.device_id = f.device_id);

CREATE OR REPLACE TEMP VIEW stream_activation_tiers AS
SELECT * FROM (
  SELECT os, app_id, device_id, event_ts AS active_ts, 1 AS tier,
         CASE WHEN NOT regexp_full_match(imei, '\s*') THEN imei END AS value FROM stream_activations WHERE os = 1
  UNION ALL SELECT os, app_id, device_id, event_ts, 2, CASE WHEN NOT regexp_full_match(oaid, '\s*') THEN oaid END FROM stream_activations WHERE os = 1
  UNION ALL SELECT os, app_id, device_id, event_ts, 3, CASE WHEN NOT regexp_full_match(androidid, '\s*') THEN androidid END FROM stream_activations WHERE os = 1
  UNION ALL SELECT os, app_id, device_id, event_ts, 4, CASE WHEN NOT regexp_full_match(mac, '\s*') THEN mac END FROM stream_activations WHERE os = 1
  UNION ALL SELECT os, app_id, device_id, event_ts, 5, CASE WHEN NOT regexp_full_match(external_ip, '\s*') THEN external_ip END FROM stream_activations WHERE os = 1
  UNION ALL SELECT os, app_id, device_id, event_ts, 1, CASE WHEN NOT regexp_full_match(external_ip, '\s*') THEN external_ip END FROM stream_activations WHERE os = 2
  UNION ALL SELECT os, app_id, device_id, event_ts, 2,
         CASE WHEN idfa NOT IN ('00000000-0000-0000-0000-000000000000', '9f89c84a559f573636a47ff8daed0d33')
              AND NOT regexp_full_match(idfa, '\s*') THEN idfa END FROM stream_activations WHERE os = 2
) WHERE value IS NOT NULL;

CREATE OR REPLACE TEMP VIEW stream_attribution AS
WITH best AS (
  SELECT a.os, a.app_id, a.device_id,
         arg_min({'plan_id': c.plan_id, 'channel_id': c.channel_id}, (a.tier, c.click_ts, c.click_id)) AS w
  FROM stream_activation_tiers a JOIN click_tiers c
    ON a.os = c.os AND a.tier = c.tier AND a.value = c.value AND c.click_ts <= a.active_ts
  GROUP BY ALL)
SELECT a.os, a.app_id, a.device_id, a.event_ts AS active_ts, a.event_seq AS activation_seq,
       CASE WHEN b.w IS NULL THEN '0' ELSE b.w.plan_id END AS plan_id,
       CASE WHEN b.w IS NULL THEN '0' ELSE b.w.channel_id END AS channel_id
FROM stream_activations a LEFT JOIN best b USING (os, app_id, device_id);

CREATE OR REPLACE TEMP VIEW streaming_device_state AS
WITH devices AS (
  SELECT app_id, device_id, active_ts, last_launch_ts, plan_id, channel_id FROM stored_state
  UNION ALL
  SELECT app_id, device_id, active_ts, active_ts, plan_id, channel_id FROM stream_attribution),
seen AS (
  SELECT app_id, device_id, max(event_ts) AS last_ts FROM valid_events WHERE topic = 'launch' GROUP BY ALL)
SELECT d.app_id, d.device_id, d.active_ts,
       CASE WHEN s.last_ts IS NULL OR d.last_launch_ts >= s.last_ts THEN d.last_launch_ts ELSE s.last_ts END
         AS last_launch_ts,
       d.plan_id, d.channel_id
FROM devices d LEFT JOIN seen s USING (app_id, device_id);

-- A reg or pay counts when the device is stored or an earlier-arriving launch
-- of it has a time not after the message.
CREATE OR REPLACE TEMP VIEW stream_facts AS
SELECT v.*,
       coalesce(s.active_ts, a.active_ts) AS active_ts,
       coalesce(s.plan_id, a.plan_id) AS plan_id,
       coalesce(s.channel_id, a.channel_id) AS channel_id,
       (v.topic = 'launch' AND s.app_id IS NULL AND v.event_seq = a.activation_seq) AS is_new,
       (v.topic = 'launch' OR s.app_id IS NOT NULL OR EXISTS (
          SELECT 1 FROM valid_events l
          WHERE l.topic = 'launch' AND l.app_id = v.app_id AND l.os = v.os AND l.device_id = v.device_id
            AND l.event_seq < v.event_seq AND l.event_ts <= v.event_ts)) AS counted
FROM valid_events v
LEFT JOIN stored_state s ON s.app_id = v.app_id AND s.device_id = v.device_id
LEFT JOIN stream_attribution a ON a.app_id = v.app_id AND a.device_id = v.device_id AND a.os = v.os;

CREATE OR REPLACE TEMP VIEW attribution_stream AS
SELECT event_seq, topic, app_id, os, device_id, event_ts, is_new, active_ts, plan_id, channel_id, amount
FROM stream_facts WHERE counted;

CREATE OR REPLACE TEMP VIEW streaming_daily_reports AS
SELECT app_id, plan_id, CAST(timezone('UTC', event_ts) AS DATE) AS stat_date,
       arg_min({'c': channel_id}, event_seq).c AS channel_id,
       count(*) FILTER (WHERE topic = 'launch') AS launch_count,
       count(*) FILTER (WHERE topic = 'launch' AND is_new) AS active_count,
       count(*) FILTER (WHERE topic = 'reg') AS reg_count
FROM stream_facts WHERE counted AND topic IN ('launch', 'reg')
GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW parse_device_cache AS
WITH parsed AS (
  SELECT key,
         CASE WHEN try(json_valid(value)) AND json_type(value) = 'OBJECT' THEN value END AS obj
  FROM device_cache),
checked AS (
  SELECT key, obj,
         obj IS NOT NULL
         AND regexp_full_match(coalesce(json_extract_string(obj, '$.activetime'), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         AND regexp_full_match(coalesce(json_extract_string(obj, '$.launchtime'), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         AND try_strptime(json_extract_string(obj, '$.activetime'), '%Y-%m-%d %H:%M:%S') IS NOT NULL
         AND try_strptime(json_extract_string(obj, '$.launchtime'), '%Y-%m-%d %H:%M:%S') IS NOT NULL
         AND json_extract_string(obj, '$.planid') IS NOT NULL
         AND json_extract_string(obj, '$.channelid') IS NOT NULL AS ok
  FROM parsed)
SELECT CASE WHEN strpos(key, '-') > 0 THEN split_part(key, '-', 1) END AS app_id,
       CASE WHEN strpos(key, '-') > 0 THEN substr(key, strpos(key, '-') + 1) END AS device_id,
       CASE WHEN ok THEN timezone('UTC', try_strptime(json_extract_string(obj, '$.activetime'), '%Y-%m-%d %H:%M:%S')) END AS active_ts,
       CASE WHEN ok THEN timezone('UTC', try_strptime(json_extract_string(obj, '$.launchtime'), '%Y-%m-%d %H:%M:%S')) END AS last_launch_ts,
       CASE WHEN ok THEN json_extract_string(obj, '$.planid') END AS plan_id,
       CASE WHEN ok THEN json_extract_string(obj, '$.channelid') END AS channel_id,
       coalesce(ok, false) AS valid
FROM checked;

-- Opt-in: the first orphan payment of each never-activated Android device,
-- credited with the internal IP as a sixth tier.
CREATE OR REPLACE TEMP VIEW orphan_first_payments AS
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id, device_id ORDER BY event_ts, event_seq) AS n
  FROM facts WHERE topic = 'pay' AND os = 1 AND NOT "exists") WHERE n = 1;

CREATE OR REPLACE TEMP VIEW attribute_orphan_payment AS
WITH tiers AS (
  SELECT * FROM (
    SELECT app_id, device_id, event_ts AS active_ts, 1 AS tier, CASE WHEN NOT regexp_full_match(imei, '\s*') THEN imei END AS value FROM orphan_first_payments
    UNION ALL SELECT app_id, device_id, event_ts, 2, CASE WHEN NOT regexp_full_match(oaid, '\s*') THEN oaid END FROM orphan_first_payments
    UNION ALL SELECT app_id, device_id, event_ts, 3, CASE WHEN NOT regexp_full_match(androidid, '\s*') THEN androidid END FROM orphan_first_payments
    UNION ALL SELECT app_id, device_id, event_ts, 4, CASE WHEN NOT regexp_full_match(mac, '\s*') THEN mac END FROM orphan_first_payments
    UNION ALL SELECT app_id, device_id, event_ts, 5, CASE WHEN NOT regexp_full_match(external_ip, '\s*') THEN external_ip END FROM orphan_first_payments
    UNION ALL SELECT app_id, device_id, event_ts, 6, CASE WHEN NOT regexp_full_match(ip, '\s*') THEN ip END FROM orphan_first_payments
  ) WHERE value IS NOT NULL),
clicks AS (
  SELECT tier, value, click_ts, click_id, plan_id, channel_id FROM click_tiers WHERE os = 1
  UNION ALL
  SELECT DISTINCT 6, CASE WHEN NOT regexp_full_match(ip, '\s*') THEN ip END, click_ts, click_id, plan_id, channel_id
  FROM android_clicks),
best AS (
  SELECT t.app_id, t.device_id,
         arg_min({'tier': t.tier, 'click_id': c.click_id, 'plan_id': c.plan_id, 'channel_id': c.channel_id},
                 (t.tier, c.click_ts, c.click_id)) AS w
  FROM tiers t JOIN clicks c ON t.tier = c.tier AND t.value = c.value AND c.click_ts <= t.active_ts
  GROUP BY ALL)
SELECT o.app_id, o.device_id, o.event_ts AS active_ts,
       CASE WHEN b.w IS NULL THEN 0 ELSE b.w.tier END AS tier, b.w.click_id AS click_id,
       CASE WHEN b.w IS NULL THEN '0' ELSE b.w.plan_id END AS plan_id,
       CASE WHEN b.w IS NULL THEN '0' ELSE b.w.channel_id END AS channel_id,
       o.amount AS pay_amount
FROM orphan_first_payments o LEFT JOIN best b USING (app_id, device_id);
