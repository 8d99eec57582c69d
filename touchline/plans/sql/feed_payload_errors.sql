SELECT * FROM (
  SELECT payload_id, fetched_at, request_league, http_status,
         CASE WHEN body IS NULL THEN 'no_body'
              WHEN NOT json_valid(body) THEN 'bad_json'
              WHEN (json_type(body, '$.errors') = 'ARRAY' AND json_array_length(body, '$.errors') > 0)
                OR (json_type(body, '$.errors') = 'OBJECT' AND len(json_keys(body, '$.errors')) > 0) THEN 'error'
              WHEN json_type(body, '$.response') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.response') = 0 THEN 'empty'
         END AS reason
  FROM feed_payloads
) WHERE reason IS NOT NULL
