-- Passages per plaza, hour and vehicle type, each counted once however often it was delivered.
SELECT toll_plaza_id, date_trunc('hour', timestamp) AS hour, vehicle_type, count(*) AS passages
FROM (SELECT DISTINCT timestamp, vehicle_id, vehicle_type, toll_plaza_id FROM @include(toll_stream_parse))
GROUP BY ALL
