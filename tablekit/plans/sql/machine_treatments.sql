-- Total treatments per machine.
SELECT machine_id, CAST(coalesce(sum(num_treatments), 0) AS BIGINT) AS total_treatments
FROM machine_readings GROUP BY machine_id
