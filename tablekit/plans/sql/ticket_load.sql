-- The typed ticket log.
WITH typed AS (
  SELECT TICKET_ID AS ticket_id, VALUE_STATUS AS status, VALUE_PREVIOUS_VALUE AS previous_status,
         CAST(Updater_id AS BIGINT) AS updater_id,
         CAST(replace(CREATED_AT, 'T', ' ') AS TIMESTAMP) AS created_at
  FROM ticket_log)
SELECT * FROM typed
