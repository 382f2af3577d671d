-- Raw log rows with a NULL in any column.
SELECT * FROM ticket_log
WHERE TICKET_ID IS NULL OR VALUE_STATUS IS NULL OR VALUE_PREVIOUS_VALUE IS NULL
   OR Updater_id IS NULL OR CREATED_AT IS NULL
