-- Log records and distinct tickets.
SELECT count(*) AS nb_records, count(DISTINCT TICKET_ID) AS nb_tickets FROM ticket_log
