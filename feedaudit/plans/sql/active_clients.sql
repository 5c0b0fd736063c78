SELECT upper(trim(client, ' ')) AS client, min(client_id) AS client_id,
       min(source_host) AS source_host
FROM client_roster
WHERE active
GROUP BY 1
