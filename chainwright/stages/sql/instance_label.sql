SELECT
    instance,
    server_name || if(upper(service_name) = 'MSSQLSERVER', '', '\' || service_name) AS label
FROM instances
