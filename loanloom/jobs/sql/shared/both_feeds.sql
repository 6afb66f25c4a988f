FROM database_$n UNION ALL FROM service_$n
