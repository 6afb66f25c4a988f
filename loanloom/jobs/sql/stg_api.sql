FROM service_1
