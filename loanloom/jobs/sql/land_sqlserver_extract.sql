FROM sqlsrv_loans_2
