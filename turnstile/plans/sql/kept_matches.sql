SELECT * FROM screened_rows WHERE outcome = 'kept'
