SELECT * FROM dates
