SELECT * FROM accelerometer_records
