SELECT * FROM emg_readings
