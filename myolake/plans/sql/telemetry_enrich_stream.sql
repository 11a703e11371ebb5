WITH {decoded_changes}
SELECT t.user_id, t.prosthesis_type, t.muscle_group, t.signal_frequency, t.signal_duration, t.signal_amplitude,
       t.signal_time, d.name, d.age, d.gender, d.email, d.country
FROM emg_readings t
JOIN live_dim d ON d.id = t.user_id
