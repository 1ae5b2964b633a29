SELECT call_id, city, timestamp, temperature_c FROM readings WHERE temperature_c < -50 OR temperature_c > 50
