-- uses: weather_readings
SELECT *, temp_marks + rain_marks AS marks FROM weather_readings WHERE city IS NOT NULL
