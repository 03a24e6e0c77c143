SELECT
    venue_id,
    CASE WHEN datetime SIMILAR TO '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d'
        THEN try_cast(datetime AS TIMESTAMP) END AS datetime,
    temp AS temperature, feelslike AS thermal_sensation, dew, humidity, precip AS precipitation,
    CASE WHEN precipprob BETWEEN -999 AND 999 THEN precipprob::INT END AS precipitation_probability,
    preciptype AS precipitation_type, snow, snowdepth AS snow_depth, windgust AS wind_gust,
    windspeed AS wind_speed, winddir AS wind_direction, sealevelpressure AS sea_level_pressure,
    cloudcover AS cloud_cover, visibility, solarradiation AS solar_radiation, solarenergy AS solar_energy,
    CASE WHEN abs(uvindex) < 99.5 THEN round(uvindex)::INT END AS uv_index,
    CASE WHEN abs(severerisk) < 99.5 THEN round(severerisk)::INT END AS severe_risk,
    conditions, icon, stations
FROM weather_data
