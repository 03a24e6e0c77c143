SELECT venue_id, datetime, precipitation FROM {{fct_weather}} WHERE precipitation > 2 AND NOT isnan(precipitation)
