['dropoff_zip', 'pickup_zip', 'trip_month', 'trip_day', 'trip_dow', 'trip_pickup_hour', 'trip_duration',
 'trip_distance']
