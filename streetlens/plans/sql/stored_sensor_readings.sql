-- One sensor's stored readings with their number.
SELECT *, count(*) OVER () AS record_count FROM traffic_archive WHERE sensor_id = 'TRAFFIC_0042'
