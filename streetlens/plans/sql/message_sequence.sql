-- inputs: traffic, arrivals
SELECT partition, "offset", seq FROM arrivals
