"""streetlens: city sensor analytics on Spark.

Traffic, weather and energy sensors publish JSON readings into append-only
topic logs. streetlens turns those logs into typed DataFrames and answers the
questions a city data team asks of them: anomaly alerts, event-time and
message-count windows, per-sensor summaries, weather enrichment, archives and
data-quality reports. Every operator is a lazy DataFrame-in, DataFrame-out
function that works the same on a batch table and, where it makes sense, on a
Structured Streaming source.

Layout:

* ``streetlens.sources``   - reading topic logs, snapshots and stored fetches;
                             writing snapshots, archives and JSON lines.
* ``streetlens.functions`` - column expressions (event time, periods, cells,
                             number formatting).
* ``streetlens.operators`` - the data operators (decode, rules, windows,
                             summaries, enrichment, quality, lookups).
* ``streetlens.plans``     - named jobs that read a folder of tables and return
                             a result DataFrame.
* ``streetlens.streaming`` - the streaming jobs (window stream, alert stream,
                             live summary, exactly-once ingest, monitor,
                             enrichment stream).
"""

__version__ = "0.1.0"
