SELECT *, strftime(epoch_ms(lastruntimestamp), '%Y-%m-%d_%H:%M:%S_UTC') AS last_run
FROM run_control WHERE controller = 'alder.apm.example' AND datatype = 'MetricData'
