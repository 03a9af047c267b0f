SELECT controller, application, datatype,
       if([lower(controller), lower(application), lower(datatype)]
          = ['alder.apm.example', 'storefront-prod', 'metricdata'],
          epoch_ms(TIMESTAMP '2025-03-02 06:00:00'), lastruntimestamp) AS lastruntimestamp
FROM run_control
