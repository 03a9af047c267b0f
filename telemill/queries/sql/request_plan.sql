-- uses: window_plan, metric_list_refresh, account_searches
SELECT controller, application, datatype, metric_name AS subject,
       url_encode(metric_name).replace('%20', '+').replace('%2A', '*').replace('~', '%7E')
           AS request_text,
       start_ms::VARCHAR AS start_text, end_ms::VARCHAR AS end_text
FROM window_plan JOIN metric_list_refresh USING (controller, application)
WHERE datatype = 'MetricData'
UNION ALL
SELECT controller, application, datatype, search_name, replace(query_text, '"', '\"'),
       strftime(epoch_ms(start_ms), '%Y-%m-%dT%H%%3A%M%%3A%S.%gZ'),
       strftime(epoch_ms(end_ms), '%Y-%m-%dT%H%%3A%M%%3A%S.%gZ')
FROM window_plan JOIN account_searches ON account = application
WHERE datatype = 'AnalyticsData'
