-- The slices of default baselines that have a value, with the time they cover.
SELECT controller, application, metric_id, baseline_id, slice.start_time AS slice_start,
       slice.start_time + granularity_minutes::BIGINT * 60000 AS slice_end,
       slice.metric_value.value AS baseline_value,
       slice.metric_value.standard_deviation AS baseline_deviation,
       [epoch_us(fetched_at), doc_id, slice_no] AS slice_version
FROM (SELECT *, unnest(data_timeslices) AS slice,
             generate_subscripts(data_timeslices, 1) AS slice_no
      FROM baseline_docs JOIN baseline_defs USING (controller, baseline_id) WHERE default_baseline)
WHERE baseline_value IS NOT NULL
