SELECT facility_id, generator,
       first_value(generator) OVER same_unit AS usual_label, feed_rows, first_period, last_period
FROM (
    SELECT facility AS facility_id, generator, count(*) AS feed_rows,
           min(period)::DATE AS first_period, max(period)::DATE AS last_period,
           lower(trim(regexp_replace(generator, '^ *(?i:unit)', ''), ' ')) AS number
    FROM generator_feed
    WHERE @period_as_date IS NOT NULL AND facility IS NOT NULL AND generator IS NOT NULL
    GROUP BY facility, generator
)
WINDOW same_unit AS (
    PARTITION BY facility_id, regexp_replace(number, '(?s)^0+(.)', '\1')
    ORDER BY feed_rows DESC, generator
)
QUALIFY generator <> usual_label
