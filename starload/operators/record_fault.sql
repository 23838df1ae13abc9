-- Why the gold tables cannot take a record of `dataset`; null if they can.
SELECT CASE
    WHEN @period_as_date IS NULL THEN 'bad_period'
    WHEN dataset = 'us-nuclear-outages' THEN NULL
    WHEN facility IS NULL THEN 'null_key'
    WHEN dataset = 'generator-nuclear-outages' AND generator IS NULL THEN 'null_key'
    WHEN length(rtrim(facility, ' ')) > 50 THEN 'too_long'
    WHEN length(rtrim(facility_name, ' ')) > 255 THEN 'too_long'
    WHEN dataset = 'generator-nuclear-outages' AND length(rtrim(generator, ' ')) > 100
        THEN 'too_long'
END
