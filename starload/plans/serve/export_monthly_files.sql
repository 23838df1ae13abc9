SELECT date_trunc('month', period)::DATE AS month_start, * FROM @facility_outages
