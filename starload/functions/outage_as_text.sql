SELECT CASE WHEN abs(outage) <= 0.0005 THEN '0'
            WHEN isfinite(outage) THEN rtrim(rtrim(format('{:,.3f}', outage), '0'), '.') END
