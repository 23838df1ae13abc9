SELECT CASE WHEN regexp_full_match(outage, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(TRY_CAST(outage AS DOUBLE))
            THEN TRY_CAST(outage AS DOUBLE) END
