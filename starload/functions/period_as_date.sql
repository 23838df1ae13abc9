SELECT CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND period >= '0001'
            THEN TRY_CAST(period AS DATE) END
