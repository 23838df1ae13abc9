SELECT feed, seq, column_name, length(rtrim(value, ' ')) AS text_length,
       CASE column_name WHEN 'facility' THEN 50 WHEN 'generator' THEN 100
                        WHEN 'facility_name' THEN 255 END AS max_length
FROM @feed_cells WHERE text_length > max_length
