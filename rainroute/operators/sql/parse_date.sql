-- uses: staged_fields
SELECT fields[1] AS date_text, count(*) AS lines,
    if(regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001', try_cast(date_text AS DATE), NULL)
        AS date
FROM staged_fields
WHERE target_table = 'final_dataset'
GROUP BY date_text
