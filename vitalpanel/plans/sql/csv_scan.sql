WITH data_lines AS (
    SELECT file_id, regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1) AS written
    FROM mortality_csv_lines
    WHERE trim(line_text, ' ') != ''
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
), unquoted AS (
    SELECT file_id,
           [nullif(if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '')
            FOR field IN written] AS fields
    FROM data_lines
)
SELECT file_id, fields[1] AS data_year, fields[2] AS race, fields[3] AS sex,
       fields[4] AS life_expectancy, fields[5] AS death_rate
FROM unquoted
