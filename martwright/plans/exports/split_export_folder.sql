-- Noise, header and data lines of each file.
WITH classed AS (
    SELECT file_name,
        CASE
            WHEN starts_with(line_text, 'SQL>')
                OR regexp_full_match(line_text, ' *|\d+ lignes selectionnees\.') THEN 'noise'
            WHEN regexp_matches(replace(line_text, '"', ''), '^(ID_|Row ID,)') THEN 'header'
            ELSE 'data'
        END AS kind
    FROM export_lines
)
SELECT file_name,
    file_name IN (
        'customers.tbl', 'orders.tbl', 'retail.csv', 'streams_fact.csv', 'abonnement_facts.csv',
        'offre_dimension.csv', 'region_dimension.csv', 'appareil_dimension.csv',
        'source_dimension.csv', 'localisation_dimension.csv'
    ) AS known,
    count(*) FILTER (kind = 'noise') AS n_noise,
    count(*) FILTER (kind = 'header') AS n_header,
    count(*) FILTER (kind = 'data') AS n_data
FROM classed
GROUP BY file_name
