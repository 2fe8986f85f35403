-- DuckDB counts edits in bytes, so the characters of each pair are renumbered to one byte each.
-- uses: cleaned_addresses, lookup_rows
WITH lost AS (
    SELECT * FROM cleaned_addresses ANTI JOIN lookup_rows USING (city, state) WHERE city <> '' AND state <> ''
), compared AS (
    SELECT address_id, known.city AS suggested_city,
        array_to_string(list_distinct(split(lost.city || known.city, '')), '') AS alphabet
    FROM lost JOIN (SELECT DISTINCT city, state FROM lookup_rows) known USING (state)
    WHERE abs(length(lost.city) - length(known.city)) <= 2
), best AS (
    SELECT address_id, suggested_city,
        levenshtein(translate(city, alphabet, bytes), translate(suggested_city, alphabet, bytes))::INT AS edits
    FROM compared JOIN lost USING (address_id),
        (SELECT string_agg(chr(range::INT), '' ORDER BY range) AS bytes FROM range(1, 128))
    WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY edits, suggested_city) = 1
)
SELECT address_id, city, state, suggested_city, edits FROM lost LEFT JOIN best USING (address_id)
