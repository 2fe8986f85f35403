-- DuckDB counts edits in bytes, so the characters of each pair are renumbered to one byte each.
-- uses: typed_events
WITH terms AS (
    SELECT term, count(*) AS search_count, max(try_cast(payload ->> 'results' AS BIGINT)) AS most_results
    FROM typed_events
    WHERE is_search AND term <> ''
    GROUP BY term
), compared AS (
    SELECT lost.term, known.term AS suggestion,
        array_to_string(list_distinct(split(lost.term || known.term, '')), '') AS alphabet
    FROM terms lost, terms known
    WHERE lost.most_results = 0 AND known.most_results > 0 AND abs(length(lost.term) - length(known.term)) <= 2
), best AS (
    SELECT term, suggestion,
        levenshtein(translate(term, alphabet, bytes), translate(suggestion, alphabet, bytes))::INT AS edits
    FROM compared, (SELECT string_agg(chr(range::INT), '' ORDER BY range) AS bytes FROM range(1, 128))
    WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY edits, suggestion) = 1
)
SELECT term, search_count, suggestion, edits FROM terms LEFT JOIN best USING (term) WHERE most_results = 0
