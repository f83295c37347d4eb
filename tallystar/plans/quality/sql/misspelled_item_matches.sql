-- uses: survey_responses as source_rows, named_items
WITH unknown AS (
    SELECT dimension, item, count(DISTINCT response_id) AS responses FROM named_items WHERE option_id IS NULL GROUP BY ALL
), pairs AS (
    SELECT *, list_transform([item, option_name], lambda text: regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '(?s).')) AS letters
    FROM unknown JOIN answer_options USING (dimension)
    WHERE abs(length(item) - length(option_name)) <= 2
), respelt AS (
    -- DuckDB counts edits in bytes, so each distinct letter of a pair is given a one-byte stand-in.
    SELECT *, list_transform(letters, lambda word: array_to_string(list_transform(word,
        lambda letter: chr(list_position(list_sort(list_distinct(flatten(letters))), letter))), '')) AS words
    FROM pairs
)
SELECT dimension, item, option_id, option_name, levenshtein(words[1], words[2])::INTEGER AS distance, responses
FROM respelt WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY dimension, item ORDER BY distance, option_id) = 1
