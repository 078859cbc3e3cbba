-- DuckDB measures edit distance in bytes, so each character is first replaced by a one-byte stand-in.
WITH wanted AS (
    SELECT
        instrument_name,
        count(*) AS trade_count,
        trim(regexp_replace(upper(instrument_name), ' +', ' ', 'g'), ' ') AS spelling
    FROM $trades
    WHERE isin IS NULL AND instrument_name IS NOT NULL
    GROUP BY instrument_name
),
known AS (
    SELECT instrument_id, isin, trim(regexp_replace(upper(instrument_name), ' +', ' ', 'g'), ' ') AS spelling
    FROM dim_instrument
    WHERE isin IS NOT NULL AND instrument_name IS NOT NULL
),
alphabet AS (
    SELECT
        string_agg(letter, '' ORDER BY letter) AS letters,
        array_to_string([chr(code::INT) FOR code IN generate_series(1, count(*))], '') AS stand_ins
    FROM (
        SELECT DISTINCT unnest(string_split(spelling, '')) AS letter
        FROM (SELECT spelling FROM wanted UNION SELECT spelling FROM known)
    )
),
distances AS (
    SELECT w.instrument_name, instrument_id, isin, levenshtein(w.spelling, k.spelling) AS distance
    FROM (SELECT wanted.* REPLACE (translate(spelling, letters, stand_ins) AS spelling) FROM wanted, alphabet) w
    JOIN (SELECT known.* REPLACE (translate(spelling, letters, stand_ins) AS spelling) FROM known, alphabet) k
        ON abs(length(w.spelling) - length(k.spelling)) <= 1
),
nearest AS (FROM distances WHERE distance <= 1 QUALIFY distance = min(distance) OVER (PARTITION BY instrument_name))
SELECT
    instrument_name,
    trade_count,
    min(distance) AS name_distance,
    count(DISTINCT isin) AS candidate_count,
    min(instrument_id) AS instrument_id,
    arg_min(isin, instrument_id) AS isin
FROM wanted
LEFT JOIN nearest USING (instrument_name)
GROUP BY 1, 2
